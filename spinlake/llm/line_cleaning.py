"""Line-level quality filtering: drop failing lines, then reject documents that lose too many words.

All rules are built-in per-row expressions, so they need no shuffle or Python UDF, and a document's
result never depends on the rest of the corpus. Words are delimited by ASCII whitespace and lines by
line feeds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.support import documents
from spinlake.llm.support.columns import (
    WORD_PATTERN,
    build_alternation_pattern,
    expand_struct_once,
    let,
    matches,
    total,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Phrases treated as menu entries when they make up an entire line.
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "anmelden",
    "startseite",
    "weiterlesen",
    "accueil",
    "lire la suite",
    "se connecter",
    "inicio",
    "iniciar sesión",
    "leer más",
)

# Phrases found in consent banners, footers and placeholder text.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "politique de confidentialité",
    "tous droits réservés",
    "política de privacidad",
    "todos los derechos reservados",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}\s]"
_MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"
_SENTENCE_END_PATTERN = r"""[.!?…:;]["'”’»)\]]*+(?:\s|\z)|[。！？؟।]"""
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and lowercase phrase lists for the quality rules.

    A line is labeled with the first rule it fails. Lines with no words are always kept.

    * *navigation*: the line is a menu entry, or has two or more menu separators and averages at
      most ``words_per_menu_entry`` words per entry.
    * *boilerplate*: the line duplicates an earlier one, or has at most ``short_line_words`` words
      and contains a boilerplate phrase.
    * *punctuation*: the fraction of punctuation and symbols, excluding the first three, exceeds
      ``max_mark_share``, or the line is short and has no sentence terminator.

    A document is rejected if it has fewer than ``min_words`` words, if more than
    ``max_repeat_percent`` of its words are in repeated trigrams, or if its failing lines contain
    more than ``max_loss_percent`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40
    short_line_words: int = 20
    words_per_menu_entry: int = 3
    max_mark_share: float = 0.2
    menu_entries: Sequence[str] = MENU_ENTRIES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, pass/fail flags and ``clean_text`` for each row of ``docs``.

    The full-text metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` covers the length and repetition checks, and ``kept`` also
    accounts for ``n_lost_words``. Each line rule has a failure count, e.g. ``n_navigation_lines``.

    A null or empty text has zero counts, fails the length check and is left unchanged. Texts are
    never truncated, and duplicate rows get identical results. A ratio equal to its threshold passes.
    """
    return docs.select("doc_id", expand_struct_once(assess_text(F.col("text"), rules)))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with failing lines removed."""
    passing = F.filter(
        F.array(assess_text(F.col("text"), rules)),
        lambda assessment: assessment["kept"],
    )
    return documents.with_text(docs, passing["clean_text"])


def assess_text(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the :func:`assess_quality` columns for any text column as a single struct."""

    def compute_metrics(raw_text: Column) -> Column:
        non_null_text = F.coalesce(raw_text, F.lit(""))
        lines = let(
            F.split(non_null_text, "\n"),
            lambda raw_lines: _assess_lines(raw_lines, rules),
        )
        counts = let(matches(non_null_text, WORD_PATTERN), _word_counts)
        n_symbols = F.regexp_count(non_null_text, F.lit(_SYMBOL_PATTERN)).cast("long")
        fields = {
            "given": raw_text,
            "lines": lines,
            "counts": counts,
            "symbols": n_symbols,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    return let(
        let(text, compute_metrics), lambda metrics: _build_assessment(metrics, rules)
    )


def _build_assessment(metrics: Column, rules: QualityRules) -> Column:
    lines = metrics["lines"]
    counts = metrics["counts"]
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    n_lost_words = total(
        lines, lambda line: F.nvl2(line["failure"], line["n_words"], F.lit(0))
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    clean_text = F.array_join(
        F.filter(lines, lambda line: line["failure"].isNull())["text"], "\n"
    )

    def count_failures(rule: str) -> Column:
        return total(lines, lambda line: line["failure"].eqNullSafe(rule).cast("int"))

    return F.struct(
        n_words.alias("n_words"),
        counts["word_chars"].alias("word_chars"),
        metrics["symbols"].alias("n_symbols"),
        total(lines, lambda line: line["repeated"].cast("int")).alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (100 * n_lost_words <= rules.max_loss_percent * n_words)).alias(
            "kept"
        ),
        *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
        n_lost_words.alias("n_lost_words"),
        F.when(metrics["given"].isNotNull(), clean_text).alias("clean_text"),
    )


def _word_counts(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_words_in_repeated_trigrams(words).cast("long").alias("n_repeat_words"),
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so each trigram is first encoded with its hash in the
    high bits and its position in the low bits. Only those sharing a hash are re-sorted by text.
    """

    def encode_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.shiftleft(trigram_hash, _POSITION_BITS) + start

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        text = F.array_join(F.slice(words, start + 1, 3), " ").cast("binary")
        return F.struct(text.alias("text"), start.alias("first"))

    trigram_keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = _filter_duplicates_by_key(
        trigram_keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    starts = _filter_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["text"]
    )["first"]
    covered_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array elements with a non-unique key. The key must be their leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, i: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (key_fn(value) == prev_key) | (key_fn(value) == next_key)

        return F.filter(sorted_values, has_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _assess_lines(lines: Column, rules: QualityRules) -> Column:
    """Return each line's ``text``, ``n_words``, ``repeated`` flag and ``failure``, if any."""

    def assess_line(line: Column, seen_before: Column) -> Column:
        def build_result(n_words: Column) -> Column:
            is_repeated = seen_before & (n_words > 0)
            return F.struct(
                line.alias("text"),
                n_words.alias("n_words"),
                is_repeated.alias("repeated"),
                F.when(
                    n_words > 0, _first_failed_rule(line, n_words, is_repeated, rules)
                ).alias("failure"),
            )

        return let(F.regexp_count(line, F.lit(WORD_PATTERN)), build_result)

    return F.zip_with(lines, _flag_repeated_lines(lines), assess_line)


def _flag_repeated_lines(lines: Column) -> Column:
    """Flag each line that duplicates an earlier one. Two sorts avoid an all-pairs comparison."""

    def flag_duplicates(sorted_lines: Column) -> Column:
        def flag_line(line: Column, i: Column) -> Column:
            seen_before = F.get(sorted_lines, i - 1)["text"].eqNullSafe(line["text"])
            return F.struct(line["place"].alias("place"), seen_before.alias("seen"))

        return F.sort_array(F.transform(sorted_lines, flag_line))["seen"]

    indexed_lines = F.transform(
        lines, lambda line, i: F.struct(line.alias("text"), i.alias("place"))
    )
    return let(F.sort_array(indexed_lines), flag_duplicates)


def _first_failed_rule(
    line: Column, n_words: Column, is_repeated: Column, rules: QualityRules
) -> Column:
    def matches_menu_layout(n_separators: Column) -> Column:
        has_short_entries = n_words - n_separators <= rules.words_per_menu_entry * (
            n_separators + 1
        )
        return (n_separators >= 2) & has_short_entries

    is_short = n_words <= rules.short_line_words
    is_menu_entry = is_short & F.lower(line).rlike(
        rf"(?U)\A\W*+{build_alternation_pattern(rules.menu_entries)}\W*+\z"
    )
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)), matches_menu_layout
    )
    is_boilerplate = is_short & F.lower(line).rlike(
        build_alternation_pattern(rules.boilerplate_phrases)
    )
    has_excess_punctuation = F.regexp_count(
        line, F.lit(_PUNCTUATION_PATTERN)
    ) - 3 > rules.max_mark_share * F.length(line)
    return (
        F.when(is_menu_entry | is_menu, "navigation")
        .when(is_repeated | is_boilerplate, "boilerplate")
        .when(
            has_excess_punctuation | (is_short & ~line.rlike(_SENTENCE_END_PATTERN)),
            "punctuation",
        )
    )
