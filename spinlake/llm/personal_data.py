"""Detect and redact personal data (PII) using weak supervision.

Broad patterns generate candidate spans. Regex, gazetteer and context labelers vote on them, and a
classifier is trained on the input corpus using only those votes. Valid email addresses, IPv4
addresses, card numbers and international phone numbers are *base* spans: they help estimate labeler
reliability, but are reported regardless of the prediction. The classifier decides all other kinds.

Text is processed only with built-in expressions. Training shuffles counts; inference has no shuffle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.personal_data_kinds import (
    PERSONAL_DATA_KINDS,
    LABELER_RELIABILITIES,
    PersonalDataKind,
)
from spinlake.llm.support import documents
from spinlake.llm.support.columns import (
    extract_substrings,
    let,
    find_match_spans,
    prefix_scan,
)
from spinlake.llm.weak_supervision import Classifier

CONTEXT_CHARS = 40


def fit_span_classifier(
    docs: DataFrame, kinds: Sequence[PersonalDataKind] = PERSONAL_DATA_KINDS
) -> Classifier:
    """Fit the labeler reliabilities and the span classifier on all candidates in a corpus."""
    candidates = F.explode(_find_candidates(documents.text(), kinds)).alias("candidate")
    return Classifier.fit(
        docs.select(candidates), len(kinds), list(LABELER_RELIABILITIES.values())
    )


def find_personal_data(
    docs: DataFrame,
    classifier: Classifier | None = None,
    kinds: Sequence[PersonalDataKind] = PERSONAL_DATA_KINDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` and ``base``).

    Offsets are in code points, ends are exclusive, and spans are sorted by start and then by kind.
    Base spans of different kinds may overlap; a non-base span contained in an earlier span is
    dropped. If no classifier is given, one is fitted on ``docs``, which may be empty. Null or empty
    text has no spans, long text is not truncated, and duplicate rows get identical results.
    """
    spans = _detect_spans(
        documents.text(), kinds, classifier or fit_span_classifier(docs, kinds)
    )
    # Emit the spans through a generator so downstream expressions do not recompute them.
    return docs.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    classifier: Classifier | None = None,
    kinds: Sequence[PersonalDataKind] = PERSONAL_DATA_KINDS,
) -> DataFrame:
    """Return all rows with each detected span replaced by a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Text without spans, including null
    text, is unchanged.
    """
    text = documents.text()
    spans = _detect_spans(text, kinds, classifier or fit_span_classifier(docs, kinds))
    redacted = let(
        spans,
        lambda detected: F.when(F.size(detected) > 0, _redact_spans(text, detected)),
    )
    return documents.with_text(docs, F.array(F.coalesce(redacted, "text")))


def _find_candidates(text: Column, kinds: Sequence[PersonalDataKind]) -> Column:
    """Return the matches of every kind with their ``start``, ``group``, ``end``, votes and features."""
    triggers = list(dict.fromkeys(kind.trigger for kind in kinds))

    def match_triggered_kinds(full_text: Column, triggered: Column) -> Column:
        texts = [
            F.when(triggered[triggers.index(k.trigger)], full_text).otherwise("")
            for k in kinds
        ]
        return F.concat(*map(_find_candidates_of_kind, range(len(kinds)), kinds, texts))

    def scan_text(full_text: Column) -> Column:
        triggered = F.array(
            *(
                full_text.rlike(trigger) if trigger else F.lit(True)
                for trigger in triggers
            )
        )
        return let(triggered, partial(match_triggered_kinds, full_text))

    return let(text, scan_text)


def _find_candidates_of_kind(
    group: int, kind: PersonalDataKind, text: Column
) -> Column:
    def build_candidate(match: Column, left_context: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.lit(group).alias("group"),
            match["end"].alias("end"),
            F.lit(kind.base).alias("base"),
            kind.votes(match["value"], left_context).alias("votes"),
            _extract_span_features(match["value"], left_context).alias("features"),
        )

    def match_to_candidate(match: Column) -> Column:
        left_context = F.lower(F.right(match["gap"], F.lit(CONTEXT_CHARS)))
        return let(left_context, lambda context: build_candidate(match, context))

    return F.transform(find_match_spans(text, kind.pattern), match_to_candidate)


def _extract_span_features(value: Column, left_context: Column) -> Column:
    """Extract a span's character classes, length bucket, prefix, suffix and preceding word."""
    char_classes = (
        value.rlike(pattern).cast("string")
        for pattern in ("[0-9]", r"\p{Lu}", r"\p{Ll}", r"\W")
    )
    return F.array(
        F.concat(*char_classes),
        F.round(2 * F.log2(F.length(value))).cast("string"),
        F.left(value, F.lit(4)),
        F.right(value, F.lit(4)),
        F.regexp_extract(left_context, r"(\p{L}++)\P{L}*+\z", 1),
    )


def _detect_spans(
    text: Column, kinds: Sequence[PersonalDataKind], classifier: Classifier
) -> Column:
    kind_names = F.lit([kind.name for kind in kinds])

    def is_personal_data(candidate: Column) -> Column:
        is_valid = (
            candidate["votes"][list(LABELER_RELIABILITIES).index("checksum")] >= 0
        )
        return F.when(candidate["base"], is_valid).otherwise(
            classifier.accepts(candidate)
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            )

        return let(_running_max_end(sorted_spans), filter_by_max_end)

    def to_output_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "base"))
        return F.struct(kind_names[span["group"]].alias("kind"), *fields)

    accepted = F.sort_array(F.filter(_find_candidates(text, kinds), is_personal_data))
    return F.transform(let(accepted, drop_nested_spans), to_output_span)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, then the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(gaps: Column) -> Column:
        def build_tag(span: Column, gap: Column) -> Column:
            label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(gap["start"] <= gap["end"], label)

        tags = F.zip_with(spans, gaps, build_tag)
        parts = F.zip_with(
            extract_substrings(text, gaps),
            tags,
            lambda gap_text, tag: F.concat_ws("", gap_text, tag),
        )
        return F.array_join(parts, "")

    gap_ends = F.concat(spans["start"], F.array(F.length(text)))
    gap_spans = F.zip_with(
        _running_max_end(spans),
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return let(gap_spans, build_redacted_text)
