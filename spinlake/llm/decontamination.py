"""Finding benchmark text in training documents, by winnowing.

A *window* is ``span`` consecutive words of a benchmark item, or all the words of a shorter item.
Its *fingerprint* is the smallest hash among its k-grams (Schleimer, Wilkerson and Aiken, SIGMOD
2003). Equal words have equal fingerprints wherever they stand, so joining the fingerprints of
documents and items misses no shared window. Each hit is then extended to the windows around it, and
those are compared word for word, so nothing else is reported.

Words are the runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.support import documents
from spinlake.llm.support.arrays import mix, text_chunks
from spinlake.llm.support.bloom import BloomFilter
from spinlake.llm.support.columns import ascii_lower, let, matches, total
from spinlake.llm.support.words import Words, folding_table
from spinlake.operators.joins import lookup, skew_join
from spinlake.sources.scratch import materialize
from spinlake.sources.shipping import Batches, map_batches

SPAN = 10
GRAM = 7

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_FOLDING = folding_table(f"[{_SEPARATORS}]")
_HIT = pa.struct(
    {
        "fingerprint": pa.int64(),
        "span": pa.int32(),
        "first": pa.int32(),
        "passage": pa.string(),
    }
)
_HIT_TYPE = "struct<fingerprint: bigint, span: int, first: int, passage: string>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM
) -> DataFrame:
    """For each row of ``docs``, what it shares with a benchmark of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared window), the ``hit_spans`` of
    those words (numbered from 0, end exclusive), the sorted ``item_ids`` whose windows occur, and
    ``contaminated``. ``gram`` affects only the speed.

    A null or empty text, of a document or an item, has no words and matches nothing. Items with the
    same id count as one; an item without an id marks words but is not listed. Repeated documents
    get equal rows. Texts of any length are searched whole, and either table may be empty.
    """
    scanned, findings = _search(docs, benchmark, span, gram)
    spans = F.coalesce("hit_spans", F.array())
    return lookup(scanned, findings, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        total(spans, lambda run: run["end"] - run["start"]).alias("n_hit"),
        spans.alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("hit_spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM
) -> DataFrame:
    """The rows, unchanged, that :func:`find_contamination` finds clean."""
    _, findings = _search(docs, benchmark, span, gram)
    clean = lookup(documents.keyed_rows(docs), findings.select("key"), ["key"], "anti")
    return clean.select("row.*")


def winnow(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers and fingerprints of the k-grams that are smallest in some window.

    All of equal minima are kept, so the choice within a window never depends on what surrounds it.
    """
    gram = min(gram, span)
    hashes = words.gram_hashes(gram) | 1
    smallest = hashes.copy()
    for step in range(1, span - gram + 1):
        np.minimum(smallest[:-step], hashes[step:], out=smallest[:-step])
    smallest *= words.remaining >= span
    # No window over a k-gram has a minimum above its hash, so the largest of them tells.
    largest = smallest.copy()
    for step in range(1, span - gram + 1):
        np.maximum(largest[step:], smallest[:-step], out=largest[step:])
    chosen = np.flatnonzero(largest == hashes)
    return chosen, mix(hashes[chosen] + np.uint64(span)).view(np.int64)


def _search(
    docs: DataFrame, benchmark: DataFrame, span: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """The ``key`` and ``n_words`` of every row, and the findings of each contaminated ``key``."""
    if min(span, gram) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    items = benchmark.select("item_id", documents.text())
    fingerprints = materialize(_item_fingerprints(items, span, gram))
    # At most one row per window length.
    spans = sorted(
        length for (length,) in fingerprints.select("span").distinct().collect()
    )
    known = BloomFilter.of(fingerprints, F.col("fingerprint"))
    scanned = materialize(_scan(docs, spans, gram, known))

    likely = scanned.select("key", F.inline("hits"))
    hits = lookup(likely, fingerprints.distinct(), ["fingerprint", "span"], "semi")
    windows = _windows(F.split("passage", " +"), F.col("span"))
    extended = hits.select(
        "key", "first", "span", F.posexplode(windows).alias("shift", "window")
    )
    start = (F.col("first") + F.col("shift")).alias("start")
    candidates = extended.groupBy("key", "window", "span").agg(
        F.collect_set(start).alias("starts")
    )
    shared = skew_join(candidates, _item_windows(items, span), ["window"])
    return scanned.drop("hits"), materialize(_summarise(shared))


def _item_fingerprints(items: DataFrame, span: int, gram: int) -> DataFrame:
    def fingerprint(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"], _FOLDING)
            own_span = np.repeat(np.minimum(words.counts, span), words.counts).astype(
                np.int32
            )
            for length in np.unique(own_span).tolist():
                chosen, values = winnow(words, length, gram)
                found = pa.record_batch(
                    {"fingerprint": values, "span": own_span[chosen]}
                )
                yield found.filter(own_span[chosen] == length)

    return map_batches(items.select("text"), fingerprint, "fingerprint long, span int")


def _item_windows(items: DataFrame, span: int) -> DataFrame:
    split = items.withColumn(
        "words", matches(ascii_lower(F.col("text")), f"[^{_SEPARATORS}]+")
    )
    windows = _windows(F.col("words"), F.least(F.size("words"), F.lit(span)))
    worded = split.filter(F.size("words") > 0)
    return worded.select("item_id", F.explode(windows).alias("window")).distinct()


def _windows(words: Column, span: Column) -> Column:
    """Each ``span`` consecutive words as one string."""

    def slide(array: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(array) - span + 1)
        return F.transform(
            firsts, lambda first: F.array_join(F.slice(array, first, span), " ")
        )

    return let(words, slide)


def _scan(
    docs: DataFrame, spans: list[int], gram: int, known: BloomFilter
) -> DataFrame:
    """Winnow the corpus in one pass, keeping the fingerprints that the benchmark may have.

    Each hit carries the passage of all windows around it, so no text is read or shuffled again.
    """

    def hits_of(words: Words, span: int) -> tuple[np.ndarray, pa.Array]:
        chosen, values = winnow(words, span, gram)
        likely = known.may_contain(values)
        chosen, values = chosen[likely], values[likely]
        row = np.searchsorted(words.offsets, chosen, side="right") - 1
        first = np.maximum(chosen - max(span - gram, 0), words.offsets[row])
        last = np.minimum(chosen + span, words.offsets[row + 1]) - 1
        numbers = (
            np.full(len(row), span, np.int32),
            (first - words.offsets[row]).astype(np.int32),
        )
        columns = [values, *numbers, words.passages(first, last)]
        return row, pa.StructArray.from_arrays(columns, fields=list(_HIT))

    def scan(batches: Batches) -> Batches:
        nothing = (np.empty(0, np.int64), pa.array([], _HIT))
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"], _FOLDING)
            rows, hits = zip(nothing, *(hits_of(words, span) for span in spans))
            row = np.concatenate(rows)
            order = np.argsort(row, kind="stable")
            offsets = np.searchsorted(row[order], np.arange(len(chunk) + 1))
            by_row = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(hits).take(order)
            )
            yield pa.record_batch(
                {"key": chunk["key"], "n_words": words.counts, "hits": by_row}
            )

    schema = f"key {documents.KEY_TYPE}, n_words long, hits array<{_HIT_TYPE}>"
    return map_batches(docs.select(documents.key(), documents.text()), scan, schema)


def _summarise(shared: DataFrame) -> DataFrame:
    """Merge each document's shared windows into runs of words, and list their items."""

    def words_of(window: Column) -> Column:
        covered = F.transform(
            window["starts"], lambda at: F.sequence(at, at + window["span"] - 1)
        )
        return F.flatten(covered)

    def runs(hit: Column) -> Column:
        starts = F.filter(hit, lambda word, i: ~F.get(hit, i - 1).eqNullSafe(word - 1))
        lasts = F.filter(hit, lambda word, i: ~F.get(hit, i + 1).eqNullSafe(word + 1))
        return F.zip_with(
            starts, lasts, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
        )

    gathered = shared.groupBy("key").agg(
        F.collect_set(F.struct("starts", "span")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_words = F.sort_array(
        F.array_distinct(F.flatten(F.transform("windows", words_of)))
    )
    return gathered.select("key", let(hit_words, runs).alias("hit_spans"), "item_ids")
