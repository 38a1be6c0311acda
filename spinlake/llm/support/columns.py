"""Column expression helpers for strings and arrays."""

import re
from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PIECE_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for use in ``body``.

    A separate column is not enough: Catalyst inlines a column that is referenced once, even into a
    lambda, where it would be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function.

    The stride doubles on each pass (Hillis and Steele, 1986). Appending to an accumulator array
    instead would take time quadratic in its length.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array)).cast("int"))
        return F.when(
            F.size(array) > 1, F.aggregate(exponents, array, scan_step)
        ).otherwise(array)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def total(values: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum an integer-valued function over the elements of an array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def expand_struct_once(value: Column) -> Column:
    """Expand an expensive struct into columns without letting downstream filters recompute it."""
    return F.inline(F.array(value))


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the :func:`matches` with their ``start``, ``end``, ``value`` and preceding ``gap`` text.

    Offsets are zero-based code point indices, and ends are exclusive. Spark has no built-in for
    them, so they are cumulative sums of match and gap lengths, where the gaps come from splitting
    on the same pattern.
    """

    def add_offsets(pairs: Column) -> Column:
        def build_span(pair: Column, end: Column) -> Column:
            start = end - F.length(pair["value"])
            fields = (pair[name].alias(name) for name in ("value", "gap"))
            return F.struct(start.alias("start"), end.alias("end"), *fields)

        lengths = F.transform(
            pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["value"])
        )
        return F.zip_with(pairs, prefix_scan(lengths, lambda a, b: a + b), build_span)

    def with_gaps(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        )
        return F.zip_with(
            values,
            gaps.otherwise(values),
            lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")),
        )

    return let(let(matches(text, pattern), with_gaps), add_offsets)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, or an empty string if its ``start`` exceeds its ``end``.

    ``substring`` scans from the start of a string, so the text is first split into short chunks.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        length = F.greatest(span["end"] - span["start"], F.lit(0))
        first_chunk, num_chunks = (
            (n / _PIECE_CHARS).cast("int") for n in (span["start"], length)
        )
        enclosing_text = F.array_join(
            F.slice(chunks, first_chunk + 1, num_chunks + 2), ""
        )
        return F.substr(enclosing_text, span["start"] % _PIECE_CHARS + 1, length)

    chunked_text = F.when(
        F.size(spans) > 0, matches(text, f"(?s).{{1,{_PIECE_CHARS}}}+")
    )
    return let(
        chunked_text,
        lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
    )


def build_alternation_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the literal phrases, or never matches if there are none."""
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
