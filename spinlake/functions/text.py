"""Text expressions: comparison keys for names and titles, and user agent parsing."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefix of a recognised user agent: 'App/1.2 (Device; System '.
USER_AGENT_PATTERN = r"^([A-Za-z]+)/[0-9.]+ \(([A-Za-z]+); ([A-Za-z]+) "


def comparison_key(text: Column) -> Column:
    """Normalize text for comparison: apply Unicode NFC, lowercase, collapse spaces and trim."""

    # Spark has no Unicode normalization. ASCII is already NFC, so only other text goes to the UDF.
    @F.pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    non_ascii_text = F.when(F.octet_length(text) != F.length(text), text)
    normalized = F.coalesce(normalize_nfc(non_ascii_text), text)
    return F.trim(F.regexp_replace(F.lower(normalized), " {2,}", " "))


def partition_signatures(text: Column, max_edits: int) -> Column:
    """Split a string into ``max_edits + 1`` consecutive segments and hash each one.

    ``max_edits`` edits must leave one segment intact, so any string within that edit distance has
    one of these hashes among its :func:`probe_signatures` (Li et al., "Pass-Join", VLDB 2011).
    """
    num_segments = max_edits + 1
    return _hash_segments(
        text, num_segments, [[0, index, 0] for index in range(num_segments)]
    )


def probe_signatures(text: Column, max_edits: int) -> Column:
    """Hash the substrings that could be an intact segment of a string within ``max_edits`` edits.

    It is enough to probe for segment i with at most i edits before it and the rest after it, which
    bounds how far it can have shifted.
    """
    num_segments = max_edits + 1
    segment_specs = [
        [length_diff, index, shift]
        for length_diff in range(-max_edits, max_edits + 1)
        for index in range(num_segments)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    return F.array_distinct(_hash_segments(text, num_segments, segment_specs))


def user_agent_parts(user_agent: Column) -> list[Column]:
    """Parse a user agent into ``app``, ``device`` and ``os``, all null if it is unrecognised."""
    unquoted = F.replace(user_agent, F.lit('"'))
    return [
        F.nullif(
            F.regexp_extract(unquoted, USER_AGENT_PATTERN, group), F.lit("")
        ).alias(name)
        for group, name in enumerate(["app", "device", "os"], start=1)
    ]


def _hash_segments(
    text: Column, num_segments: int, segment_specs: list[list[int]]
) -> Column:
    """Hash one substring of ``text`` for each ``[length_diff, index, shift]`` spec.

    The substring has the bounds of segment ``index`` in a string ``length_diff`` characters shorter
    than ``text``, offset by ``shift``.
    """

    def hash_segment(spec: Column) -> Column:
        length = F.length(text) - spec[0]
        index = spec[1]
        shift = spec[2]
        start, end = (
            (length * boundary / num_segments).cast("int")
            for boundary in (index, index + 1)
        )
        return F.xxhash64(
            length, index, F.substring(text, start + shift + 1, end - start)
        )

    return F.transform(F.lit(segment_specs), hash_segment)
