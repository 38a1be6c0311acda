"""Scan documents for license texts and notices.

Spark expressions extract the blocks around license keywords, which most documents lack. Only those
blocks are sent to Python for compression-based template matching. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spinlake.llm.license_matching import (
    LicenseMatcher,
    LicenseNotice,
    LicenseTemplate,
    load_standard_templates,
)
from spinlake.llm.support import documents
from spinlake.llm.support.columns import (
    build_alternation_pattern,
    extract_substrings,
    let,
    find_match_spans,
)
from spinlake.sources.shipping import Batches, map_batches

# Keyword substrings. License texts contain at least one every few lines.
LICENSE_KEYWORDS = (
    "cc by",
    "cc-by",
    "cc0",
    "commons",
    "copyright",
    "damages",
    "liab",
    "licen",
    "permission",
    "redistribut",
    "reserved",
    "unencumbered",
    "warrant",
)

MARGIN_CHARS = 300

_NOTICES_TYPE = (
    "array<struct<start: int, end: int, license: string, confirmed: boolean, saved_bytes: int, "
    "missing: array<string>, added: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    top_k: int = 8,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``licenses`` and all ``notices`` for each row.

    Each notice has ``start`` and ``end`` offsets in code points, ``license``, ``saved_bytes``, the
    words ``missing`` or ``added`` relative to the template, and whether it is ``confirmed`` despite
    those differences. Matching ignores case, punctuation, comment markers and line breaks. Like the
    standard ones, templates must contain one of the lowercase keywords in ``cues`` every few lines.

    Null or empty texts have no notices, long texts are scanned in full, and duplicate rows get
    identical results. Ties are broken by template order. Empty input returns no rows.
    """
    templates = load_standard_templates() if templates is None else list(templates)
    # Large enough for the longest template with comment markers and indentation on every line.
    stride = 2 * max(
        (len(template.text) for template in templates), default=MARGIN_CHARS
    )
    notices_type = to_arrow_type(DataType.fromDDL(_NOTICES_TYPE))

    def scan_batches(batches: Batches) -> Batches:
        matcher = LicenseMatcher(templates, top_k, tolerance)
        scan_window = lru_cache(maxsize=1024)(
            lambda text: sorted(matcher.notices(text))
        )

        def scan_block(block_offset: int, block: str) -> Iterator[LicenseNotice]:
            """Scan a block with a sliding window so alignment stays fast at any block length."""
            start = 0
            while start < len(block):
                is_last_window = start + 2 * stride >= len(block)
                window_notices = scan_window(block[start : start + 2 * stride])
                accepted = [
                    notice
                    for notice in window_notices
                    if is_last_window or notice.start < stride
                ]
                offset = block_offset + start
                yield from (
                    n._replace(start=n.start + offset, end=n.end + offset)
                    for n in accepted
                )
                start += (
                    2 * stride
                    if is_last_window
                    else max([stride, *(notice.end for notice in accepted)])
                )

        for batch in batches:
            notices = [
                [
                    notice
                    for block in blocks
                    for notice in scan_block(block["start"], block["text"])
                ]
                for blocks in batch["blocks"].to_pylist()
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "notices": pa.array(notices, notices_type),
            }
            yield pa.record_batch(columns)

    blocks = let(documents.text(), lambda text: candidate_blocks(text, cues)).alias(
        "blocks"
    )
    scanned = map_batches(
        docs.select(documents.doc_id(), blocks),
        scan_batches,
        f"doc_id long, notices {_NOTICES_TYPE}",
    )
    confirmed_licenses = F.filter("notices", lambda notice: notice["confirmed"])[
        "license"
    ]
    licenses = F.sort_array(F.array_distinct(confirmed_licenses)).alias("licenses")
    return scanned.select("doc_id", licenses, "notices")


def candidate_blocks(text: Column, cues: Sequence[str] = LICENSE_KEYWORDS) -> Column:
    """Return the ``start`` and ``text`` of each span within ``MARGIN_CHARS`` of a keyword match."""

    def merge_spans(hits: Column) -> Column:
        def is_block_boundary(gap: Column) -> Column:
            return F.coalesce(gap > 2 * MARGIN_CHARS, F.lit(True))

        def build_padded_span(first_hit: Column, last_hit: Column) -> Column:
            start = F.greatest(first_hit["start"] - MARGIN_CHARS, F.lit(0))
            return F.struct(
                start.alias("start"), (last_hit["end"] + MARGIN_CHARS).alias("end")
            )

        first_hits = F.filter(
            hits,
            lambda hit, i: is_block_boundary(hit["start"] - F.get(hits, i - 1)["end"]),
        )
        last_hits = F.filter(
            hits,
            lambda hit, i: is_block_boundary(F.get(hits, i + 1)["start"] - hit["end"]),
        )
        return F.zip_with(first_hits, last_hits, build_padded_span)

    def extract_blocks(spans: Column) -> Column:
        return F.zip_with(
            spans["start"],
            extract_substrings(text, spans),
            lambda start, block_text: F.struct(
                start.alias("start"), block_text.alias("text")
            ),
        )

    # Prefilter with substring searches, which rule out most texts much faster than the regex.
    keywords = F.lit(list(cues))
    has_keyword = let(
        F.lower(text),
        lambda lower: F.exists(keywords, lambda keyword: lower.contains(keyword)),
    )
    hits = find_match_spans(
        F.when(has_keyword, text).otherwise(""),
        f"(?i){build_alternation_pattern(cues)}",
    )
    return let(let(hits, merge_spans), extract_blocks)
