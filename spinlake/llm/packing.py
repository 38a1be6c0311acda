"""Pack documents into fixed-length training sequences with little padding.

Documents are split into full-length pieces and a remainder. Shortest-pack-first (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021) then builds a packing plan from the
length histogram alone, whose size is independent of the corpus. Each piece is joined to the plan by
its rank among pieces of the same length.
"""

import heapq
from array import array
from collections.abc import Callable, Iterator, Mapping
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinlake.llm.support import documents
from spinlake.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from spinlake.llm.support.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from spinlake.operators.spreading import explode_range
from spinlake.sources.schemas import to_ddl
from spinlake.sources.scratch import materialize
from spinlake.sources.shipping import Batches, map_batches

SEQUENCE_LENGTH = 4096

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_RANKS_PER_BUCKET = 128
_HALF_ID_DTYPE = np.dtype("<u2")


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length pieces with consecutive ranks, one per sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the rows of :func:`split_into_pieces` with their positions from :func:`place_pieces`.

    Token IDs are compressed while they are materialized and shuffled during placement.
    """
    pieces = _map_documents_to_pieces(
        docs,
        lambda batches: _recode_ids(
            _encode_and_split_batches(batches, encoder, capacity), _compress_ids
        ),
    )
    placed_pieces = place_pieces(pieces, capacity)
    schema = to_ddl(dict(placed_pieces.dtypes))
    return map_batches(
        placed_pieces, lambda batches: _recode_ids(batches, _decompress_ids), schema
    )


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``start`` within the document, ``length``, the document's ``doc_tokens`` and
    the ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece with
    the end-of-document token. All rows are processed, including duplicates and rows with a null ID.
    """
    return _map_documents_to_pieces(
        docs, lambda batches: _encode_and_split_batches(batches, encoder, capacity)
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Extra columns are preserved. The result is independent of row order and
    partitioning, and duplicate pieces each get their own position. Empty input returns no rows.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64(F.struct("*")).alias("hash"),
        )
    )
    # Rank a narrow projection so the payload columns are shuffled only once, in the final join.
    piece_keys = materialized.select(
        "piece.length", "piece.doc_id", "piece.start", "hash", "number"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(piece_keys.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    relative_rank = F.col("rank") - F.col("first_rank")
    assignments = (
        _rank_within_length(piece_keys, histogram)
        .withColumn("bucket", F.expr(f"rank div {_RANKS_PER_BUCKET}"))
        .join(
            _build_bucketed_plan(pieces.sparkSession, histogram, capacity),
            ["length", "bucket"],
        )
        .filter((relative_rank >= 0) & (relative_rank < F.col("count")))
        .select(
            "number",
            (F.col("first_sequence") + relative_rank).alias("sequence_id"),
            "offset",
        )
    )
    return materialized.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad the ``ids`` of placed pieces, returning one row per ``sequence_id``.

    ``doc_ids`` and ``lengths`` list the pieces in order, for masking attention between them.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_shortest_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign pieces, longest first, to the least-filled sequences, opening new ones as needed.

    Sequences with the same piece lengths so far are tracked as one *pattern* with a count, so the
    bound on the number of steps depends on ``capacity``, not on the number of pieces.
    """
    patterns: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            if not patterns or patterns[0][0] + length > capacity:
                pieces_per_sequence = capacity // length
                count = max(1, n_remaining // pieces_per_sequence)
                heapq.heappush(patterns, (0, n_sequences, count))
                n_sequences += count
            used_tokens, first_sequence, count = heapq.heappop(patterns)
            n_assigned = min(count, n_remaining)
            yield Placement(length, rank, n_assigned, first_sequence, used_tokens)
            rank += n_assigned
            heapq.heappush(patterns, (used_tokens + length, first_sequence, n_assigned))
            if n_assigned < count:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_sequence + n_assigned, count - n_assigned),
                )


def _map_documents_to_pieces(
    docs: DataFrame, split_fn: Callable[[Batches], Batches]
) -> DataFrame:
    return map_batches(
        docs.select(documents.doc_id(), documents.text()), split_fn, _PIECE_SCHEMA
    )


def _encode_and_split_batches(
    batches: Batches, encoder: DocumentEncoder, capacity: int
) -> Batches:
    for chunk, ids, offsets in encoder.encode(batches):
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(doc_lengths[row_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[row_indices],
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def _recode_ids(batches: Batches, recode_fn: Callable[[bytes, int], bytes]) -> Batches:
    """Replace each piece's ``ids`` with ``recode_fn(ids, length)``."""
    for batch in batches:
        ids_and_lengths = zip(batch["ids"], batch["length"].to_pylist())
        recoded = pa.array(
            (recode_fn(ids.as_py(), n) for ids, n in ids_and_lengths), batch["ids"].type
        )
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", recoded)


def _compress_ids(ids: bytes, length: int) -> bytes:
    """Compress token IDs, grouping their mostly zero high 16 bits for a better compression ratio."""
    halves = np.frombuffer(ids, _HALF_ID_DTYPE).reshape(length, 2)
    return pa.compress(halves.T.tobytes(), "zstd", asbytes=True)


def _decompress_ids(compressed: bytes, length: int) -> bytes:
    halves = pa.decompress(compressed, length * TOKEN_ID_DTYPE.itemsize, "zstd")
    return np.frombuffer(halves, _HALF_ID_DTYPE).reshape(2, length).T.tobytes()


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece's ``number``, ``length`` and zero-based ``rank`` within that length.

    To limit skew, the n pieces of each length are hash-partitioned into sqrt(n) slices and ranked
    within them, so the most common length costs little more per task than any other.
    """
    slice_counts = pa.table(
        {
            "length": pa.array(histogram.keys(), pa.int64()),
            "slices": pa.array(map(isqrt, histogram.values()), pa.int64()),
        }
    )
    # Small enough to broadcast: at most one row per possible length.
    slice_lookup = F.broadcast(pieces.sparkSession.createDataFrame(slice_counts))
    salt = F.pmod(F.xxhash64("doc_id", "start"), "slices")
    salted = pieces.join(slice_lookup, "length").withColumn("slice", salt)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        salted.groupBy("length", "slice").count().withColumn("before", rank_offset)
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "doc_id", "start", "hash", "number"
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return salted.join(slice_offsets, ["length", "slice"]).select(
        "number", "length", rank.alias("rank")
    )


def _build_bucketed_plan(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build the packing plan, with one row per placement and rank ``bucket`` that it overlaps."""
    flat_placements = array("q")
    for placement in pack_shortest_first(histogram, capacity):
        flat_placements.extend(placement)
    columns = np.array(flat_placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(pa.table(list(columns), Placement._fields))
    first_bucket = F.expr(f"first_rank div {_RANKS_PER_BUCKET}")
    last_bucket = F.expr(f"(first_rank + count - 1) div {_RANKS_PER_BUCKET}")
    return explode_range(plan, first_bucket, last_bucket, "bucket")
