"""Sharded storage for a tokenized corpus, supporting sequential reads, token counts and search.

A shard holds whole documents in ascending id order. Each file consists of the 8-byte magic number
``SPLKWVM1`` and one checksummed Zstandard frame with the following little-endian layout:

=================  ==============================================================================
2 x int64          document count and token count
int64 / document   document ids, followed by document lengths
uint8 / document   null mask, 1 where the id is null
bit-planes         the tokens' wavelet matrix, highest bit first, each padded to blocks of 512 bits
=================  ==============================================================================

The Parquet table ``manifest`` lists the shards. It is written last, so its presence marks the
store as complete. Files not listed in the manifest are never read.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.llm.support import documents
from spinlake.llm.support.arrays import to_binary_array, lengths_to_offsets
from spinlake.llm.support.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from spinlake.llm.wavelet_matrix import WaveletMatrix
from spinlake.operators.spreading import shuffle_partitions
from spinlake.operators.windows import with_running_total
from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import materialize
from spinlake.sources.shipping import Batches, map_batches
from spinlake.sources.task_files import TaskFolder

SHARD_TOKENS = 1 << 22

_MAGIC = b"SPLKWVM1"
_HEADER_COUNTS = struct.Struct("<qq")
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file. Document ``i`` starts at token ``offsets[i]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        sections = [
            _HEADER_COUNTS.pack(len(self.doc_ids), self.tokens.size),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.offsets).astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.tokens.packed,
        ]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return _MAGIC + compressor.compress(b"".join(sections))

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard. Raises ``ValueError`` for unrecognized or corrupt content."""
        if not content.startswith(_MAGIC):
            raise ValueError("This is no token shard.")
        try:
            reader = pa.BufferReader(zstandard.decompress(content[len(_MAGIC) :]))
        except zstandard.ZstdError as error:
            raise ValueError(f"This token shard is damaged: {error}") from error
        n_docs, n_tokens = _HEADER_COUNTS.unpack(reader.read(_HEADER_COUNTS.size))
        doc_ids, lengths = np.frombuffer(reader.read(16 * n_docs), "<i8").reshape(
            2, n_docs
        )
        null_mask = np.frombuffer(reader.read(n_docs), bool)
        planes = np.frombuffer(reader.read(), np.uint8).reshape(
            -1, WaveletMatrix.plane_bytes(n_tokens)
        )
        return cls(
            pa.array(doc_ids, mask=null_mask),
            lengths_to_offsets(lengths),
            WaveletMatrix(n_tokens, planes),
        )


@dataclass(frozen=True)
class TokenStore:
    """Token shards in a folder shared by all executors. All operations run per shard."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        encoder: DocumentEncoder,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize the documents and write them as shards of about ``shard_tokens`` tokens.

        The folder must not already contain a store. All rows are written, including duplicates.
        Ties on id are broken by a hash of the text, and null ids sort last. Null or empty text is
        stored as just the end-of-document id, and a very long document produces an oversized
        shard. Empty input produces an empty store. Task retries are idempotent: they write the
        same files under the same names.
        """
        root = Location(self.spark, self.folder)
        if (root / "manifest").exists():
            raise FileExistsError(f"{self.folder} already holds a token store.")
        root.make_folder()
        target = TaskFolder.at(root)

        def write_shards(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            for shard_index, shard in enumerate(
                _split_into_shards(encoder, batches, shard_tokens)
            ):
                name = f"shard-{partition_id:07d}-{shard_index:05d}.wvm"
                with target.create(name) as file:
                    file.write(shard.to_bytes())
                counts = {
                    "n_tokens": shard.tokens.size,
                    "n_documents": len(shard.doc_ids),
                }
                yield pa.RecordBatch.from_pylist(
                    [{"file": name, "part": partition_id, **counts}]
                )

        # Break ties by input partition id so that duplicate rows can be split across partitions.
        sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "origin"]
        sorted_df = (
            docs_df.select(documents.doc_id(), documents.text())
            .withColumn("origin", F.spark_partition_id())
            .repartitionByRange(shuffle_partitions(docs_df), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        schema = "file string, part long, n_tokens long, n_documents long"
        shards_df = materialize(map_batches(sorted_df, write_shards, schema))
        cumulative_df = with_running_total(
            shards_df, [], "file", F.col("part"), F.col("n_tokens")
        )
        start = (F.col("running_total") - F.col("n_tokens")).alias("start")
        manifest_df = cumulative_df.select("file", start, "n_tokens", "n_documents")
        manifest_df.write.parquet(f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, global ``start``, ``n_tokens`` and ``n_documents``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start``, ``n_tokens`` and binary ``ids``."""

        def decode_documents(shard: Shard, start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(
                    shard.tokens.decode().astype(TOKEN_ID_DTYPE), shard.offsets
                ),
            }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._map_shards(self.manifest(), decode_documents, schema)

    def tokens_between(self, first: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token`` for ``[first, stop)``, reading only overlapping shards."""

        def read_range(shard: Shard, start: int) -> dict:
            positions = np.arange(
                max(first, start), min(stop, start + shard.tokens.size)
            )
            return {
                "position": positions,
                "token": shard.tokens.access(positions - start),
            }

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > first
        )
        overlapping_df = self.manifest().filter(overlaps)
        return self._map_shards(overlapping_df, read_range, "position long, token long")

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each given ``token`` from the bit-planes, without decoding."""
        unique_ids = sorted(set(tokens))

        def count_tokens(shard: Shard, _start: int) -> dict:
            counts = [shard.tokens.count(token) for token in unique_ids]
            return {
                "token": pa.array(unique_ids, pa.int64()),
                "count": pa.array(counts, pa.int64()),
            }

        shard_counts_df = self._map_shards(
            self.manifest(), count_tokens, "token long, count long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_token(shard: Shard, start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return self._map_shards(
            self.manifest(), find_token, "position long, doc_id long, offset long"
        )

    def _map_shards(
        self,
        manifest_df: DataFrame,
        shard_fn: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        source = TaskFolder.at(Location(self.spark, self.folder))

        def read_shards(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with source.open(entry["file"]) as file:
                    shard = Shard.from_bytes(file.read())
                yield pa.record_batch(shard_fn(shard, entry["start"]))

        repartitioned_df = manifest_df.repartitionByRange(
            shuffle_partitions(manifest_df), "start"
        )
        return map_batches(
            repartitioned_df.select("file", "start"), read_shards, schema
        )


def _split_into_shards(
    encoder: DocumentEncoder, batches: Batches, shard_tokens: int
) -> Iterator[Shard]:
    """Group a task's documents into shards by starting token offset, independent of batch size."""

    def assign_shards() -> Iterator[tuple[int, int | None, np.ndarray]]:
        token_offset = 0
        for chunk, ids, offsets in encoder.encode(batches):
            for doc_id, doc_tokens in zip(
                chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield token_offset // shard_tokens, doc_id, doc_tokens
                token_offset += len(doc_tokens)

    for _, shard_docs in groupby(assign_shards(), itemgetter(0)):
        _, doc_ids, ids = zip(*shard_docs)
        offsets = lengths_to_offsets(np.array([len(doc_tokens) for doc_tokens in ids]))
        yield Shard(
            pa.array(doc_ids, pa.int64()),
            offsets,
            WaveletMatrix.of(np.concatenate(ids)),
        )
