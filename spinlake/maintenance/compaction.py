"""Compact the small files produced by daily loads into as few files as possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from spinlake.operators.abbreviations import apply_with_dictionary_encoding
from spinlake.operators.joins import lookup_join
from spinlake.operators.spreading import materialize_if_needed, shuffle_partitions
from spinlake.operators.unions import align_counts
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Layout, Table


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the original files."""


def compact(table: Table, max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact each partition into the fewest files of at most ``max_rows_per_file`` rows.

    Partitions are selected by per-file row counts, without reading any columns; those already
    compact are skipped. Row counts are validated before the old files are replaced, and checksums
    of the rewritten partitions afterwards.
    Returns each partition's ``row_count``, ``files_before`` and ``files_after``.
    """
    table.recover()
    keys = table.layout.partition_by
    stats_before = materialize(_census(table.read(), keys))
    has_excess_files = F.col("files") > F.ceil(F.col("row_count") / max_rows_per_file)
    needs_compaction = has_excess_files | (F.col("largest_file") > max_rows_per_file)
    stats_after = stats_before.filter(~needs_compaction)
    if partitions := table.partitions_of(stats_before.filter(needs_compaction)):
        row_hash = F.xxhash64(*table.layout.columns)
        expected_stats = materialize(_census(table.read(partitions), keys, row_hash))
        table.rewrite(
            table.read(partitions),
            arrange=lambda df: _build_compaction_writer(
                df, table.layout, max_rows_per_file
            ),
            verify=lambda df: _require_same_rows(
                stats_before.filter(needs_compaction), _census(df, keys), keys
            ),
        )
        rewritten_stats = materialize(_census(table.read(partitions), keys, row_hash))
        _require_same_rows(expected_stats, rewritten_stats, keys)
        stats_after = stats_after.unionByName(rewritten_stats)
    return align_counts(
        keys,
        stats_after.select(*keys, "row_count"),
        stats_before.select(*keys, F.col("files").alias("files_before")),
        stats_after.select(*keys, F.col("files").alias("files_after")),
    )


def _census(
    stored: DataFrame, keys: Sequence[str], row_hash: Column | int = 0
) -> DataFrame:
    checksum = F.sum(F.lit(row_hash).cast("decimal(20)"))
    return (
        stored.groupBy(*keys, "_metadata.file_path")
        .agg(F.count("*").alias("rows"), checksum.alias("checksum"))
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("checksum").alias("checksum"),
            F.count("*").alias("files"),
            F.max("rows").alias("largest_file"),
        )
    )


def _require_same_rows(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> None:
    compare_columns = [*keys, "row_count", "checksum"]
    mismatch = (
        expected.unionByName(actual)
        .groupBy(*compare_columns)
        .count()
        .filter("count != 2")
        .first()
    )
    if mismatch:
        raise CompactionError(f"Rows differ after compaction in {mismatch}")


def _build_compaction_writer(
    stored: DataFrame, layout: Layout, max_rows: int
) -> DataFrameWriter:
    """Split each partition into full files and one remainder, with the files written in parallel.

    A row's position in its partition is its index in its file plus the row count of the preceding
    files, so the rows are numbered without a sort.
    """
    keys = layout.partition_by
    source_file = F.struct(*keys, "_metadata.file_name").alias("_source")
    indexed = stored.select(
        "*", source_file, F.col("_metadata.row_index").alias("_index")
    )
    window = Window.partitionBy(*(f"_source.{key}" for key in keys)).orderBy("_source")
    rows_before = F.sum("count").over(window) - F.col("count")
    offsets = (
        indexed.groupBy("_source")
        .count()
        .select("_source", rows_before.alias("_offset"))
    )
    target_file = F.floor((F.col("_offset") + F.col("_index")) / max_rows)
    # Materialized offsets have a known size, so they can be broadcast to avoid shuffling the rows.
    offsets = materialize_if_needed(offsets)

    def repartition_by_target_file(df: DataFrame) -> DataFrame:
        with_offsets = lookup_join(df, offsets, ["_source"])
        with_target = with_offsets.select(*stored.columns, target_file.alias("_target"))
        return with_target.repartition(shuffle_partitions(stored), *keys, "_target")

    repartitioned = apply_with_dictionary_encoding(
        indexed, layout.recurring, repartition_by_target_file
    )
    return repartitioned.select(*stored.columns).write.option(
        "maxRecordsPerFile", max_rows
    )
