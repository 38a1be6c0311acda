"""Partitioning helpers for operators: size estimation, skew detection and salting."""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
SPLITS_PER_TASK = 16


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of ``df``."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def row_salt(df: DataFrame) -> Column:
    """Return a salt hashed from the row and, to spread exact duplicates, its source partition id.

    It is deterministic and independent of row order, so a task retried after executor loss sends
    every row to the same partition. Floating-point columns are excluded for the same reason: a
    recomputed sum can differ in its last digit.
    """
    hash_columns = [
        name for name, dtype in df.dtypes if not re.search(r"\b(double|float)\b", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *hash_columns)


def broadcast_threshold_bytes(df: DataFrame) -> int:
    """Return the auto-broadcast join threshold for the session of ``df``; negative if disabled."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size or total input file size fits the broadcast threshold.

    File size counts too because Spark estimates a join as the product of its inputs. No job runs.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return min(
        int(plan.stats().sizeInBytes()), _scanned_bytes(df)
    ) <= broadcast_threshold_bytes(df)


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce a scan of small files into fewer tasks, without a shuffle or running a job.

    Spark assigns a task a few dozen files at most, however small they are. Starting that task and
    storing its rows then takes longer than reading them.
    """
    spark = scan.sparkSession
    tasks_by_size = _scanned_bytes(scan) / spark._jconf.filesMaxPartitionBytes()
    tasks_by_splits = scan.rdd.getNumPartitions() / SPLITS_PER_TASK
    cores = spark.sparkContext.defaultParallelism
    return scan.coalesce(cores * ceil(max(tasks_by_size, tasks_by_splits, 1) / cores))


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return df if is_broadcastable(df) else materialize(df)


def sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the key columns. Samples only affect how work is distributed, never its result."""
    return df.select(*keys).sample(SAMPLE_FRACTION, seed=0)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any group exceeds half the average shuffle partition size."""
    key_counts = sample_keys(df, keys).groupBy(*keys).count()
    max_count, total_count = (
        key_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return 2 * max_count * shuffle_partitions(df) > total_count


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so later steps that group by them, or a superset, share one shuffle.

    A DataFrame with a hot key is returned unchanged. Each step then partially aggregates before its
    own shuffle, which costs more in total but never sends all of that key's rows to one task.
    """
    return df if has_hot_key(df, keys) else df.repartition(*keys)


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row by its positive ``count_column``, splitting large counts across tasks."""
    return explode_range(df, F.lit(0), F.col(count_column) - 1, "_copy", chunk).drop(
        count_column, "_copy"
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, into: str, chunk: int = 10_000
) -> DataFrame:
    """Explode each row over ``first`` to ``last`` inclusive, splitting long ranges across tasks."""
    chunks = df.withColumn("_start", F.explode(F.sequence(first, last, F.lit(chunk))))
    chunk_values = F.sequence("_start", F.least(F.col("_start") + chunk - 1, last))
    repartitioned = chunks.repartition(shuffle_partitions(df), *chunks.columns)
    return repartitioned.withColumn(into, F.explode(chunk_values)).drop("_start")


def _scanned_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))
