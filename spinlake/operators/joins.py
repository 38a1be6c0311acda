"""Equi-joins that keep tasks balanced when the join keys are skewed.

Small inputs use a plain join, which Spark plans as a broadcast join. When only the left side can be
skewed, adaptive query execution (AQE) splits its large partitions, and no job runs up front.

AQE does not help with skew on the right of a left join, or when only a key's output is large. In
those cases, hot keys are detected by sampling and each is salted over a grid of cells: a left row
is replicated across one grid row and a right row across one grid column, so every pair is joined in
exactly one cell. All other keys have a single cell and are not replicated. Sampling only affects
partitioning, never the result.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.nulls import all_not_null
from spinlake.operators.spreading import (
    broadcast_threshold_bytes,
    is_broadcastable,
    row_salt,
    sample_keys,
    shuffle_partitions,
)
from spinlake.sources.scratch import materialize

CELLS_PER_PARTITION = 4

# With at most this many right rows per key, a task's output stays proportional to its left input.
MILD_FAN_OUT = 16

_FIELD_BYTES = 8
_CELL_COLUMNS = ["_left_cell", "_right_cell"]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Null keys never match.
    """
    if is_broadcastable(lookup_df) or is_broadcastable(rows):
        return rows.join(lookup_df, list(keys), how)
    if _is_skew_join_enabled(rows):
        return _splittable_join(rows, lookup_df, keys, how)
    return _join_on_grids(rows, lookup_df, keys, how, _build_hot_key_grids(keys, rows))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames that may both have duplicate keys. ``how`` is ``inner`` or ``left``.

    A stream cannot be sampled, so skew in its micro-batches is left to AQE.
    """
    if (
        left.isStreaming
        or is_broadcastable(right)
        or (how == "inner" and is_broadcastable(left))
    ):
        return left.join(right, list(keys), how)
    right = right.filter(all_not_null(*keys))
    high_fan_out_keys = (
        right.groupBy(F.xxhash64(*keys)).count().filter(F.col("count") > MILD_FAN_OUT)
    )
    if _is_skew_join_enabled(left) and high_fan_out_keys.isEmpty():
        return _splittable_join(left, right, keys, how)
    return _join_on_grids(
        left, right, keys, how, _build_hot_key_grids(keys, left, right)
    )


def popularity_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`skew_join`, but uses a broadcast join for the most frequent left keys.

    If the right side is too large to broadcast, the hot-key rows that fit are broadcast and only
    the remaining left rows are shuffled. ``left`` is read three times, so should be a plain scan.
    """
    if (
        left.isStreaming
        or broadcast_threshold_bytes(left) <= 0
        or is_broadcastable(right)
        or is_broadcastable(left)
    ):
        return skew_join(left, right, keys, how)
    # Materialize so both branches split the left rows on exactly the same keys.
    hot_right = materialize(_select_hot_key_rows(left, right, keys))
    remaining_left = left.join(F.broadcast(hot_right.select(*keys)), list(keys), "anti")
    broadcast_joined = left.join(F.broadcast(hot_right), list(keys))
    return skew_join(remaining_left, right, keys, how).unionByName(broadcast_joined)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to a lookup table, like an inner :func:`lookup_join`.

    ``rows`` is sampled, shuffled and cached once; each call shuffles only its lookup table.
    """
    if is_broadcastable(rows):
        yield lambda lookup_df: rows.join(lookup_df, list(keys))
        return
    grids = _build_hot_key_grids(keys, rows)
    salted_keys = [*keys, *_CELL_COLUMNS]
    salted_rows = (
        _assign_grid_cells(rows, keys, grids, "left")
        .repartition(shuffle_partitions(rows), *salted_keys)
        .cache()
    )

    def join_table(lookup_df: DataFrame) -> DataFrame:
        return salted_rows.join(
            _assign_grid_cells(lookup_df, keys, grids, "right"), salted_keys
        ).drop(*_CELL_COLUMNS, "_copied")

    try:
        yield join_table
    finally:
        salted_rows.unpersist()


def _select_hot_key_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all right rows for as many of the most frequent left keys as fit in a broadcast.

    The broadcast threshold also bounds the number of keys that are ranked.
    """
    max_bytes = broadcast_threshold_bytes(left)
    fixed_row_bytes = _FIELD_BYTES * (len(right.columns) + 1)
    sampled = sample_keys(left, keys).filter(all_not_null(*keys))
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dtype) for key, dtype in sampled.dtypes)
    ).alias("_hash")
    key_counts = sampled.groupBy(key_hash).agg(F.count("*").alias("_seen"))
    hot_keys = key_counts.orderBy(F.desc("_seen"), "_hash").limit(
        max_bytes // fixed_row_bytes
    )

    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in right.dtypes
        if dtype == "string"
    )
    hashed_right = right.filter(all_not_null(*keys)).select("*", key_hash)
    broadcast_keys = (
        hashed_right.join(F.broadcast(hot_keys), "_hash")
        .groupBy("_hash", "_seen")
        .agg(
            F.count("*").alias("_rows"),
            F.sum(sum(string_sizes, F.lit(fixed_row_bytes))).alias("_bytes"),
        )
        .filter(F.col("_rows") <= MILD_FAN_OUT)
        .withColumn(
            "_so_far", F.sum("_bytes").over(Window.orderBy(F.desc("_seen"), "_hash"))
        )
        .filter(F.col("_so_far") <= max_bytes)
    )
    return hashed_right.join(F.broadcast(broadcast_keys), "_hash", "semi").drop("_hash")


def _is_skew_join_enabled(rows: DataFrame) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(rows.sparkSession.conf.get(key).lower() == "true" for key in config_keys)


def _splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join in a way that always allows AQE to split skewed partitions.

    AQE skips the split when an adjacent operator reuses the join's partitioning, such as an
    aggregation on the same keys. Adding the key hash as an extra join key prevents that reuse.
    """
    # Cast to the left key types because equal numbers of different types hash differently.
    key_hash = F.hash(
        *(F.col(key).try_cast(dtype) for key, dtype in left.select(*keys).dtypes)
    )
    left, right = (df.withColumn("_hash", key_hash) for df in (left, right))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def _build_hot_key_grids(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> DataFrame:
    """Size a salt grid for each key with a disproportionate share of either input or the output.

    There are fewer than ``3 * CELLS_PER_PARTITION`` such keys per shuffle partition, regardless of
    data size, so the result can always be broadcast.
    """

    def sample_side(df: DataFrame, is_left: bool) -> DataFrame:
        side_indicators = [
            F.lit(float(is_left)).alias("_left"),
            F.lit(float(not is_left)).alias("_right"),
        ]
        return sample_keys(df, keys).select("*", *side_indicators)

    sampled = sample_side(left, True)
    if right is not None:
        sampled = sampled.unionByName(sample_side(right, False))
    key_counts = sampled.groupBy(*keys).agg(
        *(F.sum(side).alias(side) for side in ("_left", "_right"))
    )

    left_count = F.col("_left")
    right_count = F.col("_right")
    row_counts = [left_count, right_count, left_count * right_count]
    # A single subquery lets the totals reuse the scan and shuffle of the key counts.
    totals = key_counts.select(F.array(*map(F.sum, row_counts))).scalar()
    shares = [
        F.try_divide(count, F.col("_totals")[index])
        for index, count in enumerate(row_counts)
    ]
    required_cells = F.ceil(
        F.greatest(*shares) * CELLS_PER_PARTITION * shuffle_partitions(left)
    )
    hot_keys = (
        key_counts.withColumn("_totals", totals)
        .withColumn("_cells", required_cells)
        .filter("_cells > 1")
    )

    # For a given cell count, a grid proportional to the two sides minimizes replication.
    num_cells = F.col("_cells")
    optimal_left_cells = F.ceil(
        F.sqrt(F.try_divide(num_cells * left_count, right_count))
    )
    left_cells = F.greatest(F.least(optimal_left_cells, num_cells), F.lit(1))
    return materialize(
        hot_keys.select(
            F.struct(*keys).alias("_hot_key"),
            left_cells.alias("_left_cells"),
            F.ceil(num_cells / left_cells).alias("_right_cells"),
        )
    )


def _assign_grid_cells(
    rows: DataFrame, keys: Sequence[str], grids: DataFrame, side: str
) -> DataFrame:
    """Salt each row along its side's axis of the key's grid and replicate it along the other."""
    other_side = "right" if side == "left" else "left"

    def get_axis_size(axis: str) -> Column:
        return F.coalesce(F.col(f"_{axis}_cells"), F.lit(1))

    salt = F.when(
        get_axis_size(side) > 1, F.pmod(row_salt(rows), get_axis_size(side))
    ).otherwise(0)
    return rows.join(
        F.broadcast(grids), F.struct(*keys) == F.col("_hot_key"), "left"
    ).select(
        *rows.columns,
        salt.alias(f"_{side}_cell"),
        F.explode(F.sequence(F.lit(0), get_axis_size(other_side) - 1)).alias(
            f"_{other_side}_cell"
        ),
        *([(get_axis_size(other_side) > 1).alias("_copied")] if side == "left" else []),
    )


def _join_on_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, grids: DataFrame
) -> DataFrame:
    if grids.isEmpty():
        return left.join(right, list(keys), how)
    salted_right = _assign_grid_cells(right, keys, grids, "right").withColumn(
        "_matched", F.lit(True)
    )
    joined = _assign_grid_cells(left, keys, grids, "left").join(
        salted_right, [*keys, *_CELL_COLUMNS], how
    )
    if how == "left":
        # Unmatched replicas are safe to drop: a left row is replicated only if its key exists on
        # the right, so at least one replica matches.
        joined = joined.filter(F.col("_matched").isNotNull() | ~F.col("_copied"))
    return joined.drop(*_CELL_COLUMNS, "_copied", "_matched")
