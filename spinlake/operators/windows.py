"""Window computations over groups too large for one task.

A window function sorts a whole group in one task, and a single shared account or stuck session
can make up a third of the log. These operators split each group into slices by sort key, process
the slices in parallel, and then combine the results using one or two rows from each slice.

``slice_expr`` must be non-decreasing in the sort order, such as the hour of a timestamp.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spinlake.operators.joins import lookup_join
from spinlake.sources.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark applies a filter on ``row_number`` before the shuffle as well as after it, so each task
    contributes at most ``limit`` rows to a group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column | None,
) -> DataFrame:
    """Deduplicate rows and add ``next``: the next ``order_by`` values in the group, or null.

    Rows tied on ``order_by`` have the same ``next``. Key and sort columns must not be null. Pass
    None for ``slice_expr`` only if there are no hot keys; this needs just a single shuffle.
    """
    return _with_neighbour(df, keys, order_by, F.asc, slice_expr, "next")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column | None,
) -> DataFrame:
    """Like :func:`with_next`, but add ``previous`` with the preceding values."""
    return _with_neighbour(df, keys, order_by, F.desc, slice_expr, "previous")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_expr: Column,
    amount: Column,
) -> DataFrame:
    """Add ``running_total``, the sum of ``amount`` up to and including a row, and ``group_total``.

    Keys must not be null, and rows must be unique on ``keys`` and ``order_by``.
    """
    sliced = df.withColumns({"_slice": slice_expr, "_amount": amount})
    group_window = Window.partitionBy(*keys)
    slice_offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *keys,
            "_slice",
            (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    slice_running_total = F.sum("_amount").over(
        Window.partitionBy(*keys, "_slice").orderBy(order_by)
    )
    return sliced.join(slice_offsets, [*keys, "_slice"]).select(
        *df.columns,
        (F.col("_before") + slice_running_total).alias("running_total"),
        "group_total",
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], into: str, keep: Sequence[str]
) -> DataFrame:
    """Assign consecutive row numbers starting at 1 and return them with the columns in ``keep``.

    A range sort orders the rows across partitions, and each partition numbers its own rows. These
    numbers are materialized before use so that they stay stable if tasks are retried.
    """
    numbered = materialize(
        df.orderBy(*order_by).select(
            *keep,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_count"),
        )
    )
    # One row per shuffle partition.
    partition_stats = numbered.groupBy("_part").agg(
        F.count("*").alias("rows"), F.max("_count").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_part")) - F.col("last")
    offsets = F.broadcast(partition_stats.select("_part", offset.alias("_shift")))
    row_number = F.col("_count") + F.col("_shift")
    return numbered.join(offsets, "_part").select(row_number.alias(into), *keep)


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
    slice_expr: Column | None,
    into: str,
) -> DataFrame:
    def build_window(*partition_keys: str) -> WindowSpec:
        return Window.partitionBy(*partition_keys).orderBy(*map(direction, order_by))

    lead_values = F.lead(F.struct(*order_by))
    join_keys = [*keys, *order_by]
    may_have_ties = set(df.columns) != set(join_keys)

    if slice_expr is None:
        unsliced = (
            df.repartition(*keys)
            .distinct()
            .withColumn(into, lead_values.over(build_window(*keys)))
        )
        # The default frame ends at the last tied row, whose lead is the next distinct value.
        return (
            unsliced.withColumn(into, F.last(into).over(build_window(*keys)))
            if may_have_ties
            else unsliced
        )

    slice_window = build_window(*keys, "_slice")
    sliced = (
        df.select(*join_keys)
        .distinct()
        .withColumn("_slice", slice_expr)
        .withColumns(
            {
                into: lead_values.over(slice_window),
                "_opens": F.row_number().over(slice_window) == 1,
            }
        )
        .withColumn("_closes", F.col(into).isNull())
    )
    boundary_neighbours = (
        sliced.filter("_opens OR _closes")
        .withColumn(into, lead_values.over(build_window(*keys)))
        .filter("_closes")
    )
    neighbours = (
        sliced.filter("NOT _closes")
        .unionByName(boundary_neighbours)
        .select(*join_keys, into)
    )
    return (
        lookup_join(df, neighbours, join_keys).distinct()
        if may_have_ties
        else neighbours
    )
