"""One-dimensional nearest-neighbour search within a radius, without a range join.

A range join produces a row for every point and nearby target, which is quadratic where both are
dense. Here each target becomes an interval, and a sweep line keeps a running count of the open
intervals. Positions are bucketed into bands so that a hot key is processed by many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spinlake.operators.unions import union_by_name

_BAND_WIDTH_FACTOR = 4


def nearest_within(
    points: DataFrame, targets: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Summarize, for each point, the targets with the same key that are less than ``radius`` away.

    Both sides have their position in ``at``, and targets have an ``id``; these and the keys must
    not be null. Adds ``ids_within``, the number of distinct target ids in range, and
    ``nearest_id``, the id of the nearest one or null. Ties are broken by the smallest id.
    """

    def build_sweep_window(*order_by: Column | str) -> WindowSpec:
        band_window = Window.partitionBy(*keys, "_band").orderBy(
            *order_by, F.desc("id")
        )
        return band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def get_last_target(window: WindowSpec) -> Column:
        return F.last(
            F.when(F.isnotnull("id"), F.struct("at", "id")), ignorenulls=True
        ).over(window)

    def to_distance_key(target: Column) -> Column:
        return F.when(
            target.isNotNull(),
            target.withField("at", F.abs(target["at"] - F.col("at"))),
        )

    asc_window = build_sweep_window("at", "_turn")
    desc_window = build_sweep_window(F.desc("at"))
    nearest_id = F.least(
        to_distance_key(F.col("_below")), to_distance_key(F.col("_above"))
    )["id"]
    banded_points = points.withColumns(
        {"_band": _band(F.col("at"), radius), "_turn": F.lit(0)}
    )
    return (
        union_by_name([banded_points, _build_sweep_events(targets, keys, radius)])
        .withColumns(
            {
                "ids_within": F.sum("_step").over(asc_window),
                "_below": get_last_target(asc_window),
            }
        )
        .filter("_turn = 0 OR id IS NOT NULL")
        .withColumn("_above", get_last_target(desc_window))
        .filter("_turn = 0")
        .withColumn("nearest_id", F.when(F.col("ids_within") > 0, nearest_id))
        .select(
            *points.columns,
            "nearest_id",
            F.zeroifnull("ids_within").alias("ids_within")
        )
    )


def _band(position: Column, radius: float) -> Column:
    return F.floor(position / (_BAND_WIDTH_FACTOR * radius))


def _build_sweep_events(
    targets: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Build interval-start, target and interval-end events in each band that an interval overlaps.

    ``_step`` is the change in the number of ids in range. ``_turn`` sorts an event before (-1) or
    after (1) the points at the same position.
    """
    at = F.col("at")

    def build_boundary(side: int) -> Column:
        position = at + side * radius
        # Rounding can leave the boundary itself just inside the radius.
        tiebreaker = F.when(F.abs(position - at) < radius, side).otherwise(-side)
        return F.struct(position.alias("at"), tiebreaker.alias("_turn"))

    def build_event(sort_key: Column, delta: Column, target_id: Column) -> Column:
        return sort_key.withField("_step", delta).withField("id", target_id)

    # An interval starts only once the previous one with the same id ends, so no id counts twice.
    id_window = Window.partitionBy(*keys, "_band", "id").orderBy("at")
    bands = F.array_distinct(
        F.array(_band(at - radius, radius), _band(at + radius, radius))
    )
    intervals = (
        targets.withColumn("_band", F.explode(bands))
        .select(*keys, "_band", "id", "at")
        .distinct()
        .withColumn(
            "opens",
            F.greatest(build_boundary(-1), F.lag(build_boundary(1)).over(id_window)),
        )
        .groupBy(*keys, "_band", "at", "opens")
        .agg(F.count("*").alias("ids"), F.min("id").alias("id"))
    )
    events = F.array(
        build_event(F.col("opens"), F.col("ids"), F.lit(None)),
        build_event(F.struct(at, F.lit(-1).alias("_turn")), F.lit(0), F.col("id")),
        build_event(build_boundary(1), -F.col("ids"), F.lit(None)),
    )
    return intervals.select(*keys, "_band", F.inline(events))
