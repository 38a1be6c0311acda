"""Track each user's free and paid periods as an SCD Type 2 table that handles late-arriving events.

A late event can split a period, and only the log records when the old level was next observed. Two
narrow auxiliary tables avoid rescanning the log: every *observation* of a user's level, partitioned
by month, and each user's *opening* observation of every month. A merge reads observations only for
the months in its batch. For all other months, the opening levels and period starts are sufficient.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import HOUR_MS, period_number, utc_date, year_and_month
from spinlake.functions.events import is_listener
from spinlake.functions.nulls import all_not_null
from spinlake.operators.joins import lookup_join
from spinlake.operators.windows import with_previous, with_running_total
from spinlake.sources.scratch import materialize, scratch_scope
from spinlake.sources.tables import Layout, Table

_MONTH_COLUMNS = {"year": "int", "month": "int"}

# Periods are partitioned by their start month.
LEVEL_HISTORY = Layout(
    "level_history",
    {
        "user_id": "string",
        "version": "int",
        "level": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        **_MONTH_COLUMNS,
    },
    partition_by=tuple(_MONTH_COLUMNS),
)
LEVEL_OBSERVATIONS = Layout(
    "level_sightings",
    {"user_id": "string", "ts": "bigint", "level": "string", **_MONTH_COLUMNS},
    tuple(_MONTH_COLUMNS),
)
MONTHLY_OPENING_LEVELS = replace(LEVEL_OBSERVATIONS, name="level_openings")


def level_history(events: DataFrame) -> DataFrame:
    """Return one row per user and contiguous period at one level, ending where the next begins."""
    return _build_validity_periods(
        _find_change_candidates(_extract_observations(events))
    )


def build_level_history(root: str, events: DataFrame) -> Table:
    """Publish the level history under ``root``, with the auxiliary tables used by later merges."""
    history, observations, opening_levels = _get_history_tables(
        Table(events.sparkSession, root, LEVEL_HISTORY)
    )
    with scratch_scope(history.spark):
        observations.overwrite(
            _extract_observations(events).select("*", *year_and_month())
        )
        opening_levels.overwrite(_get_monthly_opening_levels(observations.read()))
        history.overwrite(level_history(observations.read()))
    return history


def merge_level_history(table: Table, new_events: DataFrame) -> None:
    """Merge a batch into an existing history, rewriting only the months whose periods change.

    Duplicate observations have no effect, so the merge is safe to rerun, even after a failure.
    """
    history, observations, opening_levels = _get_history_tables(table)
    history.recover()
    opening_levels.recover()
    with scratch_scope(table.spark):
        incoming = materialize(
            _extract_observations(new_events).select("*", *year_and_month())
        )
        if not (months := observations.partitions_of(incoming)):
            return
        observations.append(incoming)
        opening_levels.rewrite(_get_monthly_opening_levels(observations.read(months)))

        affected_users = materialize(incoming.select("user_id").distinct())
        existing = lookup_join(history.read(), affected_users, ["user_id"], "semi")
        period_starts = _extract_observations(
            existing.withColumn("ts", F.unix_millis("valid_from"))
        )
        user_observations = lookup_join(
            observations.read(months).union(opening_levels.read()),
            affected_users,
            ["user_id"],
            "semi",
        )
        recomputed = materialize(
            level_history(
                materialize(
                    _extract_observations(user_observations).union(period_starts)
                )
            )
        )

        diff = (
            existing.unionByName(recomputed)
            .groupBy(*recomputed.columns)
            .count()
            .filter("count = 1")
        )
        if changed_months := history.partitions_of(diff):
            unaffected = lookup_join(
                history.read(changed_months), affected_users, ["user_id"], "anti"
            )
            history.rewrite(
                unaffected.unionByName(history.within(recomputed, changed_months)),
                changed_months,
            )


def _get_history_tables(history: Table) -> tuple[Table, Table, Table]:
    return (
        history,
        replace(history, layout=LEVEL_OBSERVATIONS),
        replace(history, layout=MONTHLY_OPENING_LEVELS),
    )


def _extract_observations(events: DataFrame) -> DataFrame:
    return events.filter(is_listener() & all_not_null("ts", "level")).select(
        "user_id", "ts", "level"
    )


def _get_monthly_opening_levels(observations: DataFrame) -> DataFrame:
    level = F.max_by("level", F.struct(-F.col("ts"), "level")).alias("level")
    first_per_level = observations.groupBy("user_id", *_MONTH_COLUMNS, "level").agg(
        F.min("ts").alias("ts")
    )
    return first_per_level.groupBy("user_id", *_MONTH_COLUMNS).agg(
        level, F.min("ts").alias("ts")
    )


def _find_change_candidates(observations: DataFrame) -> DataFrame:
    """Return the observations that can start a period.

    For days on which a user has a single level, only the first observation is kept.
    """
    user_day_keys = ["user_id", "day"]
    with_day = observations.withColumn("day", utc_date())
    first_per_level = materialize(
        with_day.groupBy(*user_day_keys, "level").agg(F.min("ts").alias("ts"))
    )
    multi_level_days = (
        first_per_level.groupBy(*user_day_keys).count().filter("count > 1")
    )
    return first_per_level.unionByName(
        lookup_join(with_day, multi_level_days, user_day_keys, "semi")
    )


def _build_validity_periods(change_candidates: DataFrame) -> DataFrame:
    user_key = ["user_id"]
    hour = period_number(HOUR_MS)
    levels = change_candidates.groupBy("user_id", "ts").agg(
        F.max("level").alias("level")
    )
    changes = materialize(
        with_previous(levels, user_key, ["ts", "level"], hour)
        .filter(~F.equal_null("level", "previous.level"))
        .drop("previous")
    )
    periods = with_running_total(changes, user_key, "ts", hour, F.lit(1)).select(
        "user_id",
        F.col("running_total").cast("int").alias("version"),
        "level",
        F.timestamp_millis("ts").alias("valid_from"),
        *year_and_month(),
    )
    period_ends = periods.selectExpr(
        "user_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    with_valid_to = periods.join(period_ends, ["user_id", "version"], "left")
    return with_valid_to.withColumn("is_current", F.col("valid_to").isNull())
