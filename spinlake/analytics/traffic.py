"""Traffic reports: usage over time, peak concurrency and usage by client."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import (
    HOUR_MS,
    SECOND_MS,
    period_number,
    utc_date,
    utc_hour,
    year_and_month,
)
from spinlake.functions.events import (
    TRACK_COLUMNS,
    count_listeners,
    is_play,
    listening_seconds,
)
from spinlake.functions.ordering import first_row
from spinlake.functions.text import user_agent_parts
from spinlake.model.matching import key_by_track, with_match_weight
from spinlake.operators.windows import with_running_total

# Exceeds the supported date range, so a play capped at this length still ends after all others start.
_MAX_PLAY_SECONDS = 1e12


def listening_by_weekday_hour(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count fact rows and listeners for each of the 168 hours of the week (UTC, Sunday = 1)."""
    weekday_hour_cols = [
        F.dayofweek(utc_date()).alias("weekday"),
        utc_hour().alias("hour"),
    ]
    dated_plays = plays.filter(F.col("ts").isNotNull()).select(
        *weekday_hour_cols, "user_id", "level", *TRACK_COLUMNS
    )
    hourly_totals = (
        with_match_weight(dated_plays, key_by_track(catalogue), F.lit(1))
        .groupBy("weekday", "hour")
        .agg(
            F.sum("weight").alias("plays"),
            F.sum(F.when(F.col("level") == "paid", F.col("weight"))).alias(
                "paid_plays"
            ),
            count_listeners().alias("listeners"),
        )
    )
    time_spine = (
        plays.sparkSession.range(0, 168 * HOUR_MS, HOUR_MS, 1)
        .toDF("ts")
        .select(*weekday_hour_cols)
    )
    return time_spine.join(hourly_totals, ["weekday", "hour"], "left").fillna(0)


def plays_cube(plays: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and seconds by month, year and all time, cubed by level and gender.

    ``period``, ``by_level`` and ``by_gender`` distinguish subtotals from groups with a null value.
    Plays are pre-aggregated per user and month before the 12 grouping sets are applied.
    """
    group_cols = ["year", "month", "level", "gender"]
    user_totals = plays.groupBy(*year_and_month(), "level", "gender", "user_id").agg(
        F.count("*").alias("plays"), F.sum(listening_seconds()).alias("seconds")
    )
    grouping_combinations = product(
        [["year", "month"], ["year"], []], [["level"], []], [["gender"], []]
    )
    period = F.when(F.grouping("month") == 0, "month").when(
        F.grouping("year") == 0, "year"
    )
    return (
        user_totals.groupingSets(
            [
                [*period_cols, *level_cols, *gender_cols]
                for period_cols, level_cols, gender_cols in grouping_combinations
            ],
            *group_cols,
        )
        .agg(
            period.otherwise("all").alias("period"),
            (F.grouping("level") == 0).alias("by_level"),
            (F.grouping("gender") == 0).alias("by_gender"),
            F.sum("plays").alias("plays"),
            count_listeners().alias("listeners"),
            F.sum("seconds").alias("seconds"),
        )
        .select(
            "period",
            "by_level",
            "by_gender",
            *group_cols,
            "plays",
            "listeners",
            "seconds",
        )
    )


def compute_peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent plays and when it was first reached.

    Uses a sweep line: each play contributes +1 at its start and -1 at its end, so concurrency is
    the running total of these deltas in timestamp order.
    """
    valid_plays = plays.filter(F.col("ts").isNotNull() & (F.col("length") > 0))
    end_ts = (
        F.col("ts") + F.ceil(F.least("length", F.lit(_MAX_PLAY_SECONDS))) * SECOND_MS
    )
    boundary_counts = (
        valid_plays.select(F.posexplode(F.array("ts", end_ts)).alias("is_end", "ts"))
        .groupBy("ts")
        .agg(
            F.count_if(F.col("is_end") == 0).alias("starts"),
            F.sum("is_end").alias("ends"),
        )
    )
    delta = F.col("starts") - F.col("ends")
    concurrency = with_running_total(
        boundary_counts, [], "ts", period_number(HOUR_MS), delta
    )
    peak_row = first_row("ts", greatest=F.col("running_total"))
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy(utc_date().alias("play_date"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("running_total").alias("peak"),
            F.timestamp_millis(peak_row["ts"]).alias("peak_at"),
        )
    )


def usage_by_client(events: DataFrame) -> DataFrame:
    """Count events, plays, errors and users by the app, device and OS parsed from the user agent.

    Events are pre-aggregated by user agent and user to avoid running the regex on every event.
    """
    user_agent_counts = events.groupBy("user_agent", "user_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_if(F.col("page") == "Error").alias("errors"),
    )
    return user_agent_counts.groupBy(*user_agent_parts(F.col("user_agent"))).agg(
        *(F.sum(name).alias(name) for name in ("events", "plays", "errors")),
        count_listeners().alias("users"),
    )
