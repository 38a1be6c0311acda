"""Audits of the parsed feeds: profiling, key conflicts, late-arriving data and reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.calendar import utc_date, year_and_month
from spinlake.functions.events import (
    FINGERPRINT_COLUMNS,
    TRACK_COLUMNS,
    fingerprint,
    is_listener,
)
from spinlake.functions.nulls import all_not_null
from spinlake.model.matching import key_by_track
from spinlake.sources.schemas import EVENT_NAMES, LOG_FIELDS, SONG_FIELDS

_CATALOGUE_KEYS = {
    "song_id": ["song_id"],
    "track": ["title", "artist_name", "duration"],
}


def find_key_conflicts(catalogue: DataFrame) -> DataFrame:
    """Find duplicate song ids and track keys, which cause fan-out when joined to plays.

    ``variants`` counts the distinct records per key, so 1 means exact duplicates.
    """
    variants = catalogue.groupBy(*SONG_FIELDS).count()
    by_id, by_track_key = (
        variants.filter(all_not_null(*key_columns))
        .groupBy(F.lit(key_type).alias("kind"), *key_columns)
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("variants"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        for key_type, key_columns in _CATALOGUE_KEYS.items()
    )
    all_key_columns = [
        name for key_columns in _CATALOGUE_KEYS.values() for name in key_columns
    ]
    return (
        by_id.unionByName(by_track_key, allowMissingColumns=True)
        .filter(F.col("records") > 1)
        .select("kind", *all_key_columns, "records", "variants", "song_ids")
    )


def reconcile_star(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile play counts in the log with the expected fact table row counts, by month."""
    play_counts = plays.groupBy(*year_and_month(), *TRACK_COLUMNS).agg(
        F.count("*").alias("count"), F.count_if(~is_listener()).alias("anonymous")
    )
    catalogue_counts = (
        key_by_track(catalogue)
        .groupBy(*TRACK_COLUMNS)
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.isnull("song_id")).alias("null_ids"),
        )
    )
    count, matches = F.col("count"), F.col("matches")
    return (
        play_counts.join(catalogue_counts, TRACK_COLUMNS, "left")
        .fillna({"matches": 0, "null_ids": 0})
        .groupBy("year", "month")
        .agg(
            F.sum(count).alias("plays"),
            _weighted_count_if(matches == 0).alias("unmatched"),
            _weighted_count_if(matches > 1).alias("multi_matched"),
            F.sum("anonymous").alias("anonymous"),
            F.sum(count * F.greatest(matches, F.lit(1))).alias("fact_rows"),
            F.sum(count * F.col("null_ids")).alias("null_id_matches"),
            (_weighted_count_if(matches > 0) / F.sum(count)).alias("match_rate"),
        )
    )


def profile_events(events: DataFrame) -> DataFrame:
    """Profile missing values, cardinality, skew and maximum length of every log field in one pass.

    Each event is unpivoted to one row per field, with a value column for each data type so that
    numbers need not be cast to strings.
    """
    columns_by_type = {"string": "text", "bigint": "whole", "double": "real"}

    def build_field_struct(field: str, dtype: str) -> Column:
        value = F.col(EVENT_NAMES.get(field, field))
        typed_values = [
            (value if dtype == column_type else F.lit(None))
            .cast(column_type)
            .alias(column_name)
            for column_type, column_name in columns_by_type.items()
        ]
        return F.struct(F.lit(field).alias("field"), *typed_values)

    field_structs = F.array(
        *(build_field_struct(field, dtype) for field, dtype in LOG_FIELDS.items())
    )
    # An all-null event with weight 0 ensures a row for each field even if the log is empty.
    weighted = events.withColumn("weight", F.lit(1)).unionByName(
        events.sparkSession.range(0, 1, 1, 1).toDF("weight"), allowMissingColumns=True
    )
    value_counts = (
        weighted.select(F.inline(field_structs), "weight")
        .groupBy("field", *columns_by_type.values())
        .agg(F.sum("weight").alias("count"))
    )
    is_null = F.isnull("text") & F.isnull("whole") & F.isnull("real")
    return value_counts.groupBy("field").agg(
        _weighted_count_if(is_null).alias("nulls"),
        _weighted_count_if(F.col("text") == "").alias("empties"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.when(is_null, 0).otherwise(F.col("count"))).alias("top_count"),
        F.max(F.length("text")).alias("max_chars"),
    )


def audit_deliveries(events: DataFrame) -> DataFrame:
    """Count undated, early, same-day, late and redelivered events for each delivery day."""
    delay = F.col("delay")
    # After aggregation, an event has one row per delivery day, however many duplicates it had.
    first_delivery = F.min("file_date").over(Window.partitionBy(*FINGERPRINT_COLUMNS))
    return (
        events.withColumn("delay", F.datediff("file_date", utc_date()))
        .groupBy(*fingerprint(), "file_date", "delay")
        .count()
        .withColumn("first_delivery", first_delivery)
        .groupBy("file_date")
        .agg(
            F.sum("count").alias("events"),
            _weighted_count_if(delay.isNull()).alias("undated"),
            _weighted_count_if(delay < 0).alias("early"),
            _weighted_count_if(delay == 0).alias("same_day"),
            _weighted_count_if(delay > 0).alias("late"),
            F.max(delay).alias("max_delay_days"),
            _weighted_count_if(F.col("file_date") > F.col("first_delivery")).alias(
                "resent"
            ),
        )
    )


def check_delivery_volumes(
    events: DataFrame, lookback_weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Classify each day's event volume in ``verdict``, from the first delivery to the last.

    ``expected`` is the median of the same weekday in the preceding weeks. A day is 'missing' if it
    has no events, 'low' or 'high' if it deviates by more than ``factor``, and otherwise 'normal'.
    """
    # From here on there is at most one row per calendar day.
    deliveries = events.groupBy(F.col("file_date").alias("delivered")).count()
    end_date = F.coalesce(
        F.lead("delivered").over(Window.orderBy("delivered")) - 1, "delivered"
    )
    event_count = F.when(
        F.col("file_date") == F.col("delivered"), F.col("count")
    ).otherwise(0)
    daily_counts = (
        deliveries.withColumn("until", end_date)
        .withColumn("file_date", F.explode(F.sequence("delivered", "until")))
        .select("file_date", event_count.alias("events"))
    )
    weekday_window = Window.partitionBy(F.dayofweek("file_date")).orderBy("file_date")
    prior_counts = F.sort_array(
        F.collect_list("events").over(weekday_window.rowsBetween(-lookback_weeks, -1))
    )
    median_low, median_high = (
        F.get(prior_counts, ((F.size(prior_counts) - offset) / 2).cast("int"))
        for offset in (1, 0)
    )
    status = (
        F.when(F.col("events") == 0, "missing")
        .when(F.col("events") * factor < F.col("expected"), "low")
        .when(F.col("events") > F.col("expected") * factor, "high")
        .otherwise("normal")
    )
    return daily_counts.withColumn(
        "expected", (median_low + median_high) / 2
    ).withColumn("verdict", status)


def _weighted_count_if(condition: Column) -> Column:
    """Return a ``count_if`` aggregate that weights each row by its ``count`` column."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
