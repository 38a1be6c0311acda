"""Subscription and account-sharing reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.calendar import MINUTE_MS, period_number, utc_date
from spinlake.functions.events import is_listener
from spinlake.functions.nulls import all_not_null
from spinlake.operators.unions import align_counts


def compute_subscription_movement(history: DataFrame) -> DataFrame:
    """Compute monthly changes in paying accounts from the subscription level history.

    ``joined_paying`` counts accounts first seen on the paid level, ``upgrades`` and ``downgrades``
    count changes to and from it, and ``paying_at_end`` counts accounts whose latest known level at
    month end is paid. Months with no changes are omitted.
    """

    def truncate_to_month(timestamp_col: str) -> Column:
        return F.trunc(utc_date(F.unix_millis(timestamp_col)), "month").alias("month")

    paid_periods = history.filter(F.col("level") == "paid")
    start_counts = paid_periods.groupBy(truncate_to_month("valid_from")).agg(
        F.count_if(F.col("version") == 1).alias("joined_paying"),
        F.count_if(F.col("version") > 1).alias("upgrades"),
    )
    ended_by_month = paid_periods.filter(~F.col("is_current")).groupBy(
        truncate_to_month("valid_to")
    )
    # One row per calendar month.
    monthly_counts = align_counts(
        ["month"], start_counts, ended_by_month.agg(F.count("*").alias("downgrades"))
    )
    net_change = F.col("joined_paying") + F.col("upgrades") - F.col("downgrades")
    return monthly_counts.withColumn(
        "paying_at_end", F.sum(net_change).over(Window.orderBy("month"))
    )


def shared_accounts(plays: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Find accounts that started plays in multiple sessions within the same time slot.

    Slots are clock-aligned tumbling windows. ``active_slots`` counts slots with a play,
    ``shared_slots`` counts slots with plays in multiple sessions, and ``peak_sessions`` is the
    maximum number of sessions in any slot.
    """
    sessions_per_slot = (
        plays.filter(is_listener() & all_not_null("session_id", "ts"))
        .groupBy("user_id", period_number(slot_minutes * MINUTE_MS))
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    return (
        sessions_per_slot.groupBy("user_id")
        .agg(
            F.count("*").alias("active_slots"),
            F.count_if(F.col("sessions") > 1).alias("shared_slots"),
            F.max("sessions").alias("peak_sessions"),
        )
        .filter(F.col("shared_slots") > 0)
    )
