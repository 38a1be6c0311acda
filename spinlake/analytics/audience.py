"""Active user, retention and paid conversion reports.

The event log is reduced to one row per user and day or month before any window is applied. This
bounds each user's window partition by the number of periods, regardless of their play count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.calendar import (
    DAY_MS,
    HOUR_MS,
    period_number,
    utc_date,
    year_and_month,
)
from spinlake.functions.events import is_listener, is_play
from spinlake.functions.ordering import first_row
from spinlake.operators.joins import lookup_join
from spinlake.operators.spreading import materialize_if_needed
from spinlake.operators.unions import align_counts
from spinlake.operators.windows import with_running_total
from spinlake.sources.scratch import materialize

WEEK_DAYS = 7
MONTH_DAYS = 28


def count_rolling_active_users(plays: DataFrame) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 28-day active users for each active date.

    Each user is counted through their latest active day, so an active day contributes only until
    the user's next one. This turns distinct counts over sliding windows into plain sums.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(user_window), "day")
    span_counts = (
        _get_active_users_by_period(plays, utc_date().alias("day"))
        .select(
            "day",
            F.least(days_to_next, F.lit(MONTH_DAYS)).alias("span"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "span", "is_new")
        .count()
    )
    days_since_active = F.col("age")

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        span_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("day", days_since_active).alias("activity_date"))
        .agg(
            count_users_if(days_since_active == 0).alias("daily_users"),
            count_users_if(days_since_active < WEEK_DAYS).alias("weekly_users"),
            F.sum("count").alias("monthly_users"),
            count_users_if((days_since_active == 0) & F.col("is_new")).alias(
                "new_users"
            ),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each user's first play."""
    user_months = _get_active_users_by_period(
        plays, F.trunc(utc_date(), "month").alias("month")
    )
    years_since = F.year("month") - F.year("cohort_month")
    months_since = years_since * 12 + F.month("month") - F.month("cohort_month")
    # Every user is active in their first month, so the maximum count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_listening_streaks(plays: DataFrame) -> DataFrame:
    """Compute each listener's longest streak of consecutive active days and longest inactive gap."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    streaks = (
        _get_active_users_by_period(plays, utc_date().alias("day"))
        .withColumns(
            {
                # Gaps and islands: the date minus its row number is constant within a streak.
                "streak": F.unix_date("day") - F.row_number().over(user_window),
                "idle_before": F.datediff("day", F.lag("day").over(user_window)) - 1,
            }
        )
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("idle_before").alias("idle_before"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").cast("int").alias("longest_streak"),
        first_row("start", greatest=F.col("days"))["start"].alias("streak_start"),
        F.coalesce(F.max("idle_before"), F.lit(0)).alias("longest_gap"),
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Build the free-to-paid conversion funnel, grouped by the month of a user's first free play.

    Each step uses the user's earliest matching event at or after the previous step.
    ``median_days`` is the exact median time from the first free play to the upgrade confirmation.
    """
    funnel_events = materialize(_extract_funnel_events(events))

    def match_next_step(previous_step: DataFrame, step_name: str) -> DataFrame:
        candidates = lookup_join(
            funnel_events.filter(F.col("step") == step_name), previous_step, ["user_id"]
        )
        eligible_events = candidates.filter(F.col("ts") >= F.col("at"))
        return materialize_if_needed(
            eligible_events.groupBy("user_id", "began").agg(F.min("ts").alias("at"))
        )

    free_users = funnel_events.filter(F.col("step") == "free").selectExpr(
        "user_id", "ts AS began", "ts AS at"
    )
    offered_users = match_next_step(free_users, "Upgrade")
    confirmed_users = match_next_step(offered_users, "ConfirmUpgrade")
    paid_users = match_next_step(confirmed_users, "paid")

    cohort_cols = year_and_month("began")
    month_key = ["year", "month"]
    users_by_step = dict(
        free_listeners=free_users,
        saw_offer=offered_users,
        confirmed=confirmed_users,
        played_paid=paid_users,
    )
    step_counts = [
        df.groupBy(*cohort_cols).agg(F.count("*").alias(name))
        for name, df in users_by_step.items()
    ]
    conversion_times = confirmed_users.select(
        *cohort_cols, (F.col("at") - F.col("began")).alias("wait_ms")
    )
    return align_counts(month_key, *step_counts).join(
        _compute_monthly_median_days(conversion_times), month_key, "left"
    )


def _extract_funnel_events(events: DataFrame) -> DataFrame:
    """Extract the funnel events in a single pass over the event log.

    Keeps every visit to the two upgrade pages, but only each user's first free play and last paid
    play, which is enough to determine whether any paid play followed a confirmation.
    """
    is_upgrade_page = F.col("page").isin("Upgrade", "ConfirmUpgrade")
    is_funnel_event = is_upgrade_page | (
        is_play() & F.col("level").isin("free", "paid")
    )
    step = F.when(is_upgrade_page, F.col("page")).otherwise(F.col("level"))
    return (
        events.filter(is_listener() & F.col("ts").isNotNull() & is_funnel_event)
        .withColumns({"step": step, "visit": F.when(is_upgrade_page, F.col("ts"))})
        .groupBy("user_id", "step", "visit")
        .agg(
            F.when(F.col("step") == "paid", F.max("ts"))
            .otherwise(F.min("ts"))
            .alias("ts")
        )
        .drop("visit")
    )


def _get_active_users_by_period(plays: DataFrame, period: Column) -> DataFrame:
    return (
        plays.filter(is_listener() & F.col("ts").isNotNull())
        .select("user_id", period)
        .distinct()
    )


def _compute_monthly_median_days(conversion_times: DataFrame) -> DataFrame:
    """Compute exact monthly medians from cumulative counts; ``median`` would buffer each month."""
    histogram = conversion_times.groupBy("year", "month", "wait_ms").count()
    hour_bucket = period_number(HOUR_MS, "wait_ms")
    cumulative_counts = with_running_total(
        histogram, ["year", "month"], "wait_ms", hour_bucket, F.col("count")
    )
    running_total = F.col("running_total")
    midpoint = F.col("group_total") / 2
    median_rows = cumulative_counts.filter(
        midpoint.between(running_total - F.col("count"), running_total)
    )
    return median_rows.groupBy("year", "month").agg(
        (F.avg("wait_ms") / DAY_MS).alias("median_days")
    )
