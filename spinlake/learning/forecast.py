"""Daily play forecasts based on a linear trend and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.calendar import is_in_date_range, utc_date

SUBSCRIPTION_LEVELS = ["free", "paid"]


def forecast_daily_plays(
    plays: DataFrame, history_start: date, forecast_start: date, horizon_days: int = 14
) -> DataFrame:
    """Return ``forecast`` and ``actual`` plays per level for each day of the forecast horizon.

    The model is a least-squares fit over ``[history_start, forecast_start)``, with one intercept
    per weekday and a shared slope. Subtracting the weekday means from day numbers and counts leaves
    a univariate regression, so no solver is needed. Window partitions hold one row per day.
    """
    forecast_end = forecast_start + timedelta(days=horizon_days)
    daily_counts = (
        plays.filter(
            is_in_date_range(history_start, forecast_end)
            & F.col("level").isin(SUBSCRIPTION_LEVELS)
        )
        .groupBy("level", utc_date().alias("forecast_date"))
        .agg(F.count("*").alias("actual"))
    )
    date_spine = plays.sparkSession.range(
        0, (forecast_end - history_start).days, 1, 1
    ).select(
        F.explode(F.lit(SUBSCRIPTION_LEVELS)).alias("level"),
        F.date_add(F.lit(history_start), F.col("id").cast("int")).alias(
            "forecast_date"
        ),
        F.col("id").alias("day_number"),
    )
    series = date_spine.join(daily_counts, ["level", "forecast_date"], "left").fillna(
        {"actual": 0}
    )

    is_history = F.col("forecast_date") < forecast_start
    weekday_window = Window.partitionBy("level", F.dayofweek("forecast_date"))
    centred = series.withColumns(
        {
            "x": F.col("day_number")
            - F.avg(F.when(is_history, F.col("day_number"))).over(weekday_window),
            "usual": F.avg(F.when(is_history, F.col("actual"))).over(weekday_window),
        }
    )
    centred_actual = F.when(is_history, F.col("actual") - F.col("usual"))
    slope = F.regr_slope(centred_actual, "x").over(Window.partitionBy("level"))
    forecast = (F.col("usual") + slope * F.col("x")).alias("forecast")
    return centred.select("level", "forecast_date", forecast, "actual").filter(
        ~is_history
    )
