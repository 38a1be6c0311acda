"""Churn prediction: which recently active listeners will have no plays in the coming month.

User features are snapshotted on the first day of the target month and of several preceding months.
A logistic regression is trained only on the earlier snapshots, whose labels are already known when
the target month starts.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import add_months, utc_date
from spinlake.functions.events import is_listener, is_play
from spinlake.functions.vectors import dot
from spinlake.sources.scratch import materialize

RECENT_MONTHS = 2
ACTIVITY_WINDOWS_DAYS = (7, 14, 30, 60, 120, 365)


def predict_churn(
    events: DataFrame, month: date, training_months: int = 6
) -> DataFrame:
    """Predict ``churn_probability`` in ``month`` for users with plays in the previous two months.

    ``churned`` is the observed label, included for evaluation and not used in the prediction. If
    the training months contain only one class, every user gets the smoothed training churn rate.
    """
    month_starts = [
        add_months(month, -months_ago) for months_ago in range(training_months + 1)
    ]
    snapshots = materialize(_build_feature_snapshots(events, month_starts))
    is_training = F.col("as_of") < month_starts[0]
    probability = _fit_churn_model(snapshots.filter(is_training)).alias(
        "churn_probability"
    )
    return snapshots.filter(~is_training).select("user_id", probability, "churned")


def _fit_churn_model(training_snapshots: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``features``."""
    examples = training_snapshots.select(
        array_to_vector("features").alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    num_examples, num_churned = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_churned in (0, num_examples):
        return F.lit((num_churned + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(examples)
    weights = F.lit(model.coefficients.toArray().tolist())
    return 1 / (1 + F.exp(-(dot(F.col("features"), weights) + model.intercept)))


def _build_feature_snapshots(events: DataFrame, month_starts: list[date]) -> DataFrame:
    daily_activity = (
        events.filter(is_listener() & F.col("ts").isNotNull())
        .groupBy("user_id", utc_date().alias("day"))
        .agg(
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_play() & (F.col("level") == "paid")).alias("paid_plays"),
            F.count_if(F.col("page").isin("Dislike", "Error")).alias("annoyances"),
            F.count_if(F.col("page") == "ConfirmDowngrade").alias("downgrades"),
            F.count_if(F.col("page") == "CloseAccount").alias("closings"),
        )
    )
    day = F.col("day")
    as_of = F.col("as_of")
    has_plays = F.col("plays") > 0
    days_ago = F.when(day < as_of, F.datediff(as_of, day))

    def trailing_sum(value: Column, window_days: int) -> Column:
        return F.sum(F.when(days_ago <= window_days, value).otherwise(0))

    def has_plays_between(start: Column, end: Column) -> Column:
        return F.bool_or(has_plays & (day >= start) & (day < end))

    features = F.array(
        F.sqrt(F.min(F.when(has_plays, days_ago))),
        F.log1p(F.max(F.when(has_plays & (days_ago <= 120), days_ago))),
        *(
            F.log1p(trailing_sum(has_plays.cast("int"), days))
            for days in ACTIVITY_WINDOWS_DAYS
        ),
        F.log1p(trailing_sum(F.col("plays"), 60)),
        trailing_sum(F.col("paid_plays"), 60) / (trailing_sum(F.col("plays"), 60) + 1),
        F.log1p(trailing_sum(F.col("annoyances"), 60)),
        F.signum(trailing_sum(F.col("downgrades"), 60)),
        F.signum(trailing_sum(F.col("closings"), 365)),
    )
    return (
        daily_activity.withColumn("as_of", F.explode(F.lit(month_starts)))
        .groupBy("user_id", "as_of")
        .agg(
            features.alias("features"),
            has_plays_between(F.add_months(as_of, -RECENT_MONTHS), as_of).alias(
                "recent"
            ),
            (~has_plays_between(as_of, F.add_months(as_of, 1))).alias("churned"),
        )
        .filter("recent")
    )
