"""Listener segmentation by hour-of-day listening pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import utc_hour
from spinlake.functions.events import is_listener
from spinlake.sources.scratch import materialize


def segment_listeners(
    plays: DataFrame, num_segments: int = 4, min_plays: int = 20, num_runs: int = 2
) -> DataFrame:
    """Assign each listener a ``segment`` by k-means on their 24 hourly shares of plays.

    Listeners with fewer than ``min_plays`` plays are excluded. K-means can converge to a poor local
    optimum, so the lowest-cost model from ``num_runs`` initializations is used.
    """
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24)))
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")) - 1
    profiles = materialize(
        plays.filter(is_listener() & F.col("ts").isNotNull())
        .select("user_id", utc_hour().alias("hour"))
        .groupBy("user_id")
        .agg(F.count("*").alias("plays"), hourly_counts.alias("by_hour"))
        .filter(F.col("plays") >= min_plays)
        .select(
            "user_id",
            "plays",
            peak_hour.cast("int").alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("plays")).alias(
                "shares"
            ),
        )
    ).withColumn("features", array_to_vector("shares"))

    if profiles.isEmpty():
        predictions = profiles.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(k=num_segments, maxIter=50, tol=1e-4, predictionCol="segment")
        models = [kmeans.setSeed(seed).fit(profiles) for seed in range(num_runs)]
        predictions = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    return predictions.select("user_id", "plays", "peak_hour", "segment")
