"""Named queries that train and apply the models on a feed archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.functions.calendar import epoch_ms
from spinlake.learning import (
    churn,
    embeddings,
    forecast,
    recommendations,
    release_years,
    segments,
)
from spinlake.sources.archive import catalogue, events, new_catalogue, plays


def song_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2018, 11, 1)
) -> DataFrame:
    """Recommend ten unplayed songs per listener, based on the plays before a cutoff date."""
    training_plays = plays(spark, data_dir).filter(F.col("ts") < epoch_ms(as_of))
    return recommendations.recommend_songs(training_plays, catalogue(spark, data_dir))


def churn_prediction(
    spark: SparkSession, data_dir: str, month: date = date(2018, 12, 1)
) -> DataFrame:
    """Predict the probability that each recently active listener has no plays in a month."""
    return churn.predict_churn(events(spark, data_dir), month)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by listening hours, to schedule messages and mixes."""
    return segments.segment_listeners(plays(spark, data_dir))


def daily_plays_forecast(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Forecast daily free and paid plays for the two weeks after a year, from that year's data."""
    history_start = date(year, 1, 1)
    forecast_start = date(year + 1, 1, 1)
    return forecast.forecast_daily_plays(
        plays(spark, data_dir), history_start, forecast_start
    )


def release_year_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing release years and list them alongside the years from later corrections."""
    estimates = release_years.estimate_release_years(catalogue(spark, data_dir))
    return release_years.with_later_year(estimates, new_catalogue(spark, data_dir))


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings for similarity search and radio."""
    return embeddings.train_song_embeddings(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )
