"""Imputation of missing release years in the song catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.nulls import empty_to_null
from spinlake.operators.joins import lookup_join

_ARTIST_KEYS = ["artist_id", "artist_name"]


def estimate_release_years(catalogue: DataFrame) -> DataFrame:
    """Impute an ``estimated_year`` for each song without a known year.

    Careers are short relative to the span of the catalogue, so the estimate is the median known
    year for the song's artist id, falling back to its artist name and then to the global median.
    """
    dated_records = catalogue.filter(F.col("year") > 0)
    undated_songs = (
        catalogue.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count_if(F.col("year") > 0).alias("dated_records"),
            *(F.min(empty_to_null(key)).alias(key) for key in _ARTIST_KEYS),
        )
        .filter(F.col("dated_records") == 0)
    )
    for key in _ARTIST_KEYS:
        medians = dated_records.groupBy(key).agg(_median_year().alias(f"by_{key}"))
        undated_songs = lookup_join(undated_songs, medians, [key], "left")
    global_median = dated_records.select(_median_year()).scalar()
    estimate = F.coalesce(*(f"by_{key}" for key in _ARTIST_KEYS), global_median)
    return undated_songs.select("song_id", estimate.alias("estimated_year"))


def with_later_year(estimates: DataFrame, new_records: DataFrame) -> DataFrame:
    """Add ``later_year`` from subsequent catalogue corrections, for evaluating the estimates."""
    dated_records = new_records.filter(F.col("year") > 0)
    corrections = dated_records.groupBy("song_id").agg(
        F.max("year").alias("later_year")
    )
    return estimates.join(corrections, "song_id", "left")


def _median_year() -> Column:
    """Return an aggregate for the rounded median year.

    Its buffer holds one counter per distinct year, regardless of the number of songs.
    """
    return F.floor(F.median("year") + 0.5)
