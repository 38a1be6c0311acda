"""Approximate aggregations using bounded-size sketches, for when exact results are too costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import utc_date, year_and_month
from spinlake.functions.events import TRACK_COLUMNS, is_listener
from spinlake.functions.nulls import all_not_null
from spinlake.sources.tables import Layout

DAILY_AUDIENCE_LAYOUT = Layout(
    "daily_audience", {"day": "date", "plays": "bigint", "audience": "binary"}
)

# A HyperLogLog sketch with 2**k registers has a standard error of about 1.04 / sqrt(2**k).
ARTIST_REGISTER_BITS = 12
DAY_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch overcounts by at most 3.5 / MAX_SKETCH_TRACKS of all plays.
MAX_SKETCH_TRACKS = 10_000
_MERGE_PARTITIONS = 256


def estimate_artist_listeners(plays: DataFrame) -> DataFrame:
    """Return the exact play count and estimated distinct listeners for each artist."""
    listener_sketch = F.hll_sketch_agg("user_id", ARTIST_REGISTER_BITS)
    return (
        plays.filter(is_listener() & F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_estimate(listener_sketch).alias("listeners"),
        )
    )


def daily_audience(plays: DataFrame) -> DataFrame:
    """Return the play count and a mergeable HLL sketch of listeners (up to 16 KB) per UTC day."""
    listener_sketch = F.hll_sketch_agg("user_id", DAY_REGISTER_BITS)
    return (
        plays.filter(is_listener() & F.col("ts").isNotNull())
        .groupBy(utc_date().alias("day"))
        .agg(F.count("*").alias("plays"), listener_sketch.alias("audience"))
    )


def roll_up_audience(daily_sketches: DataFrame) -> DataFrame:
    """Roll up :func:`daily_audience` to plays and estimated listeners per day/week/month/year."""
    period_starts = {unit: F.trunc("day", unit) for unit in ("week", "month", "year")}
    period_starts["day"] = F.col("day")
    period_map = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    estimated_listeners = F.hll_sketch_estimate(F.hll_union_agg("audience"))
    return (
        daily_sketches.select(
            F.explode(period_map).alias("period", "period_start"), "plays", "audience"
        )
        .groupBy("period", "period_start")
        .agg(F.sum("plays").alias("plays"), estimated_listeners.alias("listeners"))
    )


def estimate_length_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of play length by month and level."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "length", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        plays.filter(F.col("ts").isNotNull() & (F.col("length") > 0))
        .groupBy(*year_and_month(), "level")
        .agg(
            F.count("*").alias("plays"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_tracks(
    plays: DataFrame, min_share_denominator: int = 1000
) -> DataFrame:
    """Find tracks with at least ``1 / min_share_denominator`` of all plays in a single pass.

    Only sketches are shuffled, and they are merged in two stages. A sketch never undercounts, so
    no heavy hitter is missed, but a track just below the threshold may be included.
    """
    max_items_tracked = F.lit(max(MAX_SKETCH_TRACKS, 10 * min_share_denominator))
    # Add zero to normalize -0.0 to 0.0; they are equal but serialize to different JSON.
    normalized_length = (F.col("length") + 0.0).alias("length")
    tracks = plays.filter(all_not_null(*TRACK_COLUMNS)).select(
        "song", "artist", normalized_length
    )
    sketch = F.call_function(
        "approx_top_k_accumulate",
        F.to_json(F.struct(*TRACK_COLUMNS)),
        max_items_tracked,
    )
    partial_sketches = tracks.groupBy(F.spark_partition_id() % _MERGE_PARTITIONS).agg(
        sketch.alias("sketch"), F.count("*").alias("plays")
    )
    # Group by a constant so tasks with no input emit no row instead of failing on an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("plays").alias("total_plays"),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items_tracked
    )
    return (
        merged_sketch.select(F.inline(frequent_items), "total_plays")
        .filter(F.col("count") * min_share_denominator >= F.col("total_plays"))
        .withColumn("track", F.from_json("item", tracks.schema))
        .select("track.*", F.col("count").alias("plays"), "total_plays")
    )
