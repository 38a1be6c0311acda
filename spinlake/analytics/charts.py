"""Top songs and artists by month, location and listener."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.calendar import utc_date, year_and_month
from spinlake.functions.events import (
    TRACK_COLUMNS,
    count_listeners,
    fingerprint,
    is_listener,
    listening_seconds,
)
from spinlake.functions.nulls import all_not_null
from spinlake.functions.ordering import first_row
from spinlake.model.matching import artist_ids, song_ids
from spinlake.operators.joins import lookup_join
from spinlake.operators.spreading import materialize_if_needed
from spinlake.operators.windows import top_per_group
from spinlake.sources.scratch import materialize


def build_monthly_song_chart(
    plays: DataFrame, catalogue: DataFrame, size: int = 20
) -> DataFrame:
    """Return each month's most played songs with their position in the previous month, if any.

    Ranking needs only play counts per track. Distinct listener counts are expensive, so they are
    computed afterwards and only for the songs in the chart.
    """
    month_key = ["year", "month"]
    chart_key = ["year", "month", "song_id"]
    dated_plays = plays.filter(F.col("ts").isNotNull()).select(
        *year_and_month(), "user_id", *TRACK_COLUMNS
    )
    track_counts = materialize_if_needed(
        dated_plays.groupBy(*month_key, *TRACK_COLUMNS)
        .count()
        .join(song_ids(catalogue), TRACK_COLUMNS)
    )
    song_counts = track_counts.groupBy(*chart_key).agg(F.sum("count").alias("plays"))
    chart = materialize(
        top_per_group(song_counts, month_key, [F.desc("plays"), "song_id"], size)
    )

    charted_tracks = materialize_if_needed(
        song_ids(catalogue).join(chart.select(*chart_key), "song_id")
    )
    listener_counts = (
        lookup_join(dated_plays, charted_tracks, [*month_key, *TRACK_COLUMNS])
        .groupBy(*chart_key)
        .agg(count_listeners().alias("listeners"))
    )
    titles = catalogue.groupBy("song_id").agg(F.min("title").alias("title"))

    month_index = F.col("year") * 12 + F.col("month")
    song_window = Window.partitionBy("song_id").orderBy(*month_key)
    charted_last_month = F.lag(month_index).over(song_window) == month_index - 1
    previous_position = F.when(charted_last_month, F.lag("position").over(song_window))
    return (
        chart.join(listener_counts, chart_key)
        .join(titles, "song_id")
        .select(*month_key, "position", "song_id", "title", "plays", "listeners")
        .withColumn("previous_position", previous_position)
    )


def top_artists_by_location(plays: DataFrame, size: int = 5) -> DataFrame:
    """Return each location's most played artists; ``lift`` is local share / overall share."""
    valid_plays = plays.filter(all_not_null("location", "artist"))
    play_counts = materialize_if_needed(
        valid_plays.groupBy("location", "artist").count()
    )
    location_totals = play_counts.groupBy("location").agg(
        F.sum("count").alias("location_plays")
    )
    artist_totals = play_counts.groupBy("artist").agg(
        F.sum("count").alias("artist_plays")
    )
    top_artists = top_per_group(
        play_counts, ["location"], [F.desc("count"), "artist"], size
    )
    local_share = F.col("count") / F.col("location_plays")
    overall_share = F.col("artist_plays") / play_counts.select(F.sum("count")).scalar()
    return lookup_join(
        top_artists.join(location_totals, "location"), artist_totals, ["artist"]
    ).select(
        "location",
        "position",
        "artist",
        F.col("count").alias("plays"),
        local_share.alias("local_share"),
        (local_share / overall_share).alias("lift"),
    )


def artist_listening_share(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each artist's share of monthly listening time, deduplicating redelivered plays.

    Unattributed time is reported under a null artist, so shares sum to 1.
    """
    valid_plays = plays.filter(F.col("ts").isNotNull() & (F.col("length") > 0))
    deduplicated_plays = valid_plays.select(
        *fingerprint(), *year_and_month(), "level", *TRACK_COLUMNS
    ).distinct()
    paid_length = F.when(F.col("level") == "paid", F.col("length")).otherwise(0.0)
    track_totals = materialize_if_needed(
        deduplicated_plays.groupBy("year", "month", *TRACK_COLUMNS).agg(
            F.count("*").alias("plays"),
            F.sum("length").alias("seconds"),
            F.sum(paid_length).alias("paid_seconds"),
        )
    )
    artist_totals = (
        track_totals.join(artist_ids(catalogue), TRACK_COLUMNS, "left")
        .groupBy("year", "month", "artist_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("plays", "seconds", "paid_seconds"))
        )
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = F.broadcast(
        track_totals.groupBy("year", "month").agg(F.sum("seconds").alias("total"))
    )
    time_share = (F.col("seconds") / F.col("total")).alias("time_share")
    return artist_totals.join(monthly_totals, ["year", "month"]).select(
        *artist_totals.columns, time_share
    )


def build_year_in_review(plays: DataFrame) -> DataFrame:
    """Summarize listening totals, top song, top artist and new artists per listener and year."""
    user_year_key = ["user_id", "year"]
    dated_plays = plays.filter(is_listener() & F.col("ts").isNotNull()).withColumns(
        {"day": utc_date(), "year": F.year(utc_date())}
    )
    # Aggregate by day and by song in one pass; only the daily rows have a non-null day.
    grouping_sets = [[*user_year_key, "day"], [*user_year_key, "artist", "song"]]
    play_counts = materialize(
        dated_plays.groupingSets(
            grouping_sets, *user_year_key, "day", "artist", "song"
        ).agg(F.count("*").alias("count"), F.sum(listening_seconds()).alias("seconds"))
    )
    yearly_totals = (
        play_counts.filter(F.col("day").isNotNull())
        .groupBy(*user_year_key)
        .agg(
            F.sum("count").alias("plays"),
            (F.sum("seconds") / 60).alias("minutes"),
            F.count("*").alias("active_days"),
        )
    )
    song_counts = play_counts.filter(F.col("artist").isNotNull())
    first_year = F.min("year").over(Window.partitionBy("user_id", "artist"))
    artist_stats = (
        song_counts.groupBy(*user_year_key, "artist")
        .agg(F.sum("count").alias("count"))
        .withColumn("is_new", F.col("year") == first_year)
        .groupBy(*user_year_key)
        .agg(
            F.count("*").alias("artists"),
            F.count_if("is_new").alias("new_artists"),
            first_row("artist", greatest=F.col("count"))["artist"].alias("top_artist"),
        )
    )
    most_played = first_row("song", "artist", greatest=F.col("count"))
    top_songs = (
        song_counts.filter(F.col("song").isNotNull())
        .groupBy(*user_year_key)
        .agg(
            most_played["song"].alias("top_song"),
            most_played["artist"].alias("top_song_artist"),
        )
    )
    summary = reduce(
        lambda acc, df: acc.join(df, user_year_key, "left"),
        [yearly_totals, artist_stats, top_songs],
    )
    return summary.fillna({"artists": 0, "new_artists": 0})
