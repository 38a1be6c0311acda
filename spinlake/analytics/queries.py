"""Report queries that read from a feed archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.analytics import (
    accounts,
    audience,
    catalogue_use,
    charts,
    legacy,
    sessions,
    sketches,
    traffic,
    usage,
)
from spinlake.functions.calendar import is_in_year
from spinlake.maintenance.level_history import level_history
from spinlake.model import dimensions
from spinlake.sources.archive import catalogue, events, plays
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import create_scratch_table


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by their row count in the fact table."""
    play_counts = usage.count_fact_rows_per_user(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )
    return usage.rank_users(play_counts)


def top_twenty_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by row count in the fact table."""
    play_counts = usage.count_fact_rows_per_user(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )
    return usage.get_top_users(play_counts, 20)


def usage_report_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all user profiles, including gender and level, by the user's play count."""
    return _rank_user_profiles(
        plays(spark, data_dir), catalogue(spark, data_dir), by_level=True
    )


def usage_report_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user names by play count."""
    return _rank_user_profiles(
        plays(spark, data_dir), catalogue(spark, data_dir), by_level=False
    )


def artists_in_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Return the artists played in the given year with their play counts."""
    plays_in_year = plays(spark, data_dir).filter(is_in_year(year))
    return usage.artists_heard(plays_in_year, catalogue(spark, data_dir))


def top_users_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy per-user counts for plays cross joined with the artists table."""
    return legacy.compute_user_cross_join_counts(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def top_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user names by their legacy cross join counts."""
    plays_df = plays(spark, data_dir)
    catalogue_df = catalogue(spark, data_dir)
    return legacy.rank_profiles_by_cross_join_count(
        plays_df, catalogue_df, by_level=False
    )


def top_user_profiles_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user profiles with the user's legacy cross join ``count``."""
    plays_df = plays(spark, data_dir)
    catalogue_df = catalogue(spark, data_dir)
    ranked_profiles = legacy.rank_profiles_by_cross_join_count(
        plays_df, catalogue_df, by_level=True
    )
    return ranked_profiles.select(
        "user_id", F.col("song_plays").alias("count"), *dimensions.PROFILE_COLUMNS
    )


def artists_in_year_cross_count(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Return the legacy per-artist cross join counts for the given year."""
    plays_in_year = plays(spark, data_dir).filter(is_in_year(year))
    return legacy.compute_artist_cross_join_counts(
        plays_in_year, catalogue(spark, data_dir)
    )


def dim_time_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy time dimension, whose hour was derived from the date and is always 0."""
    return legacy.build_time_dim_with_zero_hour(plays(spark, data_dir))


def monthly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 most played songs with their position in the previous month."""
    return charts.build_monthly_song_chart(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per location with their local share and lift."""
    return charts.top_artists_by_location(plays(spark, data_dir))


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's share of monthly listening time, as a basis for crediting artists."""
    return charts.artist_listening_share(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def user_year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-facing yearly summary of listening totals, favourites and new artists."""
    return charts.build_year_in_review(plays(spark, data_dir))


def listening_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per hour of the week to identify peak usage times."""
    return traffic.listening_by_weekday_hour(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals by period, level and gender, with all subtotals."""
    return traffic.plays_cube(plays(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent plays for capacity planning."""
    return traffic.compute_peak_concurrent_plays(plays(spark, data_dir))


def usage_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays and errors by app, device and OS to identify faulty clients."""
    return traffic.usage_by_client(events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per app session with its time range, counts, and entry and exit pages."""
    return sessions.session_summary(events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its midpoint, a negative feedback signal."""
    return sessions.compute_skip_rates(plays(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-to-song transition probabilities within sessions, for autoplay."""
    return sessions.song_transitions(plays(spark, data_dir), catalogue(spark, data_dir))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transitions within sessions, including session exits."""
    return sessions.page_flow(events(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with plays in multiple concurrent sessions."""
    return accounts.shared_accounts(plays(spark, data_dir))


def subscription_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and paying accounts per month."""
    return accounts.compute_subscription_movement(
        materialize(level_history(events(spark, data_dir)))
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 28-day active users."""
    return audience.count_rolling_active_users(plays(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new listeners."""
    return audience.cohort_retention(plays(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's longest listening streak and inactive gap as engagement metrics."""
    return audience.compute_listening_streaks(plays(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the free-to-paid funnel to measure drop-off and time to conversion."""
    return audience.build_upgrade_funnel(events(spark, data_dir))


def catalog_use_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize catalogue coverage and play concentration by release decade."""
    return catalogue_use.summarize_usage_by_decade(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and plays per five-degree grid cell for a map of artist origins."""
    return catalogue_use.aggregate_by_artist_location(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist without shuffling user IDs."""
    return sketches.estimate_artist_listeners(plays(spark, data_dir))


def approx_active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per day, week, month and year from stored daily sketches."""
    sketch_table = create_scratch_table(
        sketches.DAILY_AUDIENCE_LAYOUT, sketches.daily_audience(plays(spark, data_dir))
    )
    return sketches.roll_up_audience(sketch_table.read())


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play length percentiles by month and level."""
    return sketches.estimate_length_quantiles(plays(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks estimated to account for at least 0.1% of all plays."""
    return sketches.find_frequent_tracks(plays(spark, data_dir))


def _rank_user_profiles(
    plays_df: DataFrame, records: DataFrame, by_level: bool
) -> DataFrame:
    play_counts = usage.count_enriched_rows_per_user(plays_df, records)
    return usage.rank_profiles(dimensions.users(plays_df), play_counts, by_level)
