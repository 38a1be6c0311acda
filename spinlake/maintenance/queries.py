"""Run the maintenance jobs on scratch tables built from a feed archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.maintenance import merges
from spinlake.maintenance.level_history import build_level_history, merge_level_history
from spinlake.model import dimensions, facts
from spinlake.model.layouts import (
    MAINTAINED_SONGPLAYS,
    MAINTAINED_TIME,
    REPAIRABLE_SONGPLAYS,
    SONGPLAYS,
    TIME,
    USERS,
)
from spinlake.sources.archive import (
    catalogue,
    events,
    new_catalogue,
    new_events,
    new_plays,
    plays,
)
from spinlake.sources.scratch import new_folder
from spinlake.sources.tables import Layout, Table, create_scratch_table

_LOAD_ID = "delta"


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current user profiles after upserting the new batch."""
    table = create_scratch_table(
        merges.CURRENT_USERS, merges.initial_users(plays(spark, data_dir))
    )
    merges.merge_users(table, new_plays(spark, data_dir))
    return table.read()


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per song after upserting the new catalogue batches."""
    table = create_scratch_table(
        merges.CURRENT_SONGS, merges.initial_songs(catalogue(spark, data_dir))
    )
    merges.merge_songs(table, new_catalogue(spark, data_dir))
    return table.read()


def artists_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist after upserting the new catalogue batches field by field."""
    initial = merges.initial_artists(catalogue(spark, data_dir))
    table = create_scratch_table(merges.CURRENT_ARTISTS, initial)
    merges.merge_artists(table, new_catalogue(spark, data_dir))
    return table.read().drop("name_as_of", "location_as_of", "position_as_of")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid periods after merging the new batch."""
    table = build_level_history(new_folder(spark, "lake"), events(spark, data_dir))
    merge_level_history(table, new_events(spark, data_dir))
    return table.read().drop(*table.layout.partition_by)


def _publish_songplays(spark: SparkSession, data_dir: str, layout: Layout) -> Table:
    plays_df = plays(spark, data_dir)
    catalogue_df = catalogue(spark, data_dir)
    songplays_df = facts.maintained_songplays(
        plays_df, catalogue_df, gather=layout.gather
    )
    return create_scratch_table(layout, songplays_df, gathered=True)
