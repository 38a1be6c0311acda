"""Current-state tables with one row per user, song or artist, and the upserts that update them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.nulls import all_not_null, empty_to_null
from spinlake.functions.ordering import first_row
from spinlake.model.dimensions import latest_users
from spinlake.model.layouts import USERS
from spinlake.sources.tables import Layout, Table

# ``action`` records what the last merge did to a row: 'inserted', 'updated' or 'kept'.
CURRENT_USERS = Layout(
    "current_users", {**USERS.columns, "last_ts": "bigint", "action": "string"}
)

CURRENT_SONGS = Layout(
    "current_songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "bigint",
        "duration": "double",
        "action": "string",
    },
)

# Each group of artist attributes is stored with the date of its source batch.
_ARTIST_ATTRIBUTE_GROUPS = {
    "name_as_of": ["artist_name"],
    "location_as_of": ["artist_location"],
    "position_as_of": ["artist_latitude", "artist_longitude"],
}

CURRENT_ARTISTS = Layout(
    "current_artists",
    {
        "artist_id": "string",
        "artist_name": "string",
        "artist_location": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "is_new": "boolean",
        **dict.fromkeys(_ARTIST_ATTRIBUTE_GROUPS, "date"),
    },
)


def initial_users(plays: DataFrame) -> DataFrame:
    """Return the initial load of :data:`CURRENT_USERS`."""
    return latest_users(plays).withColumn("action", F.lit("inserted"))


def merge_users(table: Table, new_plays: DataFrame) -> None:
    """Upsert users, updating a profile only if the incoming one is strictly newer."""

    def is_newer(old: Column, new: Column) -> Column:
        is_first_timestamp = old["last_ts"].isNull() & new["last_ts"].isNotNull()
        return is_first_timestamp | (new["last_ts"] > old["last_ts"])

    _upsert_rows(table, latest_users(new_plays), "user_id", is_newer)


def initial_songs(catalogue: DataFrame) -> DataFrame:
    """Return the initial load of :data:`CURRENT_SONGS`."""
    return _get_latest_songs(_with_null_file_date(catalogue)).withColumn(
        "action", F.lit("inserted")
    )


def merge_songs(table: Table, new_records: DataFrame) -> None:
    """Upsert songs, replacing an existing row entirely with its latest incoming record."""
    _upsert_rows(
        table, _get_latest_songs(new_records), "song_id", lambda old, new: old != new
    )


def initial_artists(catalogue: DataFrame) -> DataFrame:
    """Return the initial load of :data:`CURRENT_ARTISTS`."""
    return _get_latest_artist_attributes(
        _extract_artist_attributes(_with_null_file_date(catalogue), is_new=False)
    )


def merge_artists(table: Table, new_records: DataFrame) -> None:
    """Upsert name, location and coordinates independently, so nulls never overwrite known values.

    Attributes keep their as-of dates, so batches can be merged in any order. ``is_new`` marks
    artists that were not in the initial load.
    """
    table.recover()
    table.rewrite(
        _get_latest_artist_attributes(
            table.read().unionByName(
                _extract_artist_attributes(new_records, is_new=True)
            )
        )
    )


def _upsert_rows(
    table: Table,
    incoming: DataFrame,
    key: str,
    should_update: Callable[[Column, Column], Column],
) -> None:
    table.recover()
    values = F.struct(*(name for name in incoming.columns if name != key))
    existing = table.read().select(key, values.alias("old"))
    joined = existing.join(incoming.select(key, values.alias("new")), key, "full")
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(should_update(old, new), "updated")
        .otherwise("kept")
    )
    row = F.when(action == "kept", old).otherwise(new)
    table.rewrite(
        joined.withColumns({"action": action, "row": row}).select(
            key, "row.*", "action"
        )
    )


def _with_null_file_date(catalogue: DataFrame) -> DataFrame:
    """Add a null ``file_date``, so the initial catalogue ranks as older than any batch."""
    return catalogue.withColumn("file_date", F.lit(None).cast("date"))


def _get_latest_songs(records: DataFrame) -> DataFrame:
    value_columns = ["title", "artist_id", "year", "duration"]
    return (
        records.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            first_row(*value_columns, greatest=F.unix_date("file_date")).alias("latest")
        )
        .select("song_id", *(f"latest.{name}" for name in value_columns))
    )


def _extract_artist_attributes(records: DataFrame, is_new: bool) -> DataFrame:
    text_columns = {
        name: empty_to_null(name) for name in ("artist_name", "artist_location")
    }
    as_of_columns = dict.fromkeys(_ARTIST_ATTRIBUTE_GROUPS, F.col("file_date"))
    return (
        records.filter(F.col("artist_id").isNotNull())
        .withColumns({**text_columns, **as_of_columns, "is_new": F.lit(is_new)})
        .select(*CURRENT_ARTISTS.columns)
    )


def _get_latest_artist_attributes(records: DataFrame) -> DataFrame:
    aggregations = [F.bool_and("is_new").alias("is_new")]
    for as_of, names in _ARTIST_ATTRIBUTE_GROUPS.items():
        latest = first_row(
            *names, as_of, greatest=F.unix_date(as_of), where=all_not_null(*names)
        )
        aggregations += [latest[name].alias(name) for name in (*names, as_of)]
    return records.groupBy("artist_id").agg(*aggregations)
