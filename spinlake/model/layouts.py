"""Schemas and partitioning for the five published tables."""

from spinlake.functions.events import FINGERPRINT_COLUMNS
from spinlake.sources.tables import Layout

SONGS = Layout(
    "songs",
    {
        "song_id": "string",
        "duration": "double",
        "artist_id": "string",
        "year": "bigint",
        "title": "string",
    },
    partition_by=("year", "artist_id"),
    many_partitions=True,
)

# Partitioning by year and artist creates small files. Use this if no reader needs those partitions.
SONGS_BY_YEAR = Layout(SONGS.name, SONGS.columns, partition_by=("year",))

ARTISTS = Layout(
    "artists",
    {
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "year": "bigint",
        "num_songs": "bigint",
    },
)

USERS = Layout(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
)

TIME = Layout(
    "time",
    {
        "ts": "bigint",
        "start_time": "timestamp",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    partition_by=("year", "month"),
)

SONGPLAYS = Layout(
    "songplays",
    {
        "start_time": "timestamp",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
        "year": "int",
        "month": "int",
    },
    partition_by=("year", "month"),
    recurring=("location", "user_agent"),
)

STAR_LAYOUTS = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)

TRACK_TYPE = "struct<song: string, artist: string, length: double>"

# For repairs, ``open_track`` stores the track of a play with no catalogue match, and
# ``rematched`` flags plays that were matched later.
REPAIRABLE_SONGPLAYS = SONGPLAYS.plus(open_track=TRACK_TYPE, rematched="boolean")

# For incremental loads, ``load_id`` identifies the load that inserted a row, and the fingerprint
# lets a load deduplicate re-sent events without rereading the historical log.
MAINTAINED_TIME = TIME.plus(load_id="string")
MAINTAINED_SONGPLAYS = REPAIRABLE_SONGPLAYS.plus(
    load_id="string", **dict.fromkeys(FINGERPRINT_COLUMNS, "bigint")
)

# For restatements, every row stores its ``track`` and its number of catalogue ``matches``, which
# is also its play's join fan-out. Lakes built as maintained use this layout.
RESTATABLE_SONGPLAYS = MAINTAINED_SONGPLAYS.plus(track=TRACK_TYPE, matches="bigint")
