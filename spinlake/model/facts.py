"""The songplays fact table, and the wide table that joins it to songs and artists."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import year_and_month
from spinlake.functions.events import (
    FINGERPRINT_COLUMNS,
    TRACK_COLUMNS,
    TRACK_KEY,
    fingerprint,
    track_key,
)
from spinlake.functions.ordering import ascending, first_row
from spinlake.model import dimensions
from spinlake.model.layouts import MAINTAINED_SONGPLAYS, SONGPLAYS
from spinlake.model.matching import key_by_track
from spinlake.operators.abbreviations import Step, apply_with_dictionary_encoding
from spinlake.operators.joins import lookup_join, popularity_join, skew_join
from spinlake.operators.spreading import has_hot_key, is_broadcastable
from spinlake.operators.windows import number_rows
from spinlake.sources.schemas import EVENT_COLUMNS
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Layout

_PLAY_FIELDS = [
    "ts",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
    *TRACK_COLUMNS,
]

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def songplays(
    plays: DataFrame,
    catalogue: DataFrame,
    carry: Sequence[str] = (),
    gather: Step | None = None,
) -> DataFrame:
    """Return one row per play and matching catalogue record, or one with null ids if unmatched.

    ``catalogue`` is the unfiltered feed, so a matched row can have a null song id. ``carry`` lists
    extra play columns to pass through. ``gather`` repartitions the rows for a write while their
    repeated strings are still dictionary-encoded.
    """
    records = _select_match_records(catalogue)

    def match_to_catalogue(df: DataFrame) -> DataFrame:
        return _match_by_key(df, records, carry).select(*SONGPLAYS.columns, *carry)

    return _match_with_dictionary_encoding(plays, records, match_to_catalogue, gather)


def maintained_songplays(
    plays: DataFrame,
    catalogue: DataFrame,
    load_id: str | None = None,
    layout: Layout = MAINTAINED_SONGPLAYS,
    gather: Step | None = None,
) -> DataFrame:
    """Return :func:`songplays` with at least the layout's load and repair metadata columns."""
    loaded_plays = plays.select(
        "*", *fingerprint(), F.lit(load_id).cast("string").alias("load_id")
    )
    match_fn = partial(
        match_loaded_plays, catalogue=catalogue, layout=layout, join=popularity_join
    )
    return _match_with_dictionary_encoding(
        loaded_plays, _select_match_records(catalogue), match_fn, gather
    )


def match_loaded_plays(
    plays: DataFrame, catalogue: DataFrame, layout: Layout, join: Join = skew_join
) -> DataFrame:
    """Build :func:`maintained_songplays` from plays that have a fingerprint and ``load_id``."""
    records = _select_match_records(catalogue).withColumn("matches", F.lit(1))
    restatement_columns = []
    if "matches" in layout.columns:
        match_counts = records.groupBy(*TRACK_COLUMNS).agg(
            F.count("*").alias("matches")
        )
        records = materialize(
            lookup_join(records.drop("matches"), match_counts, TRACK_COLUMNS)
        )
        restatement_columns = [
            F.struct(*TRACK_COLUMNS).alias("track"),
            F.zeroifnull("matches").alias("matches"),
        ]
    return _match_plays(plays, records, [*FINGERPRINT_COLUMNS, "load_id"], join).select(
        *SONGPLAYS.columns,
        F.when(F.col("matches").isNull(), F.struct(*TRACK_COLUMNS)).alias("open_track"),
        F.lit(False).alias("rematched"),
        "load_id",
        *FINGERPRINT_COLUMNS,
        *restatement_columns,
    )


def keyed_songplays(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per distinct play, with a gapless ``songplay_id`` assigned in time order.

    Re-sent events are deduplicated. If several records match, the one whose ids sort first is used.
    """
    sort_columns = ["ts", *(name for name in EVENT_COLUMNS if name != "ts")]
    plays = plays.select(*sort_columns)
    if not has_hot_key(plays, ["ts", "user_id", "song"]):
        # No event is heavily duplicated, so one range shuffle can both deduplicate and sort.
        plays = plays.repartitionByRange(
            *ascending(*sort_columns[: sort_columns.index("song") + 1])
        )
    numbered = number_rows(
        plays.distinct(), ascending(*sort_columns), "songplay_id", keep=_PLAY_FIELDS
    )
    ids_by_track = (
        _select_match_records(catalogue)
        .groupBy(*TRACK_COLUMNS)
        .agg(first_row("song_id", "artist_id").alias("first"))
        .select(*TRACK_COLUMNS, "first.song_id", "first.artist_id")
    )
    matched = _with_time_columns(
        lookup_join(numbered, ids_by_track, TRACK_COLUMNS, "left")
    )
    return matched.select("songplay_id", *SONGPLAYS.columns)


def unmatched_songplays(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the fact rows for plays with no matching catalogue record."""
    catalogue_tracks = key_by_track(catalogue).select(*TRACK_COLUMNS).distinct()
    unmatched = _with_time_columns(
        lookup_join(
            plays.select(*_PLAY_FIELDS), catalogue_tracks, TRACK_COLUMNS, "anti"
        )
    )
    null_ids = dict.fromkeys(["song_id", "artist_id"], F.lit(None).cast("string"))
    return unmatched.withColumns(null_ids).select(*SONGPLAYS.columns)


def with_songs(rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join ``title``, ``duration`` and ``song_year``. Duplicate ids in ``songs`` fan out."""
    song_details = songs.select(
        "song_id", "title", "duration", F.col("year").alias("song_year")
    )
    joined = skew_join(rows, song_details, ["song_id"], "left")
    return joined.select(*rows.columns, "title", "duration", "song_year")


def with_artist_name(rows: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``artist_name`` without adding or dropping rows."""
    joined = lookup_join(rows, dimensions.artist_names(artists), ["artist_id"], "left")
    return joined.select(*rows.columns, "artist_name")


def enriched_plays(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return :func:`songplays` joined to the songs and artists dimensions."""

    def join_dimensions(df: DataFrame) -> DataFrame:
        with_song_details = with_songs(df, dimensions.songs(catalogue))
        return with_artist_name(with_song_details, dimensions.artists(catalogue))

    return enriched_songplays(plays, catalogue, join_dimensions)


def enriched_songplays(
    plays: DataFrame, catalogue: DataFrame, enrich_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return :func:`songplays` with the columns ``enrich_fn`` joins in by song and artist id.

    If the catalogue is too large to broadcast, each of those joins would shuffle the whole log. In
    that case the played catalogue records are enriched first, then joined to the log once.
    """
    if is_broadcastable(catalogue):
        return enrich_fn(songplays(plays, catalogue))
    played_keys = plays.select(*track_key()).distinct()
    played_records = lookup_join(
        _with_track_key(_select_match_records(catalogue)),
        played_keys,
        TRACK_KEY,
        "semi",
    )
    records = materialize(enrich_fn(materialize(played_records)))
    added_columns = [
        name for name in records.columns if name not in played_records.columns
    ]
    matched = _match_with_dictionary_encoding(
        plays, records, partial(_match_keyed_records, records=records)
    )
    return matched.select(*SONGPLAYS.columns, *added_columns)


def _select_match_records(catalogue: DataFrame) -> DataFrame:
    return key_by_track(catalogue).select(*TRACK_COLUMNS, "song_id", "artist_id")


def _match_with_dictionary_encoding(
    plays: DataFrame, records: DataFrame, match_fn: Step, gather: Step | None = None
) -> DataFrame:
    """Apply ``match_fn`` and ``gather``, encoding repeated strings if either one shuffles."""
    if gather:
        return apply_with_dictionary_encoding(
            plays, SONGPLAYS.recurring, lambda df: gather(match_fn(df))
        )
    if plays.isStreaming or is_broadcastable(records):
        return match_fn(plays)
    return apply_with_dictionary_encoding(plays, SONGPLAYS.recurring, match_fn)


def _with_track_key(rows: DataFrame) -> DataFrame:
    return rows.select("*", *track_key()).drop(*TRACK_COLUMNS)


def _match_plays(
    plays: DataFrame,
    records: DataFrame,
    carry: Sequence[str] = (),
    join: Join = skew_join,
) -> DataFrame:
    return _with_time_columns(
        join(plays.select(*_PLAY_FIELDS, *carry), records, TRACK_COLUMNS, "left")
    )


def _match_by_key(
    plays: DataFrame, records: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`_match_plays`, but avoids shuffling track columns the caller does not need."""
    if plays.isStreaming or is_broadcastable(records):
        return _match_plays(plays, records, carry)
    return _match_keyed_records(plays, _with_track_key(records), carry)


def _match_keyed_records(
    plays: DataFrame, records: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    keyed_plays = _with_track_key(plays.select(*_PLAY_FIELDS, *carry))
    return _with_time_columns(popularity_join(keyed_plays, records, TRACK_KEY, "left"))


def _with_time_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", F.timestamp_millis("ts").alias("start_time"), *year_and_month()
    )
