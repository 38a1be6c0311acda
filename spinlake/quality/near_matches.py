"""Diagnose plays with no exact catalogue match and find approximate matches.

Matching runs on distinct tracks, so its cost does not depend on how often a track was played.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.events import TRACK_COLUMNS, count_listeners
from spinlake.functions.nulls import all_not_null
from spinlake.functions.ordering import first_row
from spinlake.functions.text import (
    comparison_key,
    probe_signatures,
    partition_signatures,
)
from spinlake.model.matching import key_by_track, plays_per_track
from spinlake.operators.joins import MILD_FAN_OUT, lookup_join, skew_join
from spinlake.operators.ranges import nearest_within
from spinlake.operators.spreading import materialize_if_needed


def unmatched_reasons(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each played track with no exact match, with the reason and play and listener counts."""
    tracks = plays.groupBy(*TRACK_COLUMNS).agg(
        F.count("*").alias("plays"), count_listeners().alias("listeners")
    )
    unmatched = materialize_if_needed(
        tracks.join(
            key_by_track(catalogue).select(*TRACK_COLUMNS).distinct(),
            TRACK_COLUMNS,
            "anti",
        )
    )
    catalogue_titles = _catalogue_titles(catalogue)
    for flag, join_keys in {
        "knows_title": ["artist", "song"],
        "knows_artist": ["artist"],
    }.items():
        catalogue_keys = (
            catalogue_titles.select(*join_keys).distinct().withColumn(flag, F.lit(True))
        )
        unmatched = lookup_join(unmatched, catalogue_keys, join_keys, "left")
    reason = (
        F.when(~all_not_null(*TRACK_COLUMNS), "missing_key")
        .when(F.col("knows_artist").isNull(), "unknown_artist")
        .when(F.col("knows_title").isNull(), "unknown_title")
        .otherwise("length_differs")
    )
    return unmatched.select(
        *TRACK_COLUMNS, reason.alias("reason"), "plays", "listeners"
    )


def tolerant_match(
    plays: DataFrame, catalogue: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Match tracks on normalized title and artist, with a length difference below ``tolerance``.

    Case, whitespace and accent encoding are normalized. ``song_id`` is the candidate closest in
    length, and ``candidates`` is the number of candidate song IDs.
    """
    join_keys = {
        f"{name}_key": comparison_key(F.col(name)) for name in ("song", "artist")
    }
    tracks = plays_per_track(plays.filter(all_not_null(*TRACK_COLUMNS)))
    keyed_tracks = tracks.withColumns({**join_keys, "at": F.col("length")})
    candidates = _catalogue_songs(catalogue).withColumnsRenamed(
        {"duration": "at", "song_id": "id"}
    )
    matched = nearest_within(
        keyed_tracks, candidates.withColumns(join_keys), list(join_keys), tolerance
    )
    return matched.selectExpr(
        *TRACK_COLUMNS, "plays", "nearest_id AS song_id", "ids_within AS candidates"
    )


def fuzzy_match(
    plays: DataFrame, catalogue: DataFrame, max_edits: int = 2, tolerance: float = 0.5
) -> DataFrame:
    """Match each unknown title to the artist's similar-length song with the lowest edit distance.

    Candidates are blocked by artist and length band. In large blocks they must also share a
    substring signature, which avoids an all-pairs comparison for artists with many titles.
    Blocking does not drop any matches.
    """
    tracks = materialize_if_needed(
        plays_per_track(plays.filter(all_not_null(*TRACK_COLUMNS)))
    )
    unmatched = lookup_join(
        tracks, _catalogue_titles(catalogue).distinct(), ["artist", "song"], "anti"
    )
    grouped_songs = _catalogue_songs(catalogue).groupBy(
        F.col("song").alias("title"), "artist", "duration"
    )
    songs = materialize_if_needed(grouped_songs.agg(F.min("song_id").alias("song_id")))
    songs = songs.withColumn("band", _band(F.col("duration"), tolerance))
    large_blocks = materialize_if_needed(
        songs.groupBy("artist", "band").count().filter(F.col("count") > MILD_FAN_OUT)
    )

    def explode_signatures(df: DataFrame, signatures: Column) -> DataFrame:
        blocking_keys = F.when(
            F.isnull("count"), F.array(F.lit(0).cast("long"))
        ).otherwise(signatures)
        with_block_size = lookup_join(df, large_blocks, ["artist", "band"], "left")
        return with_block_size.select(
            *df.columns, F.explode(blocking_keys).alias("piece")
        )

    banded = _explode_length_bands(materialize_if_needed(unmatched), tolerance)
    probes = explode_signatures(banded, probe_signatures(F.col("song"), max_edits))
    titles = explode_signatures(songs, partition_signatures(F.col("title"), max_edits))
    return (
        skew_join(probes, titles, ["artist", "band", "piece"])
        .filter(F.abs(F.col("duration") - F.col("length")) < tolerance)
        .withColumn("edits", F.levenshtein("song", "title", max_edits))
        .filter(F.col("edits") >= 0)
        .groupBy(*TRACK_COLUMNS, "plays")
        .agg(first_row("edits", "song_id", "title").alias("best"))
        .select(*TRACK_COLUMNS, "best.song_id", "best.title", "best.edits", "plays")
    )


def _catalogue_titles(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song")
    )


def _band(seconds: Column, tolerance: float) -> Column:
    return F.floor(seconds / (2 * tolerance))


def _catalogue_songs(catalogue: DataFrame) -> DataFrame:
    songs_with_id = key_by_track(catalogue).filter(F.col("song_id").isNotNull())
    return songs_with_id.select(
        "song", "artist", F.col("length").alias("duration"), "song_id"
    )


def _explode_length_bands(tracks: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per track and length band that could contain a duration within tolerance."""
    bands = [
        _band(F.col("length") + offset, tolerance)
        for offset in (-tolerance, 0, tolerance)
    ]
    return tracks.withColumn("band", F.explode(F.array_distinct(F.array(*bands))))
