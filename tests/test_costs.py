"""Tests for the shuffle, file listing and memory costs of expensive jobs, using small inputs."""

import random
from datetime import date
from unittest.mock import patch

import pytest

from spinlake.learning.embeddings import train_song_embeddings
from spinlake.model import facts
from spinlake.plans.queries import songs_partition_roundtrip
from spinlake.quality.near_matches import fuzzy_match
from spinlake.sources.tables import Table
from spinlake.streaming import source
from tests.builders import (
    make_event,
    make_events_df,
    record,
    make_song_records_df,
    write_archive,
)
from tests.comparison import measured, get_physical_plan, collect_row_counts


def test_songs_round_trip_avoids_scanning_small_partition_files(spark, tmp_path):
    songs_df = songs_partition_roundtrip(
        spark, write_archive(tmp_path, song_feed=[record()])
    )
    assert collect_row_counts(songs_df) == {("S1", 200.0, "A1", 2000, "Tune"): 1}
    assert not any("artist_id=" in file for file in songs_df.inputFiles())


def test_initial_embedding_vectors_are_not_shuffled(large_spark):
    rng = random.Random(0)
    titles = [f"song {number}" for number in range(200)]
    plays_df = make_events_df(
        large_spark, *(make_event(ts=n, song=rng.choice(titles)) for n in range(999))
    )
    songs_df = make_song_records_df(
        large_spark, *(record(song_id=title, title=title) for title in titles)
    )
    shuffle_bytes = []
    for dimensions in (2, 64):
        with measured(large_spark) as metrics:
            train_song_embeddings(plays_df, songs_df, dimensions, iterations=1)
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


def test_songplays_does_not_shuffle_song_and_artist_columns(large_spark):
    plays_df = make_events_df(
        large_spark,
        make_event(length=-0.0),
        make_event(song=None),
        make_event(length=None),
    )
    song_records = [record(duration=0.0), record(title=None), record(duration=None)]
    songplays_df = facts.songplays(
        plays_df, make_song_records_df(large_spark, *song_records)
    )
    exchanges = [
        node
        for node in get_physical_plan(songplays_df).split("\n\n")
        if ") Exchange\n" in node
    ]
    assert exchanges and not any(
        "song#" in node or "artist#" in node for node in exchanges
    )
    assert collect_row_counts(songplays_df, "song_id") == {("S1",): 1, (None,): 2}


def test_fuzzy_match_segments_titles_only_in_large_artist_and_length_blocks(
    large_spark,
):
    songs = [
        (f"Title number {n * 1001:06}", "Band" if n < 20 else f"Act {n}")
        for n in range(500)
    ]
    plays = [make_event(song=f"x{title}", artist=artist) for title, artist in songs]
    song_records = [
        record(song_id=title, title=title, artist_name=artist)
        for title, artist in songs
    ]
    with measured(large_spark) as metrics:
        matches_df = fuzzy_match(
            make_events_df(large_spark, *plays),
            make_song_records_df(large_spark, *song_records),
        )
        assert collect_row_counts(matches_df, "song", "song_id") == {
            (f"x{title}", title): 1 for title, _ in songs
        }
    assert metrics["rows_shuffled"] < 20 * len(songs)


def test_replay_splits_batches_to_limit_events_per_task(spark, tmp_path):
    daily_events = [make_event(file_date=date(2018, 6, day)) for day in range(1, 7)]
    with patch.object(source, "run_until_caught_up") as mock_run:
        events_df = make_events_df(spark, *daily_events * 4)
        source.replay_events(
            events_df, lambda *_: [], str(tmp_path), batches=1, events_per_task=1
        )
    assert mock_run.call_count == 3
