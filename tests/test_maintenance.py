"""Tests that table maintenance jobs are incremental, idempotent and safe to restart."""

from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from spinlake.maintenance import compaction, merges
from spinlake.maintenance.compaction import CompactionError, compact
from spinlake.maintenance.level_history import build_level_history, merge_level_history
from spinlake.model import facts
from spinlake.model.layouts import MAINTAINED_SONGPLAYS
from spinlake.sources.tables import Table, create_scratch_table
from tests.builders import (
    DAY,
    at,
    make_event,
    make_events_df,
    record,
    make_song_records_df,
)
from tests.comparison import list_data_files, measured, collect_row_counts

MAY, JUNE, JULY = (at(f"2018-{month:02}-15") for month in (5, 6, 7))
LOADED_EVENTS = [
    make_event(ts=MAY, user_id="2"),
    make_event(ts=JUNE),
    make_event(ts=JUNE, song="New"),
    make_event(ts=None),
]
REDELIVERED_EVENTS = [make_event(ts=JUNE), make_event(ts=None)]
NEW_EVENTS = [
    make_event(ts=JUNE + 1),
    make_event(ts=JULY),
    make_event(ts=JULY),
    make_event(ts=JULY, song="New"),
]
EARLY, LATE = date(2019, 1, 16), date(2019, 1, 23)


@pytest.fixture
def catalogue(spark):
    return make_song_records_df(spark, record())


@pytest.fixture
def songplays(spark, catalogue) -> Table:
    songplays_df = facts.maintained_songplays(
        make_events_df(spark, *LOADED_EVENTS), catalogue
    )
    return create_scratch_table(MAINTAINED_SONGPLAYS, songplays_df)


def count_rows_by_month(table: Table) -> dict:
    return dict(table.read().groupBy("month").count().collect())


def list_may_partition_files(table: Table) -> set[str]:
    return list_data_files(f"{table.path}/year=2018/month=5")


def test_late_arriving_play_does_not_overwrite_newer_profile(spark):
    initial_df = make_events_df(
        spark, *(make_event(user_id=user, ts=JUNE) for user in "123")
    )
    ts_by_user = {"1": MAY, "2": JUNE, "3": JULY, "4": None}
    batch = [
        make_event(user_id=user, ts=ts, level="paid") for user, ts in ts_by_user.items()
    ]
    users = create_scratch_table(merges.CURRENT_USERS, merges.initial_users(initial_df))
    for actions in (["kept", "kept", "updated", "inserted"], ["kept"] * 4):
        merges.merge_users(users, make_events_df(spark, *batch))
        expected = zip("1234", ["free", "free", "paid", "paid"], actions)
        assert collect_row_counts(
            users.read(), "user_id", "level", "action"
        ) == Counter(expected)


def test_song_merge_keeps_one_row_when_year_and_artist_change(spark, catalogue):
    songs = create_scratch_table(merges.CURRENT_SONGS, merges.initial_songs(catalogue))
    versions = [
        record(year=1999, file_date=EARLY),
        record(year=0, artist_id=None, file_date=LATE),
    ]
    for action in ("updated", "kept"):
        merges.merge_songs(songs, make_song_records_df(spark, *versions))
        assert collect_row_counts(songs.read(), "year", "artist_id", "action") == {
            (0, None, action): 1
        }


def test_artist_merge_handles_missing_values_and_out_of_order_batches(spark, catalogue):
    artists = create_scratch_table(
        merges.CURRENT_ARTISTS, merges.initial_artists(catalogue)
    )
    older_record = record(
        artist_name="Old", artist_location="Port", artist_latitude=None, file_date=EARLY
    )
    newer_record = record(
        artist_name="Renamed", artist_location="", artist_longitude=None, file_date=LATE
    )
    for update in (newer_record, older_record, older_record):
        merges.merge_artists(artists, make_song_records_df(spark, update))
    actual = collect_row_counts(
        artists.read(), "artist_name", "artist_location", "artist_latitude", "is_new"
    )
    assert actual == {("Renamed", "Port", 10.0, False): 1}


def test_late_arriving_event_splits_validity_period(spark, tmp_path):
    initial_df = make_events_df(
        spark, *(make_event(ts=ts) for ts in (10, 30, 40, DAY)), make_event(user_id="2")
    )
    history = build_level_history(str(tmp_path), initial_df)
    validity_exprs = ["unix_millis(valid_from)", "unix_millis(valid_to)"]
    for _ in range(2):
        merge_level_history(
            history, make_events_df(spark, make_event(ts=20, level="paid"))
        )
        assert sorted(
            collect_row_counts(
                history.read(), "user_id", "version", "level", *validity_exprs
            )
        ) == [
            ("1", 1, "free", 10, 20),
            ("1", 2, "paid", 20, 30),
            ("1", 3, "free", 30, None),
            ("2", 1, "free", make_event()["ts"], None),
        ]


def test_merge_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    bulk_events = [
        make_event(ts=base_ts + offset)
        for base_ts in (MAY, JULY)
        for offset in range(3000)
    ]
    history = build_level_history(
        str(tmp_path),
        make_events_df(spark, *bulk_events, make_event(user_id="2", ts=0)),
    )
    unaffected_files = list_data_files(f"{history.path}/year=1970")
    with measured(spark) as metrics:
        merge_level_history(
            history, make_events_df(spark, make_event(ts=JUNE, level="paid"))
        )
    assert (
        metrics["rows_read"] < 300
        and list_data_files(f"{history.path}/year=1970") == unaffected_files
    )
    periods = collect_row_counts(
        history.read().filter("user_id = '1'"), "unix_millis(valid_from)", "level"
    )
    assert sorted(periods) == [(MAY, "free"), (JUNE, "paid"), (JULY, "free")]


def test_compaction_writes_partition_once_and_skips_hashing_others(
    spark, songplays, catalogue
):
    songplays.append(
        facts.maintained_songplays(
            make_events_df(spark, *[make_event(ts=JUNE)] * 998), catalogue
        )
    )
    with patch.object(
        compaction, "_census", wraps=compaction._census
    ) as stats_spy, measured(spark) as metrics:
        compact(songplays)
    hashed_files = [
        file
        for call in stats_spy.call_args_list
        if call.args[2:]
        for file in call.args[0].inputFiles()
    ]
    assert hashed_files and all("month=6" in file for file in hashed_files)
    assert 1000 <= metrics["rows_written"] < 1010


def test_compaction_minimizes_file_count_within_row_limit(spark, songplays, catalogue):
    for count in (1, 2, 9, 3):
        plays_df = make_events_df(
            spark, make_event(ts=None), *[make_event(ts=JUNE)] * count
        )
        songplays.append(facts.maintained_songplays(plays_df, catalogue))
    rows_before = collect_row_counts(songplays.read())
    may_files = list_may_partition_files(songplays)

    report_df = compact(songplays, max_rows_per_file=6)
    counts = collect_row_counts(
        report_df, "month", "row_count", "files_before", "files_after"
    )
    assert set(counts) == {(5, 1, 1, 1), (6, 17, 5, 3), (None, 5, 5, 1)}
    assert (
        max(collect_row_counts(songplays.read().select(F.input_file_name())).values())
        <= 6
    )
    assert (
        collect_row_counts(songplays.read()),
        list_may_partition_files(songplays),
    ) == (rows_before, may_files)


def test_compaction_preserves_original_files_if_rewrite_drops_rows(
    spark, songplays, catalogue
):
    songplays.append(
        facts.maintained_songplays(make_events_df(spark, *LOADED_EVENTS), catalogue)
    )
    original_files = list_data_files(songplays.path)
    original_rewrite = Table.rewrite

    def rewrite_dropping_rows(table, df, **options):
        original_rewrite(table, df.filter("song_id IS NOT NULL"), **options)

    with patch.object(Table, "rewrite", rewrite_dropping_rows), pytest.raises(
        CompactionError
    ):
        compact(songplays)
    assert list_data_files(songplays.path) == original_files
