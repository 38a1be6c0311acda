"""Tests for streaming jobs across micro-batch boundaries and crash recovery."""

from collections import Counter
from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spinlake.model.layouts import SONGPLAYS
from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Layout, Table
from spinlake.streaming import feedback, ingest, spells, totals
from spinlake.streaming.source import run_until_caught_up
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    to_raw_event,
    at,
    make_event,
    make_events_df,
    record,
    make_song_records_df,
    write_files,
)
from tests.comparison import list_data_files, measured, collect_row_counts

# This timestamp is on both a week boundary and a month boundary.
MONDAY = at("2018-10-01")
WEDNESDAY = date(2018, 10, 3)
THURSDAY = date(2018, 10, 4)


def delete_last_commits(root: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in root.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on successive event batches, replaying each one once."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    input_dir = str(tmp_path / "inbox")
    root = tmp_path / "live"

    def run_job(job, *batches):
        for batch in batches:
            events_df = make_events_df(session, *batch)
            events_df.coalesce(1).write.parquet(input_dir, mode="append")
            stream_df = session.readStream.schema(events_df.schema).parquet(input_dir)
            run_until_caught_up(job(stream_df, str(root)))
            delete_last_commits(root)
            run_until_caught_up(job(stream_df, str(root)))
        return read_row_counts

    def read_row_counts(table: Layout | Callable, *columns: str) -> Counter:
        df = (
            table(spark, str(root))
            if callable(table)
            else Table(spark, str(root), table).read()
        )
        return collect_row_counts(df, *columns)

    return run_job


def test_each_log_file_is_ingested_once(spark, tmp_path):
    # The truncated lines are synthetic.
    lines = [
        to_raw_event(make_event(ts=5)),
        to_raw_event(make_event(ts=5)),
        {"ts": "n/a"},
        "",
        '{"ts": 9',
    ]
    lines.append('{"ts": 9},{"ts": 10}]')
    root = tmp_path / "live"
    for name in ("a", "b c"):
        files = {
            f"log-data/2018/06/{name}.json": lines,
            f"log-data/2018/{name}.json": lines,
        }
        feeds = write_files(tmp_path / "feeds", files)
        run_until_caught_up(ingest.ingest_log_files(spark, feeds, str(root)))
        delete_last_commits(root)
    assert collect_row_counts(
        ingest.ingested_files(spark, str(root), F.col("file_path"))
    ) == Counter((f"log-data/2018/06/{name}.json", 3, 2, 2, 5) for name in ("a", "b c"))


def test_plays_are_matched_regardless_of_lateness(spark, deliver):
    job = partial(ingest.match_plays, catalogue=make_song_records_df(spark, record()))
    read_row_counts = deliver(
        job,
        [make_event(), make_event(page="Home")],
        [make_event(ts=0), make_event(ts=None, song="New")],
    )
    expected = [(2018, "S1"), (1970, "S1"), (None, None)]
    assert read_row_counts(SONGPLAYS, "year", "song_id") == Counter(expected)


def test_mixing_streaming_and_batch_writes_is_rejected(spark, deliver, tmp_path):
    job = partial(ingest.match_plays, catalogue=make_song_records_df(spark, record()))
    deliver(job, [make_event()])
    songplays = Table(spark, str(tmp_path / "live"), SONGPLAYS)
    songplays_df = materialize(songplays.read())
    for write_method in (songplays.append, songplays.rewrite):
        with pytest.raises(ValueError, match="kept by a stream"):
            write_method(songplays_df)
    songplays.overwrite(songplays_df)
    with pytest.raises(ValueError, match="hide from readers"):
        deliver(job, [make_event()])


def test_removes_duplicates_within_allowed_lateness(deliver):
    first_event = make_event(ts=MONDAY)
    boundary_event = make_event(ts=MONDAY + 3 * DAY - 1)
    read_row_counts = deliver(
        ingest.deduplicate_events,
        [
            first_event,
            first_event,
            boundary_event,
            make_event(ts=at("2030-01-01"), file_date=WEDNESDAY),
        ],
        [boundary_event],
        [
            make_event(ts=MONDAY, level=level, file_date=WEDNESDAY)
            for level in ("free", None)
        ],
        [make_event(ts=MONDAY, file_date=THURSDAY), make_event(ts=None)],
    )
    expected = [(MONDAY, "free"), (MONDAY, None), (boundary_event["ts"], "free")]
    assert read_row_counts(ingest.UNIQUE_EVENTS, "ts", "level") == Counter(expected)
    expected_untimely = [(at("2030-01-01"),), (MONDAY,), (None,)]
    assert read_row_counts(ingest.UNTIMELY_EVENTS, "ts") == Counter(expected_untimely)


def test_late_plays_update_hourly_aggregates(deliver):
    read_row_counts = deliver(
        totals.hourly_plays,
        [make_event(ts=MONDAY), make_event(ts=MONDAY + 3 * DAY - 1, level=None)],
        [
            make_event(ts=MONDAY + HOUR - 1, length=-1.0, file_date=day)
            for day in (WEDNESDAY, THURSDAY)
        ],
    )
    hourly_totals = read_row_counts(
        totals.HOURLY_PLAYS, "unix_millis(hour_start)", "level", "plays", "seconds"
    )
    assert hourly_totals == Counter(
        [(MONDAY, "free", 2, 200.0), (MONDAY + 71 * HOUR, None, 1, 200.0)]
    )


def test_trending_songs_retains_counts_for_songs_outside_top_n(deliver):
    first_batch = [make_event(ts=MONDAY, song=song) for song in "aaabb"]
    read_row_counts = deliver(
        partial(totals.trending_songs, size=1), first_batch, first_batch[-2:]
    )
    top_songs = read_row_counts(
        totals.TRENDING_SONGS, "unix_millis(window_start)", "song", "plays"
    )
    assert top_songs == Counter(
        (MONDAY - hours * HOUR, "b", 4) for hours in (0, 6, 12, 18)
    )


def test_live_users_keeps_latest_profile_and_counts_plays_exactly_once(deliver):
    read_row_counts = deliver(
        totals.live_users,
        [make_event(ts=9, level="paid")],
        [make_event(ts=3), make_event(ts=None)],
    )
    users = read_row_counts(
        totals.read_live_users, "level", "first_ts", "last_ts", "plays"
    )
    assert users == {("paid", 3, 9, 3): 1}


@pytest.mark.parametrize("fold_every", [1, 200])
def test_crash_during_table_update_preserves_counts(deliver, fold_every):
    def write_partial_text_and_fail(file: Location, text: str) -> None:
        file.write_bytes(text[:9].encode())
        raise InterruptedError

    job = partial(totals.live_users, fold_every=fold_every)
    deliver(job, [make_event(), make_event()])
    with patch.object(Location, "write_text", write_partial_text_and_fail):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            deliver(job, [make_event()])
    read_row_counts = deliver(job, [make_event(user_id="2")])
    assert read_row_counts(totals.read_live_users, "user_id", "plays") == Counter(
        [("1", 3), ("2", 1)]
    )


def test_late_play_merges_sessions_across_week_boundary(deliver):
    before_ts, after_ts, isolated_ts = (
        MONDAY + offset for offset in (-30 * MINUTE, 30 * MINUTE, HOUR + 1)
    )
    first_batch = [make_event(ts=ts) for ts in (before_ts, after_ts, isolated_ts)]
    read_row_counts = deliver(
        spells.listening_spells,
        first_batch,
        [make_event(ts=MONDAY, file_date=WEDNESDAY)],
    )
    columns = ["unix_millis(first_play)", "unix_millis(last_play)", "plays"]
    expected = [(before_ts, after_ts, 3), (isolated_ts, isolated_ts, 1)]
    assert read_row_counts(spells.read_listening_spells, *columns) == Counter(expected)


def test_reaction_joins_to_play_regardless_of_arrival_order(deliver):
    def make_like(session_id: int) -> dict:
        return make_event(session_id=session_id, ts=MONDAY, page="Like")

    def make_play(session_id: int, ms_before: int, song: str) -> dict:
        return make_event(session_id=session_id, ts=MONDAY - ms_before, song=song)

    read_row_counts = deliver(
        feedback.play_feedback,
        [
            make_like(1),
            make_play(1, MINUTE, "earlier"),
            make_play(2, 10 * MINUTE, "just in reach"),
            make_like(3),
        ],
        [
            make_play(1, 0, "later"),
            make_like(1),
            make_like(2),
            make_play(3, 10 * MINUTE + 1, "out of reach"),
        ],
    )
    expected = [(1, "later"), (2, "just in reach"), (3, None)]
    assert read_row_counts(
        feedback.read_play_feedback, "session_id", "song"
    ) == Counter(expected)


@pytest.mark.parametrize(
    "job", [totals.live_users, spells.listening_spells, feedback.play_feedback]
)
def test_small_batch_on_large_table_writes_few_rows(spark, deliver, job):
    large_batch = [
        make_event(user_id=str(n), page=page)
        for n in range(2000)
        for page in ("NextSong", "Like")
    ]
    deliver(job, large_batch)
    with measured(spark) as metrics:
        deliver(job, large_batch[:10])
    assert 10 < metrics["rows_written"] <= 60


def test_session_is_finalized_once_and_out_of_order_batch_is_still_counted(deliver):
    later_batch = [make_event(ts=MONDAY + 5 * DAY)]
    read_row_counts = deliver(
        spells.listening_spells,
        [make_event(ts=MONDAY)],
        later_batch,
        [make_event(ts=MONDAY + 1)],
    )
    assert read_row_counts(spells.LISTENING_SESSIONS, "plays", "batch_id") == {
        (1, 1): 1
    }
    assert read_row_counts(spells.read_listening_spells, "plays") == {(2,): 1, (1,): 1}


def test_late_reaction_does_not_duplicate_finalized_reaction(deliver):
    earlier_events = [
        make_event(ts=MONDAY - MINUTE, page=page) for page in ("NextSong", "Like")
    ]
    late_reaction = make_event(ts=MONDAY, page="Like", file_date=WEDNESDAY)
    read_row_counts = deliver(
        feedback.play_feedback,
        [*earlier_events, make_event(ts=MONDAY + 2 * DAY)],
        [late_reaction],
    )
    actual = read_row_counts(
        feedback.read_play_feedback, "unix_millis(reacted_at)", "song"
    )
    assert actual == Counter([(MONDAY - MINUTE, "Tune"), (MONDAY, "Tune")])


def test_feedback_evicts_expired_plays_from_state(spark, deliver, tmp_path):
    def make_daily_batch(day_offset: int) -> list[dict]:
        return [
            make_event(ts=MONDAY + day_offset * DAY + HOUR, page=page)
            for page in ("NextSong", "Like")
        ]

    read_row_counts = deliver(
        feedback.play_feedback, *map(make_daily_batch, range(0, 10, 2))
    )
    assert read_row_counts(feedback.read_play_feedback, "song") == {("Tune",): 5}
    # The current and previous state slots each hold two days of events.
    assert (
        spark.read.parquet(f"{tmp_path}/live/{feedback.SEEN_EVENTS.name}").count() == 8
    )


def test_batch_writes_one_file_per_month_partition(spark, tmp_path):
    plays_df = make_events_df(
        spark, *(make_event(ts=MONDAY + n * HOUR) for n in range(-100, 100))
    )
    plays_df.repartition(8).write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(plays_df.schema).parquet(f"{tmp_path}/inbox")
    run_until_caught_up(
        ingest.match_plays(
            stream_df, str(tmp_path), make_song_records_df(spark, record())
        )
    )
    assert len(list_data_files(tmp_path / SONGPLAYS.name)) == 2
