"""End-to-end tests for building a data lake from raw files and running its jobs from the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spinlake import cli
from spinlake.model.layouts import SONGPLAYS, USERS
from spinlake.quality.integrity import check_foreign_keys
from spinlake.sources.archive import LINE_COLUMNS
from spinlake.sources.tables import Table
from tests.builders import to_raw_event, at, make_event, record, write_files
from tests.comparison import list_data_files, collect_row_counts

EVENTS = [
    make_event(),
    make_event(level="paid", ts=at("2018-06-16")),
    make_event(user_id="2", song="New", ts=at("2018-07-01")),
    make_event(user_id="3", ts=None),
    make_event(user_id="3", page="CloseAccount"),
]


def write_feeds(root: Path, records: list[dict], events: list[dict]) -> str:
    raw_events = [to_raw_event(event) for event in events]
    files = {
        "song_data/A/B/C/a.json": records,
        "log-data/2018/06/2018-06-16-events.json": raw_events,
    }
    return write_files(root, files)


@pytest.fixture
def feeds(tmp_path) -> str:
    return write_feeds(tmp_path / "feeds", [record(artist_id="007")], EVENTS)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "lake")


def test_cli_runs_full_lake_lifecycle(spark, feeds, root, tmp_path, capsys):
    new_song = record(song_id="S2", title="New", artist_id="A2")
    delivery_dir = write_feeds(
        tmp_path / "delivery", [new_song], [EVENTS[0], make_event(user_id="4")]
    )

    def run_cli(command: str) -> str:
        cli.main([*command.split(), "--lake", root])
        return capsys.readouterr().out

    run_cli(f"build --feeds {feeds} --maintained")
    run_cli(f"backfill --feeds {feeds} --month 2018-06")
    run_cli(f"load --feeds {feeds} --delivery {delivery_dir} --load-id july")
    run_cli(f"rematch --delivery {delivery_dir} --load-id july")
    run_cli(f"erase --feeds {feeds}")
    run_cli("compact")

    songplays = Table(spark, root, SONGPLAYS)
    expected = {("1", "S1"): 2, ("2", "S2"): 1, ("4", "S1"): 1}
    assert collect_row_counts(songplays.read(), "user_id", "song_id") == expected
    assert set(collect_row_counts(Table(spark, root, USERS).read(), "user_id")) == {
        ("1",),
        ("2",),
        ("4",),
    }
    assert len(list_data_files(f"{songplays.path}/year=2018/month=6")) == 1
    assert set(collect_row_counts(check_foreign_keys(spark, root), "orphaned")) == {
        (0,)
    }
    assert "artist_latitude: double" in run_cli("describe")
    assert "paid" in run_cli(f"report --into {tmp_path}/report --year 2018 --by-level")

    cli.main(
        [
            "sql",
            "SELECT count(*) AS n FROM songplays",
            "--lake",
            root,
            "--save",
            f"{root}/n",
        ]
    )
    assert collect_row_counts(spark.read.parquet(f"{root}/n")) == {(4,): 1}

    run_cli(f"build --feeds {feeds}")
    assert collect_row_counts(songplays.read(), "user_id", "song_id") == {
        ("1", "S1"): 2,
        ("2", "S2"): 1,
    }


@pytest.mark.parametrize(
    "job, rows, set_aside",
    [
        ("songplays", 3, 0),
        ("unique_events", 2, 1),
        ("live_users", 1, 0),
        ("play_feedback", 1, 1),
    ],
)
def test_cli_runs_streaming_jobs_on_landed_files(
    spark, root, tmp_path, job, rows, set_aside
):
    events = [
        make_event(),
        make_event(),
        make_event(page="Like"),
        make_event(ts=at("2018-01-01")),
    ]
    feeds = write_feeds(tmp_path / "feeds", [record()], events)
    cli.main(
        [
            "stream",
            job,
            "--feeds",
            feeds,
            "--into",
            root,
            "--once",
            "--save",
            f"{root}/late",
        ]
    )
    has_partial_results = job in ("live_users", "play_feedback")
    output_df = (
        cli.live(spark, job, root)
        if has_partial_results
        else spark.read.parquet(f"{root}/{job}")
    )
    assert output_df.count() == rows
    assert collect_row_counts(spark.read.parquet(f"{root}/late")) == {(set_aside,): 1}


def test_cli_runs_named_queries_on_archived_feeds(spark, feeds, tmp_path, capsys):
    cli.main(["list"])
    assert "users_upsert" in capsys.readouterr().out

    incremental_feeds = write_feeds(tmp_path / "later", [], [make_event(user_id="4")])
    cli.main(
        [
            "archive",
            "--feeds",
            feeds,
            "--later",
            incremental_feeds,
            "--into",
            f"{tmp_path}/archive",
        ]
    )

    def run_query(name: str, *columns: str) -> dict:
        output_path = f"{tmp_path}/{name}"
        cli.main(
            ["query", name, "--archive", f"{tmp_path}/archive", "--save", output_path]
        )
        return dict(spark.read.parquet(output_path).select(*columns).collect())

    expected_actions = {"1": "kept", "2": "kept", "3": "kept", "4": "inserted"}
    assert run_query("users_upsert", "user_id", "action") == expected_actions
    assert run_query("scan_song_feed", "song_id", "artist_id") == {"S1": "007"}
