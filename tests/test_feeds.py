"""Tests for reading raw feeds and restoring them from an archive. Malformed lines are synthetic."""

import re
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spinlake.quality import raw_lines
from spinlake.sources import archive
from spinlake.sources.feeds import (
    LOG_FEED,
    SONG_FEED,
    HiddenFilesError,
    read_event_log,
    read_lines,
    read_song_feed,
)
from spinlake.sources.filesystem import Location
from spinlake.sources.landing import archived_path, read_numbered_lines, restore_files
from spinlake.sources.tables import Table
from tests.builders import to_raw_event, make_event, make_df, record, write_files
from tests.comparison import collect_row_counts


def test_reads_only_json_files_at_expected_depth(spark, tmp_path):
    paths = [
        "song_data/A/B/C/taken.json",
        "song_data/A/B/shallow.json",
        "song_data/A/B/C/D/deep.json",
        "song_data/song_data/A/B/C/nested.json",
        "song_data/A/B/C/copy.json.bak",
        "song_data/A/B/C/loud.JSON",
        "other/A/B/C/elsewhere.json",
    ]
    root = write_files(
        tmp_path / "a root", {path: [record(title=path)] for path in paths}
    )
    for root_variant in (root, f"{root}/", f"file://{root}"):
        assert collect_row_counts(read_song_feed(spark, root_variant), "title") == {
            (paths[0],): 1
        }


def test_malformed_lines_and_fields_do_not_affect_valid_data(spark, tmp_path):
    lines = [
        {
            "userId": 42,
            "ts": "n/a",
            "length": 200,
            "song": "Caf\u00e9",
            "new": {"a": [1]},
        },
        "   ",
        '{"userId": "7", "ts": 5, "song": "cut of',
        '[{"userId": "8"}]',
        {"USERID": "9", "ts": 6},
    ]
    events_df = read_event_log(
        spark, write_files(tmp_path, {"log-data/2018/06/a.json": lines})
    )
    assert collect_row_counts(events_df, "user_id", "ts", "length", "song") == {
        ("42", None, 200.0, "Caf\u00e9"): 1,
        (None, None, None, None): 2,
        (None, 6, None, None): 1,
    }


def test_trailing_json_array_fragments_are_malformed(spark, tmp_path):
    fragments = [
        '{"ts":1,"page":"NextSong"},{"ts":2}]',
        '{"ts":1},null] junk',
        '{"ts":1},{"seal":"0"}]',
    ]
    path = "log-data/2018/06/a.json"
    valid_line = '{"ts": 3, "seal": {"a": []}} '
    events_df = read_event_log(
        spark, write_files(tmp_path, {path: [*fragments, valid_line]})
    )
    assert collect_row_counts(events_df, "ts", "page") == {
        (None, None): 3,
        (3, None): 1,
    }
    lines_df = make_df(
        spark,
        [(path, *numbered_line) for numbered_line in enumerate(fragments)],
        **archive.LINE_COLUMNS,
    )
    assert collect_row_counts(
        raw_lines.with_rejection_reason(lines_df, LOG_FEED), "reason"
    ) == {("malformed",): 3}


@pytest.mark.parametrize(
    "name", ["2018/06/_b.json", "_x/06/c.json", "2018/.y/c.json", "2018/06/.json"]
)
def test_hidden_feed_file_raises_error_with_its_path(spark, tmp_path, name):
    allowed_paths = [
        "2018/06/a.json",
        "2018/_d=1/a.json",
        "2018/06/_SUCCESS",
        "2018/06/.a.json.crc~",
        "_x/a.json",
    ]
    root = write_files(
        tmp_path / "a root", {f"log-data/{path}": [{"ts": 1}] for path in allowed_paths}
    )
    assert read_event_log(spark, root).count() == 2
    write_files(Path(root), {f"log-data/{name}": [{"ts": 2}]})
    with pytest.raises(HiddenFilesError, match=f": log-data/{re.escape(name)}$"):
        read_event_log(spark, root)


def test_file_date_uses_filename_and_falls_back_to_modification_time(spark, tmp_path):
    filenames = ["2018-06-15-events.json", "w0_2018-06-16.json", "2018-13-45.json"]
    write_files(
        tmp_path / "feeds",
        {f"log-data/2018/06/{n}": [{"ts": i}] for i, n in enumerate(filenames)},
    )
    copy_dir = shutil.copytree(
        tmp_path / "feeds", tmp_path / "copy", copy_function=shutil.copyfile
    )
    file_dates = dict(
        read_event_log(spark, str(copy_dir), dated=True)
        .select("ts", "file_date")
        .collect()
    )
    assert (file_dates[0], file_dates[1]) == (date(2018, 6, 15), date(2018, 6, 16))
    assert abs(file_dates[2] - date.today()).days <= 1


def test_empty_feed_returns_no_rows_and_missing_feed_raises(spark, tmp_path):
    (tmp_path / "song_data").mkdir()
    assert read_song_feed(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_event_log(spark, str(tmp_path))


@pytest.mark.parametrize(
    "feed, row", [(SONG_FEED, record()), (LOG_FEED, to_raw_event(make_event()))]
)
def test_declared_schema_matches_schema_inferred_from_clean_records(
    spark, tmp_path, feed, row
):
    inferred_df = spark.read.json(write_files(tmp_path, {"clean.json": [row]}))
    assert dict(inferred_df.dtypes) == feed.fields


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    input_lines = [f"line {number}" if number % 7 else "" for number in range(1, 200)]
    files = {
        "log-data/2018/06/a +%41.json": input_lines,
        "log-data/stray.tmp": input_lines[:3],
    }
    root = Location(session, write_files(tmp_path / "a root", files))
    assert collect_row_counts(read_numbered_lines(session, root, LOG_FEED)) == Counter(
        (path, *numbered_line)
        for path, lines in files.items()
        for numbered_line in enumerate(lines, start=1)
    )


def test_restore_files_preserves_lines_and_paths(spark, tmp_path):
    names = ["01/a.json", "_b/.c.json", "../d e+%41~1~.json", "/é*.json", "01/.json"]
    lines = [
        (f"log-data/2018/{name}", n, f"line {n}") for name in names for n in range(1, 8)
    ]
    root = Location(spark, str(tmp_path / "root"))
    restore_files(
        make_df(spark, lines, **archive.LINE_COLUMNS), root, lines_per_piece=3
    )

    restored_df = read_lines(spark.read, root, LOG_FEED)
    actual = collect_row_counts(
        restored_df.select(archived_path(F.col("file_path")), "raw_line")
    )
    assert actual == Counter((path, line) for path, _, line in lines)
    assert (
        Path(tmp_path, "root/log-data/2018/01/a.json").read_text()
        == "line 1\nline 2\nline 3\n"
    )
    assert [path.name for path in (tmp_path / "root/log-data").iterdir()] == ["2018"]


def test_every_line_is_either_accepted_or_quarantined(spark, awkward_archive, tmp_path):
    lines_df = archive.lines(spark, awkward_archive, LOG_FEED)
    quarantined = raw_lines.quarantine(
        str(tmp_path), raw_lines.with_rejection_reason(lines_df, LOG_FEED)
    )
    accepted = Table(spark, str(tmp_path), raw_lines.ACCEPTED_LINES)
    valid, invalid = (
        collect_row_counts(table.read(), *lines_df.columns)
        for table in (accepted, quarantined)
    )
    assert valid and invalid and valid + invalid == collect_row_counts(lines_df)


def test_schema_inference_widens_types_and_counts_each_record_once(spark):
    lines = [
        '{"ts": 1, "wide": 1, "mixed": 1, "gone": null}',
        '{"ts": 2, "ts": 3, "wide": 9223372036854775808, "mixed": "1"}',
        '{"ts": null, "nested": {"twice": 1, "twice": 2}}',
        '{"cut": "of',
    ]
    rows = [
        ("log-data/2018/06/a.json", number, line)
        for number, line in enumerate(lines, 1)
    ]
    inferred_df = raw_lines.infer_schema(
        make_df(spark, rows, **archive.LINE_COLUMNS), LOG_FEED
    )
    assert sorted(inferred_df.drop("feed").collect()) == [
        ("gone", "string", 1, 0, False),
        ("mixed", "string", 2, 2, False),
        ("nested", "struct", 1, 1, False),
        ("ts", "bigint", 3, 2, True),
        ("wide", "double", 2, 2, False),
    ]


def test_small_files_are_packed_into_one_partition_per_core(spark, tmp_path):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    files = {
        f"song_data/A/B/C/{n}.json": [record(title=str(n))] for n in range(8 * cores)
    }
    songs_df = read_song_feed(session, write_files(tmp_path, files))
    assert collect_row_counts(songs_df, "title") == {
        (str(n),): 1 for n in range(8 * cores)
    }
    assert songs_df.rdd.getNumPartitions() == cores
