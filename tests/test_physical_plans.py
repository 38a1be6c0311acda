"""Tests for the physical plan properties that the main queries rely on for performance."""

import re

import pytest

from spinlake.registry import named_queries
from tests.builders import make_event, record, write_archive
from tests.comparison import measured, get_physical_plan

QUERIES = named_queries()


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan(spark, large_archive):
    return lambda name: get_physical_plan(QUERIES[name](spark, large_archive))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    dim_time_plan = plan("dim_time")
    assert "EqualTo(page,NextSong)" in dim_time_plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in dim_time_plan
    assert "GreaterThanOrEqual(ts,1514764800000)" in plan("artists_in_year")


def test_plays_in_year_reads_only_matching_partitions(spark, sample_archive):
    files = QUERIES["plays_in_year"](spark, sample_archive).inputFiles()
    assert files and all("/year=2018/" in path for path in files)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("fact_songplays", 0),
        ("plays_with_songs", 0),
        ("dim_time", 1),
        ("dim_users", 1),
        ("session_summary", 1),
        ("song_skip_rates", 2),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert extract_operators(plan(name)).count("Exchange") == shuffles


@pytest.mark.parametrize("name", ["top_twenty_users", "preview_songs"])
def test_top_n_queries_avoid_global_sort(plan, name):
    operators = extract_operators(plan(name))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


def test_charts_apply_window_group_limit_before_shuffle(plan):
    assert "row_number(), 5, Partial" in plan("top_artists_by_location")


@pytest.mark.parametrize("name", ["top_user_profiles", "artists_in_year_cross_count"])
def test_legacy_queries_avoid_cartesian_product(plan, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan(name))
    )


def test_large_catalogue_uses_sort_merge_join(large_spark, sample_archive):
    plan = get_physical_plan(QUERIES["fact_songplays"](large_spark, sample_archive))
    assert "SortMergeJoin" in extract_operators(plan)


@pytest.mark.parametrize(
    "name, passes",
    [("fact_songplays", 1), ("enriched_plays", 2), ("user_year_in_review", 1)],
)
def test_scan_count_when_event_log_exceeds_broadcast_threshold(
    large_spark, tmp_path, name, passes
):
    archive_path = write_archive(
        tmp_path, event_log=[make_event()] * 5000, song_feed=[record()]
    )
    with measured(large_spark) as metrics:
        QUERIES[name](large_spark, archive_path).write.format("noop").mode(
            "overwrite"
        ).save()
    assert metrics["rows_read"] // 5000 == passes
