"""Tests for joins that broadcast a large table's hot-key rows and shuffle only the remainder."""

import pytest

from spinlake.model import facts
from spinlake.operators.joins import popularity_join
from tests.builders import make_event, make_events_df, record, make_song_records_df
from tests.comparison import measured, collect_row_counts
from tests.test_joins import LEFT_ROWS, RIGHT_ROWS, reference_join, make_keyed_df

pytestmark = pytest.mark.usefixtures("dense_samples")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_popularity_join_matches_reference_join(modest_spark, how):
    rare_key_rows = [(f"rare {i // 2}", i) for i in range(600)]
    left = LEFT_ROWS + rare_key_rows
    right = RIGHT_ROWS + rare_key_rows
    input_dfs = make_keyed_df(modest_spark, left, "mine"), make_keyed_df(
        modest_spark, right, "theirs"
    )
    assert collect_row_counts(
        popularity_join(*input_dfs, ["key"], how)
    ) == reference_join(left, right, how)


def test_hot_key_plays_are_enriched_without_shuffle(modest_spark):
    titles = [f"song {i}" for i in range(200)]
    records = [record(), *(record(song_id=title, title=title) for title in titles)]
    plays = [make_event()] * 10_000 + [
        make_event(song=title) for title in [*titles, "unlisted", None]
    ]
    input_dfs = make_events_df(modest_spark, *plays), make_song_records_df(
        modest_spark, *records
    )
    with measured(modest_spark) as metrics:
        actual = collect_row_counts(facts.enriched_plays(*input_dfs), "title")
    assert actual == {("Tune",): 10_000, (None,): 2} | {(title,): 1 for title in titles}
    assert metrics["rows_shuffled"] < 5000
