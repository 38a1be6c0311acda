"""Tests that the sliced window operators match a full sort of each group."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spinlake.functions.ordering import ascending
from spinlake.operators.windows import (
    number_rows,
    top_per_group,
    with_next,
    with_previous,
    with_running_total,
)
from tests.builders import make_df
from tests.comparison import collect_row_counts

COLUMNS = {"group": "string", "at": "bigint", "amount": "bigint"}


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return rows for one hot key and some sparse keys, with ties, duplicates and empty slices."""
    rng = random.Random(0)
    timestamps = [*range(-20, 60), 500, 1000]
    groups = ["hot"] * 30 + list("abcdef")
    rows = [
        (rng.choice(groups), rng.choice(timestamps), rng.randint(-1, 2))
        for _ in range(200)
    ]
    return [*rows, ("lone", 5, 1)]


@pytest.mark.parametrize("sliced", [True, False], ids=["sliced", "whole"])
@pytest.mark.parametrize("width", [2, 3], ids=["without ties", "with ties"])
def test_next_and_previous_values(spark, readings, sliced, width):
    df = make_df(spark, readings, **COLUMNS).select(*list(COLUMNS)[:width])
    slice_key = F.floor(F.col("at") / 10) if sliced else None
    distinct_rows = {row[:width] for row in readings}

    def compute_expected_rows(direction: int) -> Counter:
        def find_adjacent_ts(group: str, ts: int) -> int | None:
            candidates = [
                t for g, t, _ in readings if g == group and (t - ts) * direction > 0
            ]
            return min(candidates, key=lambda t: t * direction, default=None)

        return Counter((*row, find_adjacent_ts(*row[:2])) for row in distinct_rows)

    next_df = with_next(df, ["group"], ["at"], slice_key)
    assert collect_row_counts(next_df, *df.columns, "next.at") == compute_expected_rows(
        1
    )
    previous_df = with_previous(df, ["group"], ["at"], slice_key)
    assert collect_row_counts(
        previous_df, *df.columns, "previous.at"
    ) == compute_expected_rows(-1)


def test_running_totals_accumulate_across_slices(spark, readings):
    unique_rows = list({row[:2]: row for row in readings}.values())

    def sum_amounts(group: str, max_ts: float) -> int:
        return sum(
            amount for g, ts, amount in unique_rows if g == group and ts <= max_ts
        )

    df = make_df(spark, unique_rows, **COLUMNS)
    slice_key = F.floor(F.col("at") / 10)
    assert collect_row_counts(
        with_running_total(df, ["group"], "at", slice_key, F.col("amount"))
    ) == Counter(
        (group, ts, amount, sum_amounts(group, ts), sum_amounts(group, float("inf")))
        for group, ts, amount in unique_rows
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(0).sample(range(10_000), 2000)
    df = make_df(session, [(value,) for value in [None, *values]], value="bigint")
    numbered_df = number_rows(df, ascending("value"), "number", keep=["value"])
    assert collect_row_counts(numbered_df) == Counter(
        enumerate([*sorted(values), None], start=1)
    )


def test_top_per_group_keeps_all_rows_of_groups_below_limit(spark):
    df = make_df(spark, [("a", 1, 0), ("a", 3, 0), ("a", 2, 0), ("b", 9, 0)], **COLUMNS)
    top_df = top_per_group(df, ["group"], [F.desc("at")], 2)
    assert set(collect_row_counts(top_df, "group", "position", "at")) == {
        ("a", 1, 3),
        ("a", 2, 2),
        ("b", 1, 9),
    }
