"""Tests that skew-aware joins match standard joins and distribute hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.operators.joins import lookup_join, repeated_lookup, skew_join
from spinlake.operators.spreading import (
    has_hot_key,
    is_broadcastable,
    repeat_rows,
    row_salt,
)
from tests.builders import make_df
from tests.comparison import measured, get_physical_plan, collect_row_counts

pytestmark = pytest.mark.usefixtures("dense_samples")


def make_skewed_rows(seed: int, hot_keys: list, num_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice([*hot_keys, str(rng.randrange(60))]), n // 2)
        for n in range(num_rows)
    ]


LEFT_ROWS = make_skewed_rows(1, ["both", "left", "unlisted", None], 900) + [
    ("right", -1)
]
RIGHT_ROWS = make_skewed_rows(2, ["both", "right", None], 150) + [("left", -1)]
LOOKUP_ROWS = list(dict(RIGHT_ROWS).items())


def reference_join(left: list[tuple], right: list[tuple], how: str) -> Counter:
    row_counts = Counter()
    for key, value in left:
        matches = [
            right_value
            for right_key, right_value in right
            if key is not None and right_key == key
        ]
        if how in ("inner", "left"):
            unmatched = [None] if how == "left" else []
            row_counts.update(
                (key, value, right_value) for right_value in matches or unmatched
            )
        elif bool(matches) == (how == "semi"):
            row_counts[key, value] += 1
    return row_counts


def make_keyed_df(
    spark: SparkSession, rows: list[tuple], value_column: str
) -> DataFrame:
    return make_df(spark, rows, key="string", **{value_column: "bigint"})


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = collect_row_counts(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def unadaptive_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast and AQE disabled so partition skew is observable."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_reference_join(large_spark, how):
    joined_df = lookup_join(
        make_keyed_df(large_spark, LEFT_ROWS, "x"),
        make_keyed_df(large_spark, LOOKUP_ROWS, "y"),
        ["key"],
        how,
    )
    assert collect_row_counts(joined_df) == reference_join(LEFT_ROWS, LOOKUP_ROWS, how)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("right", [RIGHT_ROWS, []], ids=["hot", "empty"])
def test_skew_join_matches_reference_join(large_spark, how, right):
    joined_df = skew_join(
        make_keyed_df(large_spark, LEFT_ROWS, "x"),
        make_keyed_df(large_spark, right, "y"),
        ["key"],
        how,
    )
    assert collect_row_counts(joined_df) == reference_join(LEFT_ROWS, right, how)


def test_lookup_join_accepts_struct_keys_with_different_nullability(large_spark):
    df = large_spark.range(3).select(F.struct("id").alias("key"))
    lookup_df = make_df(large_spark, [(1,), (None,)], id="bigint").select(
        F.struct("id").alias("key")
    )
    assert collect_row_counts(
        lookup_join(df, lookup_df, ["key"], "anti"), "key.id"
    ) == {(0,): 1, (2,): 1}


def test_repeated_lookup_is_reusable_across_lookup_tables(large_spark):
    with repeated_lookup(
        make_keyed_df(large_spark, LEFT_ROWS, "x"), ["key"]
    ) as look_up:
        for lookup_rows in (LOOKUP_ROWS, LOOKUP_ROWS[::2]):
            joined_df = look_up(make_keyed_df(large_spark, lookup_rows, "y"))
            assert collect_row_counts(joined_df) == reference_join(
                LEFT_ROWS, lookup_rows, "inner"
            )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(unadaptive_spark, hot_key):
    join_key = F.when(F.col("id") % 2 == 1, F.col("id")).otherwise(hot_key)
    df = unadaptive_spark.range(20_000).withColumn("key", join_key)
    lookup_df = unadaptive_spark.range(20_000).toDF("key")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(lookup_join(df, lookup_df, ["key"], "left")) < 0.2


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(large_spark):
    session = large_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in ("skewJoin.skewedPartitionThreshold", "advisoryPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{setting}InBytes", "1k")
    df = session.range(0, 40_000, 1, 8).withColumn(
        "key", F.greatest(F.col("id"), F.lit(35_000))
    )
    lookup_df = (
        session.range(40_000).groupBy(F.col("id").cast("int").alias("key")).count()
    )
    with measured(session) as planning_metrics:
        totals_df = (
            lookup_join(df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum("count"), F.sum("id"))
        )
    assert planning_metrics["jobs"] == 0 and len(totals_df.collect()) == 5000
    assert "skew=true" in get_physical_plan(totals_df)


def test_skew_join_distributes_key_skewed_only_in_output(unadaptive_spark):
    join_key = F.when(F.col("id") % 100 == 0, 0).otherwise(F.col("id"))
    left_df = unadaptive_spark.range(20_000).withColumn("key", join_key)
    right_df = left_df.withColumnRenamed("id", "other")
    assert largest_partition_share(left_df.join(right_df, "key")) > 0.5
    assert largest_partition_share(skew_join(left_df, right_df, ["key"])) < 0.2


def test_row_salt_is_deterministic_across_task_retries(spark):
    """A retry may read rows in a different order, changing the rounding of floating-point sums."""
    original_df = spark.range(0, 200, 1, 2).withColumn("total", F.col("id") / 3)
    retry_df = original_df.sortWithinPartitions(F.desc("id")).withColumn(
        "total", F.col("total") + 1e-12
    )
    original_salts, retry_salts = (
        collect_row_counts(df.select("id", row_salt(df)))
        for df in (original_df, retry_df)
    )
    assert original_salts == retry_salts


def test_repeat_rows_distributes_large_counts_across_partitions(unadaptive_spark):
    counts = {"one": 1, "full chunk": 10, "just over": 11, None: 2000}
    repeated_df = repeat_rows(
        make_keyed_df(unadaptive_spark, list(counts.items()), "n"), "n", chunk=10
    )
    assert collect_row_counts(repeated_df) == {
        (key,): count for key, count in counts.items()
    }
    assert largest_partition_share(repeated_df) < 0.2


def test_detects_hot_keys(spark):
    df = spark.range(3000).withColumn("hot", F.when(F.col("id") % 3 > 0, F.col("id")))
    assert has_hot_key(df, ["hot"])
    assert not has_hot_key(df, ["id"])
    assert not has_hot_key(df.limit(0), ["id"])


def test_is_broadcastable_respects_session_broadcast_threshold(spark, large_spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(large_spark.range(1000))
