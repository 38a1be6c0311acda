"""Unions of DataFrames with different schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_counts(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of counts by key. Matching is null-safe, and missing counts default to 0."""
    combined = union_by_name(count_dfs)
    count_columns = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
