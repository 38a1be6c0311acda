"""Referential integrity checks between the published fact table and its dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.model.layouts import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from spinlake.operators.unions import union_by_name
from spinlake.sources.tables import Layout, Table

_FOREIGN_KEYS = {
    "song_id": SONGS,
    "artist_id": ARTISTS,
    "user_id": USERS,
    "start_time": TIME,
}


def check_foreign_keys(spark: SparkSession, lake_root: str) -> DataFrame:
    """Count fact rows by foreign key match status for each dimension.

    ``without_key`` counts rows with a null key, ``orphaned`` those whose key is missing from the
    dimension (none after a completed load), and ``multiplied`` those with multiple matches.
    """
    songplays = Table(spark, lake_root, SONGPLAYS).read()

    def check_dimension(key: str, dimension: Layout) -> DataFrame:
        dimension_counts = (
            Table(spark, lake_root, dimension).read_whole().groupBy(key).count()
        )
        conditions = {
            "fact_rows": F.lit(True),
            "without_key": F.isnull(key),
            "orphaned": F.isnotnull(key) & F.isnull("count"),
            "multiplied": F.col("count") > 1,
        }
        totals = [
            F.zeroifnull(F.sum(F.when(condition, F.col("rows")))).alias(metric)
            for metric, condition in conditions.items()
        ]
        fact_counts = songplays.groupBy(key).agg(F.count("*").alias("rows"))
        return fact_counts.join(dimension_counts, key, "left").agg(
            F.lit(dimension.name).alias("dimension"), *totals
        )

    return union_by_name(
        check_dimension(key, dimension) for key, dimension in _FOREIGN_KEYS.items()
    )
