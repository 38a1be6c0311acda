"""Analytics job that builds the usage report from published lake tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.analytics import legacy, usage
from spinlake.model.layouts import ARTISTS, SONGPLAYS, SONGS, USERS
from spinlake.model.matching import with_song_fan_out
from spinlake.operators.spreading import repeat_rows, materialize_if_needed
from spinlake.operators.unions import union_by_name
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Layout, Table

ARTISTS_HEARD = Layout("artists_heard", {"artist_name": "string"})
USER_RANKING = Layout("user_ranking", {"user_id": "string", "song_plays": "bigint"})


def run_usage_report(
    spark: SparkSession,
    lake_root: str,
    report_root: str,
    year: int,
    by_level: bool = False,
) -> DataFrame:
    """Rank named users by play count, and write two report tables under ``report_root``.

    ``artists_heard`` has the artist name for each play in ``year``, and ``user_ranking`` has every
    user id, including null, ordered by play count. Plays are counted after the join to songs, which
    fans out on duplicate song records. ``by_level`` adds gender and level, with one row for each
    profile that a user has had.
    """
    songplays, songs, artists, users = _read_published_tables(spark, lake_root)

    year_counts = (
        songplays.filter(F.col("year") == year).groupBy("song_id", "artist_id").count()
    )
    with_fan_out = with_song_fan_out(
        materialize_if_needed(year_counts.withColumnRenamed("count", "plays")), songs
    )
    artist_counts = usage.count_rows_per_artist_name(with_fan_out, artists)
    Table(spark, report_root, ARTISTS_HEARD).overwrite(repeat_rows(artist_counts, "n"))

    ranking_table = Table(spark, report_root, USER_RANKING)
    ranking_table.overwrite(
        with_song_fan_out(songplays.select("user_id", "song_id"), songs)
        .groupBy("user_id")
        .agg(F.sum("copies").alias("song_plays"))
        .orderBy(F.desc("song_plays"), "user_id")
    )
    return usage.rank_profiles(users, ranking_table.read(), by_level)


def legacy_reports(
    spark: SparkSession, lake_root: str, year: int
) -> dict[str, DataFrame]:
    """Build the four legacy reports, which count the rows of a cross join of plays and artists.

    ``artists`` counts one year's rows by artist name. ``users``, ``names`` and ``profiles`` count
    all-time rows by user, ordered by ``play_rows``. Only the lake is read.
    """
    songplays, songs, artists, users = _read_published_tables(spark, lake_root)
    with_fan_out = with_song_fan_out(songplays, songs)
    year_total = F.sum(F.when(F.col("year") == year, F.col("copies"))).alias("of_year")
    play_counts = materialize(
        with_fan_out.groupBy("user_id").agg(
            F.sum("copies").alias("song_plays"), year_total
        )
    )
    artist_counts = legacy.count_cross_join_rows_per_artist(
        play_counts.selectExpr("of_year AS song_plays"), artists
    )
    user_counts = legacy.count_cross_join_rows_per_user(
        play_counts, artists
    ).withColumnRenamed("play_rows", "song_plays")
    reports = {
        "artists": artist_counts.withColumnRenamed("n", "song_plays"),
        "users": user_counts.orderBy(F.desc("song_plays"), "user_id"),
        "names": usage.rank_profiles(users, user_counts, by_level=False),
        "profiles": usage.rank_profiles(users, user_counts, by_level=True),
    }
    return {
        name: df.withColumnRenamed("song_plays", "play_rows")
        for name, df in reports.items()
    }


def run_legacy_report(
    spark: SparkSession, lake_root: str, report_root: str, year: int
) -> DataFrame:
    """Write each of :func:`legacy_reports` as ``legacy_NAME``; union them, tagged by ``report``."""
    report_dfs = []
    for name, df in legacy_reports(spark, lake_root, year).items():
        table = Table(spark, report_root, Layout(f"legacy_{name}", dict(df.dtypes)))
        table.overwrite(df)
        report_dfs.append(table.read().withColumn("report", F.lit(name)))
    return union_by_name(report_dfs).select(
        "report", "artist_name", *USERS.columns, "play_rows"
    )


def _read_published_tables(spark: SparkSession, lake_root: str) -> list[DataFrame]:
    layouts = (SONGPLAYS, SONGS, ARTISTS, USERS)
    return [Table(spark, lake_root, layout).read_whole() for layout in layouts]
