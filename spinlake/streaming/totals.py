"""Streaming aggregates per hour, per sliding window and per user.

Open windows are also stored and updated as events arrive, so the tables never wait for a watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spinlake.functions.calendar import utc_date
from spinlake.functions.events import is_play, listening_seconds
from spinlake.functions.nulls import all_not_null
from spinlake.model.dimensions import PROFILE_COLUMNS, latest_profile
from spinlake.model.layouts import USERS
from spinlake.operators.windows import top_per_group
from spinlake.sources.tables import Layout, Table
from spinlake.streaming.journal import Journal, JournalCheckpoint
from spinlake.streaming.sinks import batch_sink, merge_into
from spinlake.streaming.source import filter_on_time_events

HOURLY_PLAYS = Layout(
    "hourly_plays",
    {
        "hour_start": "timestamp",
        "level": "string",
        "plays": "bigint",
        "seconds": "double",
        "month": "date",
    },
    partition_by=("month",),
)

TRENDING_SONGS = Layout(
    "trending_songs",
    {
        "window_start": "timestamp",
        "position": "int",
        "song": "string",
        "artist": "string",
        "plays": "bigint",
        "month": "date",
    },
    partition_by=("month",),
)

LIVE_USERS = Layout(
    "live_users",
    {**USERS.columns, "first_ts": "bigint", "last_ts": "bigint", "plays": "bigint"},
)


def hourly_plays(events: DataFrame, root: str) -> list[DataStreamWriter]:
    """Aggregate on-time plays into play counts and listening time per UTC hour and level."""
    table = Table(events.sparkSession, root, HOURLY_PLAYS)
    totals = (
        filter_on_time_events(events.filter(is_play()))
        .groupBy(F.window("event_time", "1 hour"), "level")
        .agg(F.count("*").alias("plays"), F.sum(listening_seconds()).alias("seconds"))
        .withColumns({"hour_start": F.col("window.start"), "month": _window_month()})
        .drop("window")
    )

    def get_latest_totals(df: DataFrame) -> DataFrame:
        # Totals only increase, so the maximum is the latest value even if a batch is replayed.
        max_exprs = [F.max(name).alias(name) for name in ("plays", "seconds")]
        return df.groupBy("month", "hour_start", "level").agg(*max_exprs)

    return [
        batch_sink(
            totals, table, lambda df, _: merge_into(table, df, get_latest_totals)
        )
    ]


def trending_songs(
    events: DataFrame, root: str, size: int = 5
) -> list[DataStreamWriter]:
    """Rank the top songs by on-time plays in 24-hour windows that slide every six hours.

    Counts only increase, so a song can enter the top ``size`` only if it is also in the top ``size``
    of the songs a batch updated. Those candidates and the stored ranking suffice to rerank a window.
    """
    table = Table(events.sparkSession, root, TRENDING_SONGS)
    counts = (
        filter_on_time_events(events.filter(is_play() & all_not_null("song", "artist")))
        .groupBy(F.window("event_time", "24 hours", "6 hours"), "song", "artist")
        .agg(F.count("*").alias("plays"))
        .withColumns({"window_start": F.col("window.start"), "month": _window_month()})
        .drop("window")
    )

    def get_top_songs(songs: DataFrame) -> DataFrame:
        return top_per_group(
            songs, ["window_start"], [F.desc("plays"), "song", "artist"], size
        )

    def rerank(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("month", "window_start", "song", "artist")
        return get_top_songs(grouped.agg(F.max("plays").alias("plays")))

    return [
        batch_sink(
            counts, table, lambda df, _: merge_into(table, get_top_songs(df), rerank)
        )
    ]


def live_users(
    events: DataFrame, root: str, fold_every: int = 200
) -> list[DataStreamWriter]:
    """Maintain each user's latest profile and running play count, regardless of arrival order.

    Each micro-batch stores upserts only for its own users. After ``fold_every`` batches, these are
    compacted into one row per user. Read the table with :func:`read_live_users`.
    """
    journal = Journal(Table(events.sparkSession, root, LIVE_USERS))
    plays = events.filter(is_play() & F.col("user_id").isNotNull()).select(
        *USERS.columns, "ts"
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint = journal.position()
        if batch_id <= checkpoint.batch_id:
            return
        upserts = batch_df.groupBy(*USERS.columns).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("plays"),
        )
        if len(checkpoint.slots) < fold_every:
            journal.write(upserts, JournalCheckpoint(batch_id, checkpoint.slots))
        else:
            journal.write(
                _aggregate_by_user(journal.read(checkpoint).unionByName(upserts)),
                JournalCheckpoint(batch_id),
            )

    return [batch_sink(plays, journal.table, upsert)]


def read_live_users(spark: SparkSession, root: str) -> DataFrame:
    """Read the table maintained by :func:`live_users`, returning one row per user."""
    return _aggregate_by_user(Journal(Table(spark, root, LIVE_USERS)).read())


def _aggregate_by_user(upserts: DataFrame) -> DataFrame:
    return upserts.groupBy("user_id").agg(
        *(latest_profile()[name].alias(name) for name in PROFILE_COLUMNS),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("plays").alias("plays"),
    )


def _window_month() -> Column:
    return F.trunc(utc_date(F.unix_millis("window.start")), "month")
