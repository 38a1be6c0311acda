"""The command line. Each command is a function here; its parameters are the command's options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spinlake.functions.events import is_play
from spinlake.maintenance import compaction, loads, repairs
from spinlake.model.dimensions import preview
from spinlake.model.layouts import (
    MAINTAINED_TIME,
    RESTATABLE_SONGPLAYS,
    STAR_LAYOUTS,
    USERS,
)
from spinlake.plans.lake import build_lake, inventory
from spinlake.plans.refresh import load_plays, load_records, refresh_lake
from spinlake.plans.usage_report import run_legacy_report, run_usage_report
from spinlake.plans.views import register_lake_views
from spinlake.quality.differences import compare_lakes
from spinlake.quality.integrity import check_foreign_keys
from spinlake.registry import named_queries
from spinlake.session import get_session
from spinlake.sources.archive import archive_feeds
from spinlake.sources.feeds import read_event_log, read_song_feed
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Table
from spinlake.streaming import feedback, ingest, spells, totals
from spinlake.streaming.audit import audit_landing, skipped_counts_table
from spinlake.streaming.source import (
    is_on_time,
    read_landing_events,
    run_until_caught_up,
)

MAX_DISPLAY_ROWS = 20

_STREAMING_JOBS = {
    "unique_events": ingest.deduplicate_events,
    "hourly_plays": totals.hourly_plays,
    "trending_songs": totals.trending_songs,
    "live_users": totals.live_users,
    "listening_spells": spells.listening_spells,
    "play_feedback": feedback.play_feedback,
}
_JOBS_ACCEPTING_LATE_EVENTS = ("events", "songplays", "live_users")
_LIVE_TABLE_READERS = {
    "live_users": totals.read_live_users,
    "listening_spells": spells.read_listening_spells,
    "play_feedback": feedback.read_play_feedback,
}


def build(
    spark: SparkSession, feeds: str, lake: str, maintained: bool, run_id: str | None
) -> DataFrame:
    """Build all five tables from the raw feeds, replacing what was there."""
    build_lake(spark, feeds, lake, maintained, run_id)
    return _count_table_rows(spark, lake)


def load(
    spark: SparkSession, delivery: str, feeds: str, lake: str, load_id: str
) -> DataFrame:
    """Add the plays of a new delivery to users, time and songplays."""
    load_plays(lake, _read_plays(spark, delivery), _read_songs(spark, feeds), load_id)
    return _count_table_rows(spark, lake)


def refresh(
    spark: SparkSession, delivery: str, feeds: str, lake: str, load_id: str
) -> DataFrame:
    """Load a delivery of both feeds, leaving all five tables as a rebuild would make them."""
    records = _read_songs(spark, delivery)
    catalogue = _read_songs(spark, feeds)
    refresh_lake(lake, _read_plays(spark, delivery), records, catalogue, load_id)
    return _count_table_rows(spark, lake)


def backfill(spark: SparkSession, feeds: str, lake: str, month: date) -> DataFrame:
    """Restate one month of songplays from the raw feeds."""
    songplays = Table(spark, lake, RESTATABLE_SONGPLAYS)
    return loads.backfill_month(
        songplays, _read_plays(spark, feeds), _read_songs(spark, feeds), month
    )


def rematch(spark: SparkSession, delivery: str, lake: str, load_id: str) -> DataFrame:
    """Add the catalogue records of a new delivery, and match stored plays to them."""
    load_records(lake, _read_songs(spark, delivery), load_id)
    songplays = Table(spark, lake, RESTATABLE_SONGPLAYS)
    return songplays.read().selectExpr("count_if(rematched) AS rematched_plays")


def erase(spark: SparkSession, feeds: str, lake: str) -> DataFrame:
    """Delete the users who closed their account from users and songplays."""
    songplays, users = (
        Table(spark, lake, layout) for layout in (RESTATABLE_SONGPLAYS, USERS)
    )
    return repairs.erase_closed_accounts(read_event_log(spark, feeds), songplays, users)


def compact(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """Rewrite a table's small files into few large ones."""
    layout = MAINTAINED_TIME if table == MAINTAINED_TIME.name else RESTATABLE_SONGPLAYS
    return compaction.compact(Table(spark, lake, layout))


def check(spark: SparkSession, lake: str) -> DataFrame:
    """Count the fact rows that a join to each dimension would lose or multiply."""
    return check_foreign_keys(spark, lake)


def diff(spark: SparkSession, lake: str, other: str, into: str) -> DataFrame:
    """Compare a lake with another row for row, and write the rows that differ."""
    return compare_lakes(spark, lake, other, into).orderBy(
        "table_name", "year", "month"
    )


def describe(spark: SparkSession, lake: str) -> None:
    """Print the schema and the first rows of each table."""
    for layout in STAR_LAYOUTS:
        rows = Table(spark, lake, layout).read()
        print(layout.name)
        rows.printSchema()
        preview(rows, 3).show()


def report(
    spark: SparkSession, lake: str, into: str, year: int, by_level: bool, legacy: bool
) -> DataFrame:
    """Rank users by their plays, and list the artists heard in a year."""
    if legacy:
        return run_legacy_report(spark, lake, into, year).orderBy(
            "report", F.desc("play_rows")
        )
    return run_usage_report(spark, lake, into, year, by_level)


def sql(spark: SparkSession, statement: str, lake: str) -> DataFrame:
    """Run Spark SQL over songs, artists, users, time and songplays."""
    register_lake_views(spark, lake)
    return spark.sql(statement)


def stream(
    spark: SparkSession, job: str, feeds: str, into: str, once: bool
) -> DataFrame:
    """Keep a table current from the log files as they land, and count the events set aside."""
    set_aside = skipped_counts_table(spark, into, job)
    is_taken = F.lit(True) if job in _JOBS_ACCEPTING_LATE_EVENTS else is_on_time()
    sinks = [
        *_build_stream_sinks(spark, job, feeds, into),
        audit_landing(feeds, set_aside, is_taken),
    ]
    if once:
        run_until_caught_up(sinks)
    else:
        for sink in sinks:
            sink.start()
        spark.streams.awaitAnyTermination()
    return set_aside.read().agg(F.zeroifnull(F.sum("events")).alias("events_set_aside"))


def live(spark: SparkSession, kept: str, into: str) -> DataFrame:
    """Read a table that a stream keeps in parts, with its latest updates merged in."""
    return _LIVE_TABLE_READERS[kept](spark, into)


def archive(spark: SparkSession, feeds: str, later: str | None, into: str) -> None:
    """Keep the raw feeds as a feed archive, which the named queries read."""
    archive_feeds(spark, feeds, into, later)


def query(spark: SparkSession, name: str, archive: str) -> DataFrame:
    """Run a named query on a feed archive."""
    return named_queries()[name](spark, archive)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or save it."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    save = arguments.pop("save", None)
    if command is None:
        for name, function in named_queries().items():
            print(f"{name:32}{inspect.getdoc(function)}")
        return
    result = command(get_session(command.__name__), **arguments)
    if save:
        result.write.parquet(save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def year_month(text: str) -> date:
    """The first day of a month written as YYYY-MM."""
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--feeds": dict(
            required=True, help="root of the song_data and log-data folders"
        ),
        "--delivery": dict(
            required=True, help="root of a new delivery, laid out like the feeds"
        ),
        "--later": dict(help="root of a later delivery, to be kept as the deltas"),
        "--lake": dict(required=True, help="root of the published tables"),
        "--other": dict(required=True, help="root of the newer lake to compare with"),
        "--archive": dict(required=True, help="folder of a feed archive"),
        "--into": dict(required=True, help="root of the tables that this job writes"),
        "--load-id": dict(
            required=True, help="a name for the delivery, the same on every retry"
        ),
        "--month": dict(required=True, type=year_month, help="a UTC month as YYYY-MM"),
        "--year": dict(required=True, type=int, help="a UTC year"),
        "--table": dict(choices=["songplays", "time"], default="songplays"),
        "--maintained": dict(
            action="store_true", help="keep what later loads and repairs need"
        ),
        "--run-id": dict(
            help="a name for the build; a restart under it keeps finished tables"
        ),
        "--by-level": dict(action="store_true", help="show gender and level too"),
        "--legacy": dict(
            action="store_true", help="give the figures as earlier reports did"
        ),
        "--once": dict(
            action="store_true", help="stop when all landed files are processed"
        ),
        "job": dict(
            choices=["events", "songplays", *_STREAMING_JOBS], help="the table to keep"
        ),
        "kept": dict(choices=list(_LIVE_TABLE_READERS), help="the table to read"),
        "name": dict(
            choices=list(named_queries()), metavar="name", help="see the 'list' command"
        ),
        "statement": dict(help="the SQL text"),
    }
    parser = argparse.ArgumentParser(
        prog="spinlake", description="Build and use a listening lake."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> None:
        summary = inspect.getdoc(command)
        signature = inspect.signature(command)
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for flag, settings in options.items():
            if flag.lstrip("-").replace("-", "_") in signature.parameters:
                subparser.add_argument(flag, **settings)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="a new folder for the whole result, as Parquet"
            )

    writing = (build, load, refresh, backfill, rematch, erase, compact, stream, archive)
    for command in (*writing, check, diff, describe, live, report, sql, query):
        add(command)
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _read_plays(spark: SparkSession, input_root: str) -> DataFrame:
    return read_event_log(spark, input_root).filter(is_play())


def _read_songs(spark: SparkSession, input_root: str) -> DataFrame:
    return materialize(read_song_feed(spark, input_root, dated=True))


def _count_table_rows(spark: SparkSession, lake: str) -> DataFrame:
    return (
        inventory(spark, lake)
        .groupBy("table_name")
        .sum("row_count")
        .toDF("table", "rows")
    )


def _build_stream_sinks(
    spark: SparkSession, job: str, feeds: str, root: str
) -> list[DataStreamWriter]:
    if job == "events":
        return ingest.ingest_log_files(spark, feeds, root)
    start = _STREAMING_JOBS.get(job) or partial(
        ingest.match_plays, catalogue=_read_songs(spark, feeds)
    )
    return start(read_landing_events(spark, feeds), root)
