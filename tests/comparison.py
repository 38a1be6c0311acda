"""Helpers to inspect Spark results, files and query plans, and to compare results with DuckDB."""

import io
import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spinlake.crosscheck import with_shared_relations

ARCHIVE_TABLES = (
    "event_log",
    "event_log_delta",
    "song_feed",
    "song_feed_delta",
    "log_lines",
    "song_lines",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of a feed archive."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ARCHIVE_TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query that may use the shared relations and return its rows as tuples."""
    table = run_sql(data_dir, with_shared_relations(statement))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats must match to nine digits."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.selectExpr(*columns or "*").collect())


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under a directory."""
    root = Path(str(folder).removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect Spark metrics for the enclosed block into a counter that is populated on exit.

    The keys are ``jobs``, ``rows_read``, ``rows_written``, ``rows_shuffled`` and ``bytes_shuffled``.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
        listener = listener_class("block", jvm.scala.Option.empty(), log_uri, conf)
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(
            json.loads, Path(log_dir, "block").read_text("utf-8").split("\n")[:-1]
        )
    for event in events:
        metrics["jobs"] += event["Event"] == "SparkListenerJobStart"
        if task := event.get("Task Metrics"):
            metrics["rows_read"] += task["Input Metrics"]["Records Read"]
            metrics["rows_written"] += task["Output Metrics"]["Records Written"]
            metrics["rows_shuffled"] += task["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["bytes_shuffled"] += task["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"array<{dtype.value_type}>"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
