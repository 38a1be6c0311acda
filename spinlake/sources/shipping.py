"""Distribute this library to executors so tasks can import it without it being installed."""

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from spinlake.sources.scratch import run_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library's source files to the executors, once per application.

    Skipped if it was imported from an archive (e.g. ``--py-files``), as executors already have it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        zip_location = run_folder(spark) / f"{_PACKAGE_DIR.name}-sources.zip"
        zip_location.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.uri)
        _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
