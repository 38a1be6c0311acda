"""Checkpoint each pipeline stage's output so that an interrupted run can resume.

A stage writes to ``FOLDER/STAGE/LINEAGE-ATTEMPT``. The lineage is a hash of the stage's input: the
corpus files for the first stage, and the previous stage's table path for the others. A completed
table with matching lineage is reused. Otherwise a new attempt is written alongside the existing
tables, so nothing is overwritten and a partially written table is never read.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.llm import corpus
from spinlake.operators.unions import union_by_name
from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def run_pending_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, folder: str
) -> dict[str, str]:
    """Run the incomplete stages on a corpus and return the table path of every stage.

    Changing the corpus files reruns all stages, and a missing table reruns its stage and everything
    downstream. Changes to a stage's code are not detected and require a new folder.
    """
    docs = corpus.documents(spark, data_dir)
    lineage = _fingerprint_corpus(spark, data_dir)
    table_paths = {}
    for name, stage in stages:
        stage_dir = Location(spark, folder) / name
        if success_markers := stage_dir.glob(f"{lineage}-*/_SUCCESS"):
            table_path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            table_path = f"{stage_dir}/{lineage}-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.options(
                    **_SUCCESS_MARKER_OPTIONS
                ).parquet(table_path)
        table_paths[name] = table_path
        docs = spark.read.parquet(table_path)
        lineage = xxhash.xxh64_hexdigest(table_path.encode())
    return table_paths


def count_rows_by_stage(
    spark: SparkSession, data_dir: str, table_paths: dict[str, str]
) -> DataFrame:
    """Count the ``rows`` and distinct ``documents`` in the corpus and after each ``stage``."""
    steps = [("corpus", corpus.documents(spark, data_dir))]
    steps += [
        (name, spark.read.parquet(table_path))
        for name, table_path in table_paths.items()
    ]
    counts = F.count("*").alias("rows"), F.count_distinct("doc_id").alias("documents")
    summaries = [
        df.select(F.lit(step).alias("step"), F.lit(name).alias("stage"), *counts)
        for step, (name, df) in enumerate(steps)
    ]
    return union_by_name(summaries).orderBy("step")


def _fingerprint_corpus(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of files containing documents or benchmark items."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hash = F.xxhash64(*metadata_columns).alias("file")
    tables = corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    file_hashes = union_by_name(
        [table.select(file_hash) for table in tables]
    ).distinct()
    (fingerprint,) = file_hashes.select(
        F.lower(F.hex(F.zeroifnull(F.bit_xor("file"))))
    ).first()
    return fingerprint
