"""Memory-efficient Arrow batching for Python tasks that process large values such as full texts."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import materialize, materialize_files, run_folder
from spinlake.sources.shipping import Batches, map_batches
from spinlake.sources.task_files import TaskFolder

BATCH_BYTES = 1 << 20
SCAN_ROWS = 256

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCAN_ROWS_CONF = "spark.sql.parquet.columnarReaderBatchSize"
_FILE_OPTIONS = {"use_dictionary": False, "write_page_checksum": True}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Parquet reader and Arrow batch sizes for actions run inside the context.

    Spark's defaults suit narrow rows. With large text values, a task would buffer thousands at once
    in the scan and on both sides of the Arrow transfer. Rows are never truncated, and settings
    already below the caps are unchanged.
    """
    limits = (
        (_BATCH_BYTES_CONF, spark._jconf.arrowMaxBytesPerBatch(), BATCH_BYTES),
        (_SCAN_ROWS_CONF, spark._jconf.parquetVectorizedReaderBatchSize(), SCAN_ROWS),
    )
    with ExitStack() as stack:
        for conf_key, current_value, limit in limits:
            if current_value > limit:
                stack.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
                spark.conf.set(conf_key, limit)
        yield


def materialize_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Materialize the result of :func:`map_batches`, writing each batch as it is produced.

    Spark's writer would send the batches back to the JVM and buffer them there. On a mounted file
    system without Hadoop's native library, it also spawns a process per file and directory. It is
    only used, through :func:`materialize`, when Arrow cannot access the shared directory.
    """
    spark = df.sparkSession
    if TaskFolder.if_reachable(run_folder(spark)) is None:
        return materialize(map_batches(df, func, schema))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def write_files(location: Location) -> list[str]:
        folder = TaskFolder.at(location)

        def write_partition(batches: Batches) -> Batches:
            # Each task attempt writes its own file; Spark returns the name from only one attempt.
            file_name = f"part-{uuid4().hex}.parquet"
            with (
                folder.create(file_name) as file,
                pq.ParquetWriter(file, arrow_schema, **_FILE_OPTIONS) as writer,
            ):
                for batch in func(batches):
                    writer.write_batch(batch.cast(arrow_schema))
            yield pa.record_batch({"name": [file_name]})

        return [
            file_name
            for (file_name,) in map_batches(
                df, write_partition, "name string"
            ).collect()
        ]

    return materialize_files(spark, spark_schema, write_files)
