"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from pyspark.sql import SparkSession

# Jobs have many steps, so these settings reduce per-step overhead without affecting results: skip
# stack trace capture per column expression, and reuse generated code across steps and micro-batches.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def get_session(name: str) -> SparkSession:
    """Return the active SparkSession, or create one.

    Configure the master, memory, object store credentials and ``spark.checkpoint.dir`` through
    ``spark-submit`` or ``spark-defaults.conf``.
    """
    builder = SparkSession.builder.appName(f"spinlake {name}").config(map=SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()
