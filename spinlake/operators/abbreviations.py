"""Dictionary encoding of frequently repeated strings to reduce shuffle size.

Parquet stores a repeated string once per column chunk, but a shuffle writes it for every row. The
dictionary is built from a sample. Other values are shuffled in full, so results never depend on it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.operators.spreading import (
    broadcast_threshold_bytes,
    is_broadcastable,
    sample_keys,
)
from spinlake.sources.scratch import materialize

MAX_DICTIONARY_SIZE = 4096
MAX_TEXT_BYTES = 256

# Prefix for values missing from the dictionary. No code begins with this byte.
_LITERAL_MARKER = b"\xff"

Step = Callable[[DataFrame], DataFrame]


def apply_with_dictionary_encoding(
    df: DataFrame, columns: Sequence[str], transform_fn: Step
) -> DataFrame:
    """Apply a shuffling ``transform_fn`` with the string ``columns`` encoded, then decode them.

    The transform must pass these columns through without using their values. Sampling reads ``df``
    one extra time, so it should be a plain scan.
    """
    max_entries = min(
        MAX_DICTIONARY_SIZE, broadcast_threshold_bytes(df) // MAX_TEXT_BYTES
    )
    if not columns or max_entries <= 0 or df.isStreaming or is_broadcastable(df):
        return transform_fn(df)
    dictionary = F.broadcast(materialize(_build_dictionary(df, columns, max_entries)))
    for name in columns:
        encoded = F.coalesce(
            "_code", F.concat(F.lit(_LITERAL_MARKER), F.col(name).cast("binary"))
        )
        df = df.join(dictionary, F.col(name) == F.col("_text"), "left")
        df = df.withColumn(name, encoded).drop(*dictionary.columns)
    df = transform_fn(df)
    for name in columns:
        decoded = F.coalesce("_text", F.substr(name, F.lit(2)).cast("string"))
        df = df.join(dictionary, F.col(name) == F.col("_code"), "left")
        df = df.withColumn(name, decoded).drop(*dictionary.columns)
    return df


def _build_dictionary(
    df: DataFrame, columns: Sequence[str], max_entries: int
) -> DataFrame:
    """Assign a two-byte ``_code`` to the ``max_entries`` most frequent sampled ``_text`` values."""
    sampled_values = sample_keys(df, columns).select(
        F.explode(F.array(*columns)).alias("_text")
    )
    value_counts = (
        sampled_values.filter(F.octet_length("_text") <= MAX_TEXT_BYTES)
        .groupBy("_text")
        .count()
    )
    row_number = F.row_number().over(Window.orderBy("_text"))
    code = F.unhex(F.lpad(F.hex(row_number), 4, "0")).alias("_code")
    return (
        value_counts.orderBy(F.desc("count"), "_text")
        .limit(max_entries)
        .select("_text", code)
    )
