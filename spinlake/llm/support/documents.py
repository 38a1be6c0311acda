"""Helpers for keying documents and updating their text while preserving other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def key() -> Column:
    """Return the non-null ``key`` that identifies a document. It sorts by id, with null ids last."""
    is_id_null = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_id_null, doc_id(), F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(key(), F.struct("*").alias("row"))


def with_text(docs: DataFrame, new_texts: Column) -> DataFrame:
    """Replace each document's text, updating ``n_chars`` to match if it exists as an int or bigint.

    ``new_texts`` is a single-element array with the new text, or an empty array to drop the document.
    """
    exploded = docs.select(
        F.struct("*").alias("row"), F.explode(new_texts).alias("new_text")
    )
    row = F.col("row").withField("text", F.col("new_text"))
    if dtype := dict(docs.dtypes).get("n_chars"):
        is_unchanged = F.col("new_text").eqNullSafe(F.col("row.text"))
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("new_text").cast(dtype)
        )
        row = row.withField("n_chars", n_chars) if dtype in ("int", "bigint") else row
    return exploded.select(row.alias("row")).select("row.*")
