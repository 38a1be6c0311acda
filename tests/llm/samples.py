"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "École école ÉCOLE İi ß",
    "no break or\x1cfile\x85separator",
    "😀 日本語のテキスト é ́ \x00 it's <|endoftext|>",
    "x" * 3000,
    "\n\nsame\n\nsame\r\nsame\n",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "size",
    "node",
    "count",
    "value",
    "hits",
    "spans",
    "kept",
    "new_text",
    "start",
    "length",
    "ids",
    "origin",
    "host",
    "site",
    "blocks",
    "n_words",
    "component_id",
    "a.b",
)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, list(rows), doc_id="bigint", text="string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample alphabetic words uniformly from a vocabulary of the given size."""
    digit_to_letter = str.maketrans("0123456789", "aeioubdklm")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digit_to_letter) for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    """Generate ten-word sentences, one per line, each ending in a full stop."""
    return "\n".join(f"{' '.join(words(rng, 10))}." for _ in range(num_sentences))


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced."""
    result = list(original)
    for index in rng.sample(range(len(result)), num_edits):
        result[index] = f"edit{rng.randrange(10**9)}"
    return result
