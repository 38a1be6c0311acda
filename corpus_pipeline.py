"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last return documents with the same columns as their input.

Every stage accepts empty input, nulls in any column, texts of any length and extra columns of any
name. The first stage filters out null or empty texts; the next three would pass them through
unchanged, and the last would pack only their end token ID. The second stage drops duplicate rows,
while the others process each copy the same way. Among near-duplicates, the smallest ID is kept.

When run as a script, it persists each stage's output and resumes from the last completed stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.llm import corpus
from spinlake.llm.decontamination import drop_contaminated
from spinlake.llm.line_cleaning import clean_documents
from spinlake.llm.near_duplicates import drop_near_duplicates
from spinlake.llm.packing import pack_documents
from spinlake.llm.personal_data import redact_personal_data
from spinlake.llm.queries import PACKED_END_ID, TOKENIZER_FILE
from spinlake.llm.stage_tables import count_rows_by_stage, run_pending_stages
from spinlake.llm.support.tokens import DocumentEncoder
from spinlake.session import get_session
from spinlake.sources.scratch import materialize_job_result, release


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are too short, repetitive or heavily filtered."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram or an entire item from the benchmark."""
    return drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, returning one row per chunk with its token IDs, checksum and position."""
    chunks = pack_documents(
        docs, DocumentEncoder.load(spark, TOKENIZER_FILE, PACKED_END_ID)
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_job_result(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run and persist pending stages, then print each stage's row count and table location."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--into", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args(argv)

    spark = get_session("corpus pipeline")
    tables = run_pending_stages(spark, STAGES, args.corpus, args.into)
    count_rows_by_stage(spark, args.corpus, tables).show()
    for name, table in tables.items():
        print(f"{name}: {table}")


if __name__ == "__main__":
    main()
