"""Queries that run each corpus operator on a corpus directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.llm import corpus
from spinlake.llm.bottom_k import SimilarityConfig
from spinlake.llm.decontamination import find_contamination
from spinlake.llm.language_id import LanguageModel, load_sentencepiece_vocabulary
from spinlake.llm.licenses import scan_licenses
from spinlake.llm.line_cleaning import assess_quality
from spinlake.llm.near_duplicates import find_near_duplicates
from spinlake.llm.packing import split_into_pieces, place_pieces
from spinlake.llm.page_text import label_page_quality
from spinlake.llm.personal_data import find_personal_data
from spinlake.llm.personal_data_kinds import PERSONAL_DATA_KINDS
from spinlake.llm.support.columns import total
from spinlake.llm.support.tokens import DocumentEncoder
from spinlake.llm.token_store import TokenStore
from spinlake.llm.url_filter import classify_urls
from spinlake.llm.url_rules import UrlRule
from spinlake.sources.scratch import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
STORED_END_ID = 1
PACKED_END_ID = 2

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles at 80% similarity.

    ``kept`` is based on id, so all rows that share their cluster's smallest id are marked as kept.
    """
    clusters = find_near_duplicates(
        corpus.documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules, falling back to its host's page quality."""
    pages = corpus.pages(spark, data_dir)
    return classify_urls(pages, label_page_quality(pages), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    encoder = DocumentEncoder.load(spark, TOKENIZER_FILE, PACKED_END_ID)
    pieces = split_into_pieces(corpus.documents(spark, data_dir), encoder)
    return place_pieces(_with_checksum(pieces)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, failing lines and quality verdict."""
    return assess_quality(corpus.documents(spark, data_dir)).drop("clean_text")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's location, length and checksum."""
    store = TokenStore(spark, new_folder(spark, "tokens"))
    store.write(
        corpus.documents(spark, data_dir),
        DocumentEncoder.load(spark, TOKENIZER_FILE, STORED_END_ID),
    )
    return _with_checksum(store.documents())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    contamination = find_contamination(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document quotes or names, with their locations and match quality."""
    scan_results = scan_licenses(corpus.documents(spark, data_dir))
    return scan_results.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join("licenses", ",").alias("licenses"),
        F.to_json("notices").alias("notices"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return total(base_spans, lambda span: (span["kind"] == kind).cast("int")).alias(
            f"n_{kind}"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in PERSONAL_DATA_KINDS if kind.base),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from model training."""
    docs = corpus.documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = LanguageModel.fit(
        docs.filter(~held_out),
        load_sentencepiece_vocabulary(spark, PIECE_VOCABULARY_FILE),
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
