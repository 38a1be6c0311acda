"""Language identification using unigram models over a fixed vocabulary of subword pieces.

All languages share one public vocabulary and differ only in their piece probabilities. There is no
single tokenisation: a text's likelihood is summed over all its segmentations, and training runs
expectation-maximisation over them too (Kudo, "Subword Regularization", ACL 2018). No piece spans
whitespace, so the likelihood factorises over words, and each task caches frequent words' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spinlake.llm.piece_lattice import Vocabulary
from spinlake.llm.support import documents
from spinlake.llm.support.arrays import text_chunks
from spinlake.llm.support.columns import WORD_PATTERN, matches
from spinlake.llm.support.tokens import read_vocabulary
from spinlake.llm.support.word_memo import WordCache
from spinlake.operators.spreading import shuffle_partitions
from spinlake.sources.scratch import materialize
from spinlake.sources.shipping import Batches, map_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.001
_LATTICE_BYTES = 1 << 16
_CHUNK_BYTES = 2 << 20


def load_sentencepiece_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Vocabulary:
    """Load the pieces of a SentencePiece model file, ignoring its scores and merges."""
    model = SentencePieceProcessor(model_proto=read_vocabulary(spark, name, folder))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    piece_ids = (
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    )
    return Vocabulary(
        model.id_to_piece(i).replace("▁", " ").encode() for i in piece_ids
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language log-priors and the log-probability of each piece (rows) per language (columns)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        vocabulary: Vocabulary,
        sample_bytes: int = 4_000_000,
        iterations: int = 4,
    ) -> LanguageModel:
        """Train on rows of ``text`` and ``lang``, skipping those with no label or no letters.

        Each language is trained on a sample of whole texts with an expected size of at most
        ``sample_bytes``. Texts are sampled by hash and deduplicated. The priors are each language's
        fraction of all valid rows. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
        """
        valid_docs = labelled_docs.select("text", F.col("lang").cast("string")).filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        hash_fraction = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
        cutoff = F.greatest(
            sample_bytes / F.sum(F.octet_length("text")), F.min(hash_fraction)
        )
        language_stats = valid_docs.groupBy("lang").agg(F.count("*"), cutoff)
        stats_rows = language_stats.orderBy("lang").take(MAX_LANGUAGES + 1)
        if len(stats_rows) > MAX_LANGUAGES:
            raise ValueError(f"The rows have more than {MAX_LANGUAGES} languages.")
        if not stats_rows:
            return cls(
                vocabulary, (), np.empty(0), np.empty((len(vocabulary.pieces), 0))
            )

        languages, row_counts, cutoffs = map(list, zip(*stats_rows))
        language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast(
            "int"
        )
        sample = valid_docs.filter(
            hash_fraction <= F.lit(cutoffs)[language_index]
        ).distinct()
        words = sample.select(
            language_index.alias("language"),
            F.explode(matches(F.col("text"), WORD_PATTERN)),
        )
        word_counts = words.groupBy("language", F.col("col").alias("word")).count()
        training_words = materialize(
            word_counts.repartition(shuffle_partitions(word_counts), "word")
        )

        piece_counts = np.ones((len(vocabulary.pieces), len(languages)))
        for _ in range(iterations):
            piece_counts = _expected_counts(
                training_words, vocabulary, _to_smoothed_log_probabilities(piece_counts)
            )
        log_priors = np.log(row_counts) - np.log(sum(row_counts))
        return cls(
            vocabulary,
            tuple(languages),
            log_priors,
            _to_smoothed_log_probabilities(piece_counts),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and that language's posterior as ``score`` for each row.

        Predictions use the full text and nothing else, so duplicate rows get identical results.
        Ties go to the first language in order. A text that is null or has no letters gets ``und``
        and 0, as does every text if the model has no languages.
        """
        if not self.languages:
            undetermined = F.lit(UNDETERMINED).alias("lang_pred")
            return docs.select(
                documents.doc_id(), undetermined, F.lit(0.0).alias("score")
            )
        # Safe to broadcast: at most MAX_LANGUAGES values per vocabulary piece.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify_batches(batches: Batches) -> Batches:
            model = broadcast_model.value
            cache = WordCache(model._score_words)
            for chunk in text_chunks(batches, _CHUNK_BYTES):
                posteriors = model._posteriors(*cache.look_up(chunk["text"]))
                predictions = pa.array(model.languages).take(posteriors.argmax(axis=0))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "lang_pred": pc.if_else(
                            chunk["lettered"], predictions, UNDETERMINED
                        ),
                        "score": pc.if_else(
                            chunk["lettered"], posteriors.max(axis=0), 0.0
                        ),
                    }
                )

        texts = docs.select(documents.doc_id(), documents.text())
        texts = texts.withColumn("lettered", F.col("text").rlike(r"\p{L}"))
        return map_batches(
            texts, classify_batches, "doc_id long, lang_pred string, score double"
        )

    def _score_words(self, words: pa.Array) -> pa.FixedSizeListArray:
        scores = self.vocabulary.lattice(words).log_likelihoods(self.log_probabilities)
        scores[pc.binary_length(words).to_numpy() == 0] = 0
        relative_scores = (scores - scores.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        return pa.FixedSizeListArray.from_arrays(
            relative_scores.ravel(), len(self.languages)
        )

    def _posteriors(
        self, scores: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the posterior probability of each language (rows) for each text (columns)."""
        language_scores = scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        log_likelihoods = [
            np.add.reduceat(row[word_ids], offsets[:-1], dtype=float)
            for row in language_scores
        ]
        log_joint = np.array(log_likelihoods) + self.log_priors[:, None]
        weights = np.exp(log_joint - log_joint.max(axis=0))
        return weights / weights.sum(axis=0)


def _to_smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(
        (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)
    )


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations (E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (vocabulary, log_probabilities)
    )

    def accumulate_counts(batches: Batches) -> Batches:
        vocab, log_probs = broadcast_model.value
        counts = np.zeros(log_probs.size)
        for chunk in text_chunks(batches, _LATTICE_BYTES, "word"):
            lattice = vocab.lattice(chunk["word"])
            flat_indices = (
                lattice.pieces * log_probs.shape[1]
                + chunk["language"].to_numpy()[lattice.words]
            )
            posteriors = lattice.edge_posteriors(log_probs.ravel()[flat_indices])
            np.add.at(
                counts,
                flat_indices,
                posteriors * chunk["count"].to_numpy()[lattice.words],
            )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts[nonzero_indices]}
        )

    partial_counts = map_batches(
        word_counts, accumulate_counts, "cell long, uses double"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("uses").toArrow().columns
    broadcast_model.unpersist()
    piece_counts = np.zeros(log_probabilities.size)
    piece_counts[flat_indices.to_numpy()] = totals.to_numpy()
    return piece_counts.reshape(log_probabilities.shape)
