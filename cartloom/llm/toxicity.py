"""A toxicity classifier over character n-grams.

The model is a logistic regression with features scaled by their naive Bayes log-count ratios,
following Wang and Manning, "Baselines and Bigrams" (2012). Text is its only input. Counting, fitting
and scoring all run on the executors; only the selected n-grams and their weights are collected.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.llm.batches import iter_chunks, apply_in_chunks, to_list_array
from cartloom.llm.columns import (
    evaluate_once,
    drop_first,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from cartloom.operators.ranking import first_row_per_key
from cartloom.session import ScratchSpace

THRESHOLD = 0.7

_HASH_BITS = 22
_CHUNK_BYTES = 2**18
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Length normalization starts to take effect at about this many characters.
_SHORT_TEXT_LENGTH = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. The model
    keeps the top ``max_ngrams`` n-grams by G statistic, among those whose log-count ratio exceeds
    ``min_ratio``. ``penalty`` is the L2 regularization strength, in units of examples.
    """

    ngram_sizes: tuple[int, ...] = (4, 5, 6)
    max_examples: int = 100_000
    max_ngrams: int = 4096
    min_ratio: float = 0.5
    smoothing: float = 2.0
    penalty: float = 1.0
    max_iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, with their log-count ratios and fitted coefficients."""

    ngram_sizes: Sequence[int]
    intercept: float
    ngrams: Sequence[int] = ()
    ratios: Sequence[float] = ()
    coefficients: Sequence[float] = ()

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialize a model written by ``to_json``."""
        return cls(**json.loads(text))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (doc_id, toxic) marks as 0 or 1.

    Null ids and labels are skipped, and conflicting labels resolve to toxic. Exact and near
    duplicates are approximately deduplicated, so a repeated text cannot dominate. Class weights
    are balanced. If either class is missing, the model gives every text the smoothed toxic rate.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.materialize(
            _select_training_examples(docs, labels, config.max_examples)
        )
        n_toxic, n_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        ratios = (
            _log_count_ratios(examples, config, scratch) if n_toxic and n_clean else {}
        )
        if not ratios:
            return ToxicityModel(
                config.ngram_sizes, float(np.log((n_toxic + 1) / (n_clean + 1)))
            )

        class_weight = F.when(F.col("toxic"), n_clean / n_toxic).otherwise(1.0)
        vectors = _with_feature_vectors(examples, config.ngram_sizes, ratios).select(
            "features",
            F.col("toxic").cast("double").alias("label"),
            class_weight.alias("weight"),
        )
        lr_model = LogisticRegression(
            regParam=config.penalty / (2 * n_clean),
            maxIter=config.max_iterations,
            standardization=False,
            weightCol="weight",
        ).fit(scratch.materialize(vectors))
    coefficients = lr_model.coefficients.toArray().tolist()
    return ToxicityModel(
        config.ngram_sizes,
        lr_model.intercept,
        [*ratios],
        [*ratios.values()],
        coefficients,
    )


def score(model: ToxicityModel) -> Column:
    """Score the toxicity of each row's full text, from 0 to 1.

    Null or empty text is scored from the intercept alone.
    """
    hasher = _NgramHasher(model.ngram_sizes)
    weights = np.multiply(model.ratios, model.coefficients)

    def score_chunk(texts: pa.Array) -> list[np.ndarray]:
        rows, columns, values = hasher.features(texts, model.ngrams)
        margins = model.intercept + np.bincount(
            rows, values * weights[columns], len(texts)
        )
        return [0.5 + 0.5 * np.tanh(margins / 2)]

    scored = apply_in_chunks(
        score_chunk, F.make_valid_utf8(text_or_empty()), "score double", _CHUNK_BYTES
    )
    return scored["score"]


def classify(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 at or above the threshold, else 0) without a shuffle.

    Texts are scored in full, with null treated as empty. The output has one row per input row,
    including duplicates. Existing columns with these names are replaced; all others pass through.
    """
    scored = with_struct_fields(docs, F.struct(score(model).alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(score(model) < threshold)


class _NgramHasher:
    """Hashes character n-grams after lowercasing text and collapsing separators to one space."""

    def __init__(self, sizes: Sequence[int]):
        self._sizes = sizes
        chars = [
            c if unicodedata.category(c)[0] in "LMN" else " "
            for c in map(chr, range(2**16))
        ]
        self._folded = np.array([ord(c.lower()[0]) for c in chars], np.uint32)

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every n-gram."""
        padded = [f" {text} " for text in texts.to_pylist()]
        rows = np.repeat(
            np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
        )
        codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        codepoints = np.where(
            codepoints < 2**16, self._folded.take(codepoints, mode="clip"), codepoints
        )
        is_repeated_space = (
            (codepoints[1:] == 32) & (codepoints[:-1] == 32) & (rows[1:] == rows[:-1])
        )
        keep_mask = np.append(True, ~is_repeated_space)
        rows = rows[keep_mask]
        codepoints = codepoints[keep_mask]

        ngram_rows, ngram_hashes = [], []
        state = np.zeros(len(codepoints), np.uint32)
        for size in range(1, max(self._sizes) + 1):
            last_chars = codepoints[size - 1 :]
            state = (state[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
            state ^= state >> 15
            if size in self._sizes:
                in_same_row = rows[: len(last_chars)] == rows[size - 1 :]
                ngram_rows.append(rows[size - 1 :][in_same_row])
                ngram_hashes.append(
                    state[in_same_row] * np.uint32(0x85EBCA6B) >> (32 - _HASH_BITS)
                )
        return np.concatenate(ngram_rows), np.concatenate(ngram_hashes)

    def features(
        self, texts: pa.Array, vocabulary: Sequence[int]
    ) -> tuple[np.ndarray, ...]:
        """Return the sparse feature matrix in COO format: rows, columns, values.

        ``vocabulary`` must hold n-gram hashes in ascending order. Each value is the square root of
        the count, with mild length normalization: a long text matches more n-grams by chance, but
        a toxic passage in it must still be detected.
        """
        rows, hashes = self.hashes(texts)
        vocabulary = np.array(vocabulary, np.int64)
        in_vocabulary = np.zeros(2**_HASH_BITS, bool)
        in_vocabulary[vocabulary] = True
        lengths = np.bincount(rows, minlength=len(texts)) / len(self._sizes)
        matches = np.flatnonzero(in_vocabulary[hashes])
        rows, hashes, counts = _count_row_hash_pairs(rows[matches], hashes[matches])
        values = np.sqrt(counts) * (1 + lengths[rows] / _SHORT_TEXT_LENGTH) ** -0.25
        return rows, np.searchsorted(vocabulary, hashes), values


def _count_row_hash_pairs(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (row, hash) pairs and their counts."""
    pairs, counts = np.unique(
        rows.astype(np.int64) << _HASH_BITS | hashes, return_counts=True
    )
    return pairs >> _HASH_BITS, pairs & (2**_HASH_BITS - 1), counts


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, then deduplicate by label and MinHash."""
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Downsample first so the exact limit does not send every label to a single task.
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 11) / 2.0**53
    )
    downsampled = doc_labels.filter(
        sample_key < (2 * max_examples + 100) / max(doc_labels.count(), 1)
    )
    sample = F.broadcast(downsampled.orderBy(sample_key).limit(max_examples))

    def min_bigram_hash(words: Column) -> Column:
        return F.array_min(
            F.zip_with(words, drop_first(words, 1), lambda a, b: F.xxhash64(a, b))
        )

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    labelled = texts.join(sample, "doc_id")
    hashed = labelled.withColumn(
        "family", evaluate_once(extract_words(F.col("text")), min_bigram_hash)
    )
    order = [F.xxhash64("text")]
    return first_row_per_key(hashed, ["family", "toxic"], order).select("text", "toxic")


def _log_count_ratios(
    examples: DataFrame, config: TrainingConfig, scratch: ScratchSpace
) -> dict:
    """Select n-grams by G-test and return their log-count ratios, in ascending hash order."""
    hasher = _NgramHasher(config.ngram_sizes)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2**_HASH_BITS, 2), np.int32)
        for batch in batches:
            for chunk in iter_chunks(batch, _CHUNK_BYTES):
                rows, hashes, _ = _count_row_hash_pairs(*hasher.hashes(chunk["text"]))
                np.add.at(
                    counts.ravel(),
                    2 * hashes + np.array(chunk["toxic"])[rows],
                    np.int32(1),
                )
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            [seen, counts[seen, 0], counts[seen, 1]], ["ngram", "clean", "toxic"]
        )

    totals = (F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    partial_counts = examples.mapInArrow(
        count_documents, "ngram bigint, clean int, toxic int"
    )
    counts = scratch.materialize(partial_counts.groupBy("ngram").agg(*totals))
    total_clean, total_toxic = counts.agg(*totals).first()
    if not (total_clean and total_toxic):
        return {}

    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_share = total_toxic / (total_clean + total_toxic)
    ratio = F.ln(
        (toxic / toxic_share + config.smoothing)
        / (clean / (1 - toxic_share) + config.smoothing)
    )
    g_statistic = 2 * sum(
        F.coalesce(
            observed * F.ln(observed / (expected_share * (clean + toxic))), F.lit(0.0)
        )
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    significant = counts.filter(
        (g_statistic >= _CHI_SQUARED_THRESHOLD) & (ratio > config.min_ratio)
    )
    top_ngrams = significant.orderBy(g_statistic.desc(), "ngram").limit(
        config.max_ngrams
    )
    return dict(sorted(top_ngrams.select("ngram", ratio).collect()))


def _with_feature_vectors(
    examples: DataFrame, sizes: Sequence[int], ratios: dict
) -> DataFrame:
    """Add ``features``: each text's n-gram feature values, scaled by their log-count ratios.

    Vectors are built directly in Spark ML's sparse storage layout, which avoids a second Python
    worker to convert them.
    """
    hasher = _NgramHasher(sizes)
    vocabulary = [*ratios]
    scale = np.array([*ratios.values()])

    def vectorize_chunk(texts: pa.Array) -> list[pa.Array]:
        rows, columns, values = hasher.features(texts, vocabulary)
        lengths = np.bincount(rows, minlength=len(texts))
        vector_fields = [
            np.zeros(len(texts), np.int8),
            np.full(len(texts), len(vocabulary), np.int32),
            to_list_array(columns.astype(np.int32), lengths),
            to_list_array(values * scale[columns], lengths),
        ]
        return [
            pa.StructArray.from_arrays(
                vector_fields, ["type", "size", "indices", "values"]
            )
        ]

    schema = StructType().add("features", VectorUDT())
    return with_struct_fields(
        examples, apply_in_chunks(vectorize_chunk, F.col("text"), schema, _CHUNK_BYTES)
    )
