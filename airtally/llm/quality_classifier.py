"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labellers vote on the whole corpus, and expectation-maximisation converts the
votes to probabilities. These are the soft labels for a logistic regression on hashed text features,
which scores the text directly and so can also rank documents on which the labellers agree or abstain.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from airtally.llm.common import arrays
from airtally.llm.common.columns import text_or_empty
from airtally.llm.common.staging import bounded_sample, stored
from airtally.llm.label_model import LabelModel, sigmoid
from airtally.llm.quality_rules import (
    RULES,
    Rule,
    fit_rules,
    with_signals,
    with_quality_scores,
)
from airtally.llm.text_signals import repeated_words

_ROWS_PER_SHARD = 1_500
_STEPS = 150
_L2 = 1e-5
# Maps uppercase letters to A, digits to 0, and lowercase letters and all non-ASCII bytes to a.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights for the hashed features, and the label model used to train them."""

    weights: np.ndarray
    label_model: LabelModel

    def score(self, documents: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Return `doc_id`, `quality` (0 to 1) and `kept` for every input row, including duplicates.

        `min_quality` is inclusive. Text that is null or has no words scores 0, long texts are not
        truncated, and null ids are preserved. Other columns are ignored, and empty input yields
        empty output. No shuffle is needed.
        """
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk_slice in arrays.chunk_slices(texts):
                features = _extract_features(texts[chunk_slice], len(weights.value))
                scores[chunk_slice] = (
                    sigmoid(features.times(weights.value)) * features.has_words
                )
            return pa.array(scores)

        quality = arrow_udf(predict_quality, "double").asNondeterministic()(
            text_or_empty()
        )
        scored = documents.select("doc_id", quality.alias("quality"))
        return scored.withColumn("kept", col("quality") >= min_quality)


def train_quality_classifier(
    documents: DataFrame,
    labellers: Sequence[Rule] = RULES,
    max_training_rows: int = 9_000,
    dimensions: int = 1 << 18,
) -> QualityClassifier:
    """Fit the label model on all documents, then train on at most `max_training_rows` distinct texts.

    Shards of the sample are fitted in parallel and their weights averaged (Zinkevich et al., 2010).
    All weights are zero if there is no training text.
    """
    label_model = fit_rules(documents, labellers)
    sample = stored(bounded_sample(documents, "text", max_training_rows))
    n_rows = sample.count()
    n_shards = max(1, math.ceil(n_rows / _ROWS_PER_SHARD))
    sharded = sample.repartitionById(n_shards, pmod(F.hash("text"), lit(n_shards)))
    labelled = with_quality_scores(
        with_signals(sharded, text_or_empty().alias("text")), label_model, labellers
    )
    shard_weights = labelled.select("text", "quality").mapInArrow(
        partial(_fit_shard, dimensions), "weights binary"
    )
    weighted_sum = sum(
        (np.frombuffer(row.weights) for row in shard_weights.collect()),
        np.zeros(dimensions),
    )
    return QualityClassifier(weighted_sum / max(n_rows, 1), label_model)


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    has_words: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.has_words)
        )


def _extract_features(texts: pa.Array, dimensions: int) -> _SparseFeatures:
    """Hash words, word-shape bigrams, shapes inside and outside repeated phrases, length and a bias term.

    Word-level values are the square root of the relative frequency, so each feature family has unit L2 norm.
    """
    words = arrays.split_words(texts)
    n_words = np.bincount(words.owners, minlength=len(texts))
    shapes = _shape_hashes(words.vocabulary)[words.ids]
    data, offsets = arrays.string_bytes(pc.utf8_lower(words.vocabulary))
    feature_families = [
        arrays.span_hashes(data, offsets[:-1], offsets[1:])[words.ids],
        np.where(arrays.run_start_mask(words.owners), 0, np.roll(shapes, 1))
        * arrays.GOLDEN_GAMMA
        + shapes,
        (shapes + repeated_words(words)) * arrays.GOLDEN_GAMMA,
    ]

    def pack_coords(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return row_indices << 32 | ((hashes >> 32) * dimensions >> 32).view(np.int64)

    word_coords = np.concatenate(
        [pack_coords(words.owners, hashes) for hashes in feature_families]
    )
    word_coords, counts = np.unique(word_coords, return_counts=True)
    text_feature_ids = np.stack([np.ones(len(texts)), np.log2(n_words + 1) + 2]).astype(
        np.uint64
    )
    text_coords = pack_coords(
        np.arange(len(texts)), arrays.mix64(text_feature_ids)
    ).ravel()
    coords = np.concatenate([word_coords, text_coords])
    values = np.concatenate(
        [np.sqrt(counts / n_words[word_coords >> 32]), np.ones(len(text_coords))]
    )
    return _SparseFeatures(coords >> 32, coords & 0xFFFFFFFF, values, n_words > 0)


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing runs of one character class: "Hello," and "Hi," are both "Aa,"."""
    data, offsets = arrays.string_bytes(vocabulary)
    char_classes = _SHAPES[data]
    is_run_start = arrays.run_start_mask(char_classes)
    is_run_start[offsets[offsets < len(data)]] = True
    offsets = arrays.lengths_to_offsets(is_run_start)[offsets]
    return arrays.span_hashes(char_classes[is_run_start], offsets[:-1], offsets[1:])


def _fit_shard(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit one shard by accelerated gradient descent and yield its weights multiplied by its row count."""
    feature_chunks, labels = [], []
    for chunk in arrays.text_chunks(batches):
        chunk_features = _extract_features(chunk["text"], dimensions)
        feature_chunks.append(
            chunk_features._replace(rows=chunk_features.rows + len(labels))
        )
        labels += chunk["quality"].to_pylist()
    if not labels:
        return
    features = _SparseFeatures(*map(np.concatenate, zip(*feature_chunks)))
    # Use a step size of 1 / L, where L bounds the curvature of the loss.
    learning_rate = 4 * len(labels) / np.square(features.values).sum()
    weights = lookahead = np.zeros(dimensions)
    for step in range(_STEPS):
        errors = (
            (sigmoid(features.times(lookahead)) - labels)
            * features.has_words
            / len(labels)
        )
        gradient = np.bincount(
            features.columns, features.values * errors[features.rows], dimensions
        )
        prev_weights = weights
        weights = lookahead - learning_rate * (gradient + _L2 * lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    yield pa.record_batch({"weights": [(weights * len(labels)).tobytes()]})
