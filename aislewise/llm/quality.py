"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013). In each epoch, every shard of the training
data starts from the shared state, and the resulting states are averaged. Shard assignment and row order are derived
from the document ids, so the model does not depend on the file layout or the number of cores.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import ArrowBatches, materialize
from aislewise.llm.arrays import (
    TextBuffer,
    build_byte_lookup,
    find_group_offsets,
    counts_to_group_ids,
    hash_spans,
    to_list_array,
    mix_bits,
)
from aislewise.llm.documents import map_texts, text_hash
from aislewise.operators.joins import join_lookup
from aislewise.operators.sampling import sample_rows

log = logging.getLogger(__name__)

_ROWS_PER_SHARD = 2_500
_MAX_SHARDS = 16
_FEATURE_CHUNK_BYTES = 1 << 18

# A word is a run of alphanumerics, newlines or other symbols. Case is preserved because it is a strong quality signal.
_BYTE_CLASSES = build_byte_lookup(
    lambda byte: (
        1
        if byte.isalnum() or not byte.isascii()
        else 2 if byte == b"\n" else 0 if byte.isspace() else 3
    )
)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-grams of up to ``order`` words, hashed into ``2 ** bits`` features.

    Words that recur up to ``echo`` positions later are also counted, with one feature per distance regardless of the
    word. This detects repetitive text even when the repeated word is absent from the training data.
    """

    order: int = 2
    echo: int = 3
    bits: int = 18

    def of(self, texts: pa.Array) -> SparseRows:
        """Return a unit vector per text: the square roots of its relative feature frequencies, or empty if no words."""
        texts = TextBuffer.of(texts)
        starts, lengths, word_offsets = texts.runs(texts.translated(_BYTE_CLASSES))
        rows = counts_to_group_ids(np.diff(word_offsets)).view(np.uint64)
        words = ngrams = hash_spans(texts.data, starts, lengths)
        keys = [rows << self.bits | words >> (64 - self.bits)]
        for shift in range(1, self.order):
            ngrams = mix_bits(ngrams[:-1]) + words[shift:]
            keys.append(
                (rows[shift:] << self.bits | ngrams >> (64 - self.bits))[
                    rows[shift:] == rows[:-shift]
                ]
            )
        for lag in range(1, self.echo + 1):
            keys.append(
                rows[lag:][(words[lag:] == words[:-lag]) & (rows[lag:] == rows[:-lag])]
                << self.bits
                | lag
            )
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        bounds = find_group_offsets(keys)
        rows, columns, counts = *np.divmod(keys[bounds[:-1]], 1 << self.bits), np.diff(
            bounds
        )
        return SparseRows(
            rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows])
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate ``alpha / (beta + sqrt(sum(gradient ** 2)))`` and L1/L2 penalties."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, linear: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised sum of all linearised losses so far."""
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sum_squares)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one example. Its two rows are the accumulators passed to :meth:`weights`."""
        linear = state[0, columns]
        sum_squares = state[1, columns]
        weights = self.weights(linear, sum_squares)
        gradient = (_sigmoid(weights @ values) - label) * values
        state[1, columns] = new_sum_squares = sum_squares + gradient**2
        state[0, columns] = (
            linear
            + gradient
            - (np.sqrt(new_sum_squares) - np.sqrt(sum_squares)) / self.alpha * weights
        )


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A logistic regression model. ``weights`` holds one weight per feature, followed by the intercept."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the text alone. Null or empty texts are scored by the intercept."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = self.features.of(texts)
            return pa.array(
                _sigmoid(
                    np.bincount(rows, self.weights[columns] * values, len(texts))
                    + self.weights[-1]
                )
            )

        return map_texts(predict_batch, "double", text, _FEATURE_CHUNK_BYTES)

    def filter(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``."""
        return docs.filter(self.score() >= threshold)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    epochs: int = 4,
    features: HashedNgrams = HashedNgrams(),
    ftrl: FtrlParams = FtrlParams(),
    seed: int = 42,
) -> QualityClassifier:
    """Train on the 0/1 ``label`` column of ``labels``, using a uniform sample of up to ``max_rows`` labelled documents.

    Null ids and labels are ignored. Rows are deduplicated by id, using the mean label and one of the texts. If there
    are no labelled documents, every text scores 0.5.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label).cast("double")).alias("label"))
        .dropna()
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(sample_rows(matched_labels, "doc_id", max_rows, seed))
    state = np.zeros((2, (1 << features.bits) + 1))
    num_shards = min(_MAX_SHARDS, math.ceil(sample.count() / _ROWS_PER_SHARD))
    if not num_shards:
        log.warning(
            "No document has a label, so the classifier cannot tell texts apart."
        )
        return QualityClassifier(features, state[0])

    examples = materialize(
        join_lookup(docs.select("doc_id", "text"), sample, ["doc_id"])
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), num_shards))
        .repartition(num_shards, "shard")
        .sortWithinPartitions("shard", F.xxhash64("doc_id"), text_hash())
        .select("shard", "doc_id", "label", _extract_features(features).alias("vector"))
        .select("shard", "doc_id", "label", "vector.*")
    ).coalesce(num_shards)
    for _ in range(epochs):
        state = _train_epoch(examples, ftrl, state)
    return QualityClassifier(features, ftrl.weights(*state))


def _extract_features(features: HashedNgrams) -> Column:
    def vectorize_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values = features.of(texts)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        arrays = [
            to_list_array(columns.astype(np.int32), bounds),
            to_list_array(values.astype(np.float32), bounds),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    return map_texts(
        vectorize_batch,
        "struct<columns: array<int>, values: array<float>>",
        limit=_FEATURE_CHUNK_BYTES,
    )


def _train_epoch(
    examples: DataFrame, ftrl: FtrlParams, state: np.ndarray
) -> np.ndarray:
    intercept_index = state.shape[1] - 1

    def iter_deduplicated_rows(
        batches: ArrowBatches,
    ) -> Iterator[tuple[pa.Scalar, ...]]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return (next(doc_rows) for _, doc_rows in groupby(rows, key=lambda row: row[1]))

    def train_shards(batches: ArrowBatches) -> ArrowBatches:
        for shard, rows in groupby(
            iter_deduplicated_rows(batches), key=lambda row: row[0].as_py()
        ):
            local_state = state.copy()
            for _, _, label, columns, values in rows:
                ftrl.learn(
                    local_state,
                    np.append(columns.values, intercept_index),
                    np.append(values.values, 1.0),
                    label.as_py(),
                )
            yield pa.record_batch(
                {"shard": [shard], "state": [local_state.astype(np.float32).tobytes()]}
            )

    shard_states = examples.mapInArrow(train_shards, "shard long, state binary")
    (averaged,) = (
        shard_states.groupBy(F.lit(0).alias("epoch"))
        .applyInArrow(_average_states, "state binary")
        .collect()
    )
    return np.frombuffer(averaged.state, np.float32).astype(float).reshape(state.shape)


def _average_states(ends: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(state.as_buffer(), np.float32)
        for state in ends.sort_by("shard")["state"]
    )
    return pa.table({"state": [(total / len(ends)).tobytes()]})


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
