"""Variable-order Markov models of byte strings, with interpolated Witten-Bell smoothing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import (
    ArrowBatches,
    can_broadcast,
    materialize,
    measure_size_in_bytes,
)
from aislewise.llm.arrays import TextBuffer, find_sorted, counts_to_group_ids, ranges
from aislewise.llm.documents import map_texts, to_utf8_bytes, iter_text_slices
from aislewise.operators.joins import join_lookup

MAX_ORDER = 5

# Approximate size of a block of texts whose n-grams are looked up together. Affects task memory only, not results.
BLOCK_BYTES = 1 << 19

# The alphabet is the 256 byte values plus a boundary symbol, which terminates a string and pads the context before its
# start. A context is packed into an integer: a leading 1, then its symbols. An n-gram is a context plus one symbol.
_BOUNDARY_SYMBOL = 256
_SYMBOL_BITS = 9
_EMPTY_CONTEXT = 1
# Never occurs in text. Its n-gram stores a context's backoff weight, which applies to the next shorter context.
_ESCAPE_SYMBOL = (1 << _SYMBOL_BITS) - 1


class NgramWeights(NamedTuple):
    """In-memory model weights, sorted by n-gram.

    ``P(symbol | context) = weights[gram] + weights[escape] * P(symbol | shorter context)``
    """

    order: int
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, order: int, rows: pa.Table) -> NgramWeights:
        """Build the weights from a full model table, or from the subset of rows needed for the texts being scored."""
        rows = rows.sort_by("gram")
        return cls(order, rows["gram"].to_numpy(), rows["weight"].to_numpy())

    def mean_log_likelihood(self, texts: pa.Array) -> np.ndarray:
        """Return the natural log of each string's probability, divided by its byte length plus one for the boundary."""
        texts = TextBuffer.of(texts)
        lengths = np.diff(texts.bounds) + 1
        probabilities = np.full(lengths.sum(), 1 / (_BOUNDARY_SYMBOL + 1))
        ngram_weights = np.append(self.weights, 0.0)
        backoff_weights = np.append(self.weights, 1.0)
        for ngrams in _iter_ngrams(texts, self.order):
            backoff = (
                backoff_weights[find_sorted(self.grams, ngrams | _ESCAPE_SYMBOL)]
                * probabilities
            )
            probabilities = ngram_weights[find_sorted(self.grams, ngrams)] + backoff
        return (
            np.bincount(counts_to_group_ids(lengths), np.log(probabilities)) / lengths
        )


class MarkovModel(NamedTuple):
    """A fitted model: a ``table`` of ``size`` bytes with observed n-gram weights and per-context backoff weights."""

    order: int
    table: DataFrame
    size: int

    def collected(self) -> NgramWeights:
        """Collect the whole model to the driver. Use only when its ``size`` fits in memory."""
        return NgramWeights.of(self.order, self.table.toArrow())


def fit_markov_model(rows: DataFrame, column: str, order: int = 4) -> MarkovModel:
    """Fit a model by counting all n-grams in ``column``, with contexts of up to ``order`` bytes.

    Rare n-grams are not pruned, so the model grows with its input and stays distributed. Empty input yields an empty
    model, which assigns uniform probability to all symbols.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")

    def count_ngrams(batches: ArrowBatches) -> ArrowBatches:
        for (texts,) in batches:
            for chunk_slice in iter_text_slices(texts):
                for ngrams in _iter_ngrams(TextBuffer.of(texts[chunk_slice]), order):
                    yield pa.record_batch(
                        list(np.unique(ngrams, return_counts=True)), ["gram", "seen"]
                    )

    partial_counts = rows.select(to_utf8_bytes(column).alias("text")).mapInArrow(
        count_ngrams, "gram long, seen long"
    )
    counts = partial_counts.groupBy("gram").agg(F.sum("seen").alias("seen"))

    # Each context's list is bounded by the alphabet size. Its escape count is the number of distinct next symbols.
    contexts = counts.groupBy(
        F.col("gram").bitwiseOR(_ESCAPE_SYMBOL).alias("escape")
    ).agg(
        F.collect_list(F.struct("gram", "seen")).alias("followers"),
        F.sum(F.col("seen") + 1).alias("total"),
    )
    escape = F.struct(
        F.col("escape").alias("gram"), F.size("followers").cast("long").alias("seen")
    )
    ngrams = contexts.select("total", F.inline(F.array_append("followers", escape)))
    table = materialize(
        ngrams.select("gram", (F.col("seen") / F.col("total")).alias("weight"))
    )
    return MarkovModel(order, table, measure_size_in_bytes(table))


def with_log_likelihood_ratio(
    rows: DataFrame, column: str, model: MarkovModel, rival: MarkovModel, name: str
) -> DataFrame:
    """Add column ``name`` with the per-byte log-likelihood ratio of ``column`` under ``model`` versus ``rival``.

    Null is treated as empty. The models are broadcast if small enough and joined otherwise, with identical results.
    """
    if can_broadcast(rows.sparkSession, model.size + rival.size):
        kernel = partial(_compute_ratios, model.collected(), rival.collected())
        return rows.withColumn(name, map_texts(kernel, "double", column))
    rows = rows.withColumn("_text", to_utf8_bytes(column))
    ratios = materialize(
        _compute_ratios_by_join(
            materialize(rows.select("_text").distinct()), model, rival
        )
    )
    return (
        join_lookup(rows, ratios, ["_text"], "left")
        .withColumn(name, F.col("_ratio"))
        .drop("_text", "_ratio")
    )


def _compute_ratios_by_join(
    texts: DataFrame, model: MarkovModel, rival: MarkovModel
) -> DataFrame:
    """Compute ``_ratio`` for each ``_text``. Each block looks up its distinct n-grams and is scored in one task."""
    orders = model.order, rival.order

    def extract_lookup_keys(block: pa.Table) -> pa.Table:
        ngrams_by_order = _iter_ngrams(
            TextBuffer.of(block["_text"].combine_chunks()), max(orders)
        )
        ngrams = np.concatenate([np.unique(ngrams) for ngrams in ngrams_by_order])
        ngrams = np.concatenate([ngrams, np.unique(ngrams | _ESCAPE_SYMBOL)])
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block: pa.Table, weights: pa.Table) -> pa.Table:
        models = [
            NgramWeights.of(order, weights.filter(pc.field("side") == side))
            for side, order in enumerate(orders)
        ]
        return pa.table(
            {
                "_text": block["_text"],
                "_ratio": _compute_ratios(*models, block["_text"].combine_chunks()),
            }
        )

    num_blocks = max(1, math.ceil(measure_size_in_bytes(texts) / BLOCK_BYTES))
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("_text"), num_blocks)).groupBy(
        "block"
    )
    all_weights = model.table.withColumn("side", F.lit(0)).unionByName(
        rival.table.withColumn("side", F.lit(1))
    )
    lookup_keys = blocks.applyInArrow(extract_lookup_keys, "block long, gram long")
    block_weights = join_lookup(
        lookup_keys, all_weights, ["gram"], lookup_bytes=model.size + rival.size
    )
    return blocks.cogroup(block_weights.groupBy("block")).applyInArrow(
        score_block, "_text binary, _ratio double"
    )


def _compute_ratios(
    model: NgramWeights, rival: NgramWeights, texts: pa.Array
) -> pa.Array:
    return pa.array(model.mean_log_likelihood(texts) - rival.mean_log_likelihood(texts))


def _iter_ngrams(texts: TextBuffer, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each symbol, one array per context length from 0 to ``order``."""
    data = np.frombuffer(texts.data, np.uint8, texts.bounds[-1]).astype(np.int64)
    symbols = np.insert(data, texts.bounds[1:], _BOUNDARY_SYMBOL)
    positions = ranges(0, np.diff(texts.bounds) + 1)
    contexts = np.full(len(symbols), _EMPTY_CONTEXT)
    for length in range(order + 1):
        if length:
            contexts = contexts << _SYMBOL_BITS | np.where(
                positions >= length, np.roll(symbols, length), _BOUNDARY_SYMBOL
            )
        yield contexts << _SYMBOL_BITS | symbols
