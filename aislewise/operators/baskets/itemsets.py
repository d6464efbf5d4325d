"""Frequent itemset mining over many groups of baskets at once, each with its own support threshold.

MLlib's FP-growth mines one dataset at one threshold, and builds the whole tree of a popular item in a single task.
This module uses Apriori with distributed counting instead. Baskets are read once and materialized within their
partitions as *chunks*: inverted indexes over a batch of one group's baskets. Each level of candidates is counted per
chunk and summed in Spark. Baskets are never shuffled, so large groups cause no skew, and long baskets add no candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.execution import (
    ArrowBatches,
    can_broadcast,
    map_in_arrow_buffered,
    materialize,
    collect_aggregates,
    size_in_bytes_agg,
)
from aislewise.operators.columns import union_all
from aislewise.operators.joins import join_lookup, join_on

# A basket's index within its chunk must fit in 16 bits.
BASKETS_PER_CHUNK = 32_768
MAX_BASKETS_IN_MEMORY = 131_072
CANDIDATES_PER_LIST = 20_000

_GLOBAL_GROUP_COLUMN = "_all"
_CANDIDATES_PER_BATCH = 256


def mine_frequent_itemsets(
    baskets: DataFrame,
    by: Sequence[str],
    min_support: float | Column,
    max_size: int | None = None,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Find all combinations of ``items`` that occur in at least ``min_support`` of a group's baskets.

    The result is materialized. It has the ``by`` columns, the sorted ``itemset``, its ``baskets`` count, the
    group's ``total_baskets`` (including empty ones) and the ``support``. ``min_support`` may be an expression over the
    ``by`` columns. Given a ``taxonomy`` of (item, category) rows, items are rolled up to categories before mining.
    """
    if not by:
        grouped = baskets.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(0))
        return mine_frequent_itemsets(
            grouped, [_GLOBAL_GROUP_COLUMN], min_support, max_size, taxonomy
        ).drop(_GLOBAL_GROUP_COLUMN)

    chunks = materialize_basket_chunks(baskets, by)
    if taxonomy is not None:
        chunks = materialize(_roll_up_to_categories(chunks, by, taxonomy))
    return mine_itemsets_from_chunks(chunks, by, min_support, max_size)


def mine_itemsets_from_chunks(
    chunks: DataFrame,
    by: Sequence[str],
    min_support: float | Column,
    max_size: int | None = None,
) -> DataFrame:
    """Mine itemsets as in :func:`mine_frequent_itemsets`, from the output of :func:`materialize_basket_chunks`."""
    # Division is correctly rounded, so a support of exactly 0.05 equals the literal 0.05; a product could be off.
    support = F.col("baskets") / F.col("total_baskets")
    levels = []
    counts = _count_single_items(chunks, by)
    while counts is not None:
        levels.append(materialize(counts.filter(support >= min_support)))
        candidates = (
            None
            if len(levels) == max_size
            else _generate_candidates(levels[-1], by, len(levels))
        )
        counts = None if candidates is None else _count(chunks, candidates, by)
    return union_all(levels).select(
        *by, "itemset", "baskets", "total_baskets", support.alias("support")
    )


def materialize_basket_chunks(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize one row per chunk: basket count (``_size``), ``_items`` and their posting lists (``_holders``)."""

    def build_chunks(table: pa.Table) -> ArrowBatches:
        items = table["items"].combine_chunks()
        indexed = table.select(by).append_column(
            "_row", pa.array(np.arange(len(table)))
        )
        groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
        for group_idx, row_indices in enumerate(groups["_row_list"]):
            for start in range(0, len(row_indices), BASKETS_PER_CHUNK):
                chunk = _build_inverted_index(
                    items.take(row_indices.values.slice(start, BASKETS_PER_CHUNK))
                )
                yield from pa.table(
                    {name: groups[name].slice(group_idx, 1) for name in by} | chunk
                ).to_batches()

    def process_partition(batches: ArrowBatches) -> ArrowBatches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= MAX_BASKETS_IN_MEMORY:
                yield from build_chunks(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from build_chunks(pa.Table.from_batches(buffer))

    index_schema = StructType.fromDDL(
        "_size long, _items array<string>, _holders array<array<smallint>>"
    )
    schema = StructType([*baskets.select(*by).schema, *index_schema])
    return materialize(
        map_in_arrow_buffered(baskets.select(*by, "items"), process_partition, schema)
    )


def _build_inverted_index(baskets: pa.ListArray) -> dict[str, Sequence]:
    items = baskets.flatten()
    basket_idx = pc.list_parent_indices(baskets)
    encoded = items.drop_null().dictionary_encode()
    basket_idx = basket_idx.filter(items.is_valid())
    pairs = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(baskets)
        + basket_idx.to_numpy()
    )
    item_idx, basket_idx = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(baskets)
    )
    offsets = np.searchsorted(item_idx, np.arange(len(encoded.dictionary) + 1)).astype(
        np.int32
    )
    arrays = {
        "_items": encoded.dictionary,
        "_holders": pa.ListArray.from_arrays(offsets, basket_idx.astype(np.int16)),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return {"_size": [len(baskets)], **row}


def _roll_up_to_categories(
    chunks: DataFrame, by: Sequence[str], taxonomy: DataFrame
) -> DataFrame:
    """Replace the items in each chunk with their categories, merging their posting lists."""
    chunk_keys = [*by, "_size", "_chunk"]
    # Materialized chunks are read back in the same order, so their IDs are stable across task retries.
    with_id = chunks.withColumn("_chunk", F.monotonically_increasing_id())
    entries = with_id.select(
        *chunk_keys,
        F.inline_outer(F.arrays_zip("_items", "_holders")).alias("_item", "_holders"),
    )
    mapped = join_lookup(
        entries, taxonomy.toDF("_item", "_category"), ["_item"], "left"
    ).repartition("_chunk")
    merged = mapped.groupBy(*chunk_keys, "_category").agg(
        F.flatten(F.collect_list("_holders")).alias("_holders")
    )
    entry = F.struct(
        F.col("_category").alias("_items"),
        F.array_distinct("_holders").alias("_holders"),
    )
    collected = merged.groupBy(*chunk_keys).agg(
        F.collect_list(F.when(F.col("_category").isNotNull(), entry)).alias("_list")
    )
    return collected.select(*by, "_size", "_list._items", "_list._holders")


def _count_single_items(chunks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count all 1-itemsets by summing the lengths of their posting lists."""
    entries = chunks.select(
        *by, "_size", F.posexplode_outer(F.arrays_zip("_items", "_holders"))
    )
    # Attribute each chunk's size to its first item, so the same aggregation also yields the basket totals.
    counts = entries.groupBy(*by, F.col("col._items").alias("_item")).agg(
        F.sum(F.size("col._holders")).alias("baskets"),
        F.sum(F.when(F.col("pos") > 0, 0).otherwise(F.col("_size"))).alias("_credited"),
    )
    counts = materialize(counts)
    totals = counts.groupBy(*by).agg(F.sum("_credited").alias("total_baskets"))
    items = join_lookup(counts.dropna(subset="_item"), totals, by, null_safe=True)
    return items.select(
        *by, "total_baskets", F.array("_item").alias("itemset"), "baskets"
    )


def _generate_candidates(
    level: DataFrame, by: Sequence[str], items: int
) -> DataFrame | None:
    """Return itemsets of size ``items + 1`` whose subsets are all in ``level``, or ``None`` if it has too few rows.

    Each frequent itemset is extended with the last item of every later itemset that shares its prefix. Each window is
    bounded by the group's number of frequent items, which is at most the mean basket length divided by the support.
    """
    count, size_bytes = collect_aggregates(
        level, F.count("*"), size_in_bytes_agg(level)
    )
    if count <= items:
        return None
    last_item = F.element_at("itemset", -1)
    prefix = F.slice("itemset", 1, items - 1)
    window = (
        Window.partitionBy(*by, prefix)
        .orderBy(last_item.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    extended = level.withColumn(
        "_later", F.collect_list(last_item).over(window)
    ).withColumn("_next", F.explode("_later"))
    candidates = extended.select(
        *by, "total_baskets", F.concat("itemset", F.array("_next")).alias("itemset")
    )

    frequent = level.select(*by, F.col("itemset").alias("_subset"))
    if can_broadcast(level.sparkSession, size_bytes):
        frequent = F.broadcast(frequent)
    for drop_idx in range(items - 1):
        subset = F.concat(
            F.slice("itemset", 1, drop_idx), F.slice("itemset", drop_idx + 2, items)
        )
        candidates = join_on(
            candidates.withColumn("_subset", subset),
            frequent,
            frequent.columns,
            "left_semi",
            True,
        )
    return materialize(candidates.drop("_subset"))


def _count(
    chunks: DataFrame, candidates: DataFrame, by: Sequence[str]
) -> DataFrame | None:
    """Count the ``baskets`` per candidate, dropping zero counts. Return ``None`` if there are no candidates."""
    count, size_bytes = collect_aggregates(
        candidates, F.count("*"), size_in_bytes_agg(candidates)
    )
    if not count:
        return None

    @F.arrow_udf("array<long>")
    def count_support(
        items: pa.Array, holders: pa.Array, itemsets: pa.Array
    ) -> pa.Array:
        chunks = zip(items, holders, itemsets)
        return pa.array(
            [
                _count_itemset_support(*(field.values for field in chunk))
                for chunk in chunks
            ],
            pa.list_(pa.int64()),
        )

    bucket_id = F.pmod(
        F.xxhash64("itemset"), F.lit(math.ceil(count / CANDIDATES_PER_LIST))
    ).alias("_list_no")
    buckets = candidates.groupBy(*by, "total_baskets", bucket_id).agg(
        F.collect_list("itemset").alias("itemset")
    )
    joined = join_lookup(chunks, buckets, by, null_safe=True, lookup_bytes=size_bytes)
    with_counts = joined.withColumn(
        "baskets", count_support("_items", "_holders", "itemset")
    )
    counts = with_counts.select(
        *by, "total_baskets", F.inline_outer(F.arrays_zip("itemset", "baskets"))
    )
    return (
        counts.filter("baskets > 0")
        .groupBy(*by, "total_baskets", "itemset")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _count_itemset_support(
    items: pa.Array, holders: pa.ListArray, itemsets: pa.ListArray
) -> np.ndarray:
    """Count the baskets in one chunk that contain each itemset by intersecting its items' bitmaps."""
    encoded = itemsets.flatten().dictionary_encode()
    postings = holders.take(pc.index_in(encoded.dictionary, items))
    item_idx = pc.list_parent_indices(postings).to_numpy()
    basket_idx = postings.flatten().to_numpy()
    bitmaps = np.zeros((len(postings), basket_idx.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        item_idx * bitmaps.shape[1] + basket_idx // 64,
        1 << (basket_idx % 64).astype(np.uint64),
    )

    encoded_itemsets = encoded.indices.to_numpy().reshape(len(itemsets), -1)
    batches = np.array_split(
        encoded_itemsets, math.ceil(len(encoded_itemsets) / _CANDIDATES_PER_BATCH)
    )
    intersections = (np.bitwise_and.reduce(bitmaps[batch], axis=1) for batch in batches)
    return np.concatenate(
        [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in intersections]
    )
