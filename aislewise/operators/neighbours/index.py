"""A spatial index that partitions a table into regions of nearby rows.

A neighbour join runs in two steps. Each query row first searches its home region, which bounds its search radius.
It is then shuffled only to the other regions whose bounding box is within that radius. Neither step materializes
row pairs in Spark: tasks emit only a few results per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.execution import (
    ArrowBatches,
    block_count,
    run_in_parallel,
    create_local_df,
    map_in_arrow_buffered,
    materialize,
)
from aislewise.functions.numeric import as_vector
from aislewise.operators.joins import join_lookup
from aislewise.operators.neighbours.block import Block
from aislewise.operators.neighbours.tree import SAMPLE_PER_LEAF, Extents, SplitTree
from aislewise.operators.ranking import top_per_group
from aislewise.operators.vectors.points import vectors_to_matrix

FEWEST_ROWS_PER_REGION = 4096
MOST_ROWS_PER_REGION = 131_072

# Number of query rows a task processes per batch. Affects memory usage only.
VISITORS_AT_ONCE = 32_768

# Caps the size of the tree and of the sample it is built from. If a table needs more regions than this, each leaf
# is salted across several regions, which share the leaf's bounding box.
MOST_LEAVES = 16_384
_MIN_SAMPLE_SIZE = 2048

# Takes one region's rows and a batch of query rows, and returns result columns by name.
Kernel = Callable[[Block, pa.Table], Mapping[str, Any]]


@dataclass(frozen=True)
class RegionIndex:
    """A table's indexed ``members`` (``id``, ``vector``, ``region``) and the ``extents`` of its partitioning tree.

    Only the first few duplicates of a vector, by id, are indexed. Further duplicates cannot change any row's nearest
    neighbours or density, and they all share one result, which :meth:`with_surplus_copies` joins back to them.
    """

    points: DataFrame
    stand_ins: DataFrame | None
    members: DataFrame
    spread: np.ndarray
    extents: Extents
    regions_per_leaf: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        copies: int,
        scales: Sequence[float] | None = None,
    ) -> RegionIndex:
        """Build an index with at most ``copies`` rows per distinct vector. Distances divide the columns by ``scales``."""
        scales = np.ones(len(columns)) if scales is None else np.asarray(scales, float)
        points = df.select(
            F.col(key).cast("long").alias("id"), as_vector(columns).alias("vector")
        )
        count = points.count()
        rows_per_region = _rows_per_task(count)
        regions_per_leaf = max(1, math.ceil(count / rows_per_region / MOST_LEAVES))
        tree = _build_split_tree(
            points, count, scales, rows_per_region * regions_per_leaf
        )

        @F.arrow_udf("long")
        def assign_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(vectors_to_matrix(vectors, len(scales)) / scales)
            )

        hashed = points.withColumn("_hash", F.xxhash64("vector"))
        indexed = top_per_group(hashed, ["_hash", "vector"], ["id"], copies, "copy")
        indexed = materialize(
            indexed.select(
                "id",
                "vector",
                "copy",
                _salted_region_column(assign_leaf("vector"), regions_per_leaf),
            )
        )
        members = indexed.drop("copy")
        last_copies = indexed.where(F.col("copy") == copies).select("id", "vector")
        actions = [
            lambda: _compute_extents(members, tree, scales, regions_per_leaf),
            last_copies.count,
        ]
        extents, num_capped_vectors = run_in_parallel(df.sparkSession, actions)
        representatives = last_copies if num_capped_vectors else None
        return cls(points, representatives, members, scales, extents, regions_per_leaf)

    def without(self, ids: DataFrame) -> RegionIndex:
        """Return an index without the members whose ``id`` is in ``ids``, which must be materialized."""
        members = join_lookup(self.members, ids, ["id"], "left_anti")
        extents = _compute_extents(
            members, self.extents.tree, self.spread, self.regions_per_leaf
        )
        return replace(self, members=members, extents=extents)

    def regions(self) -> np.ndarray:
        """Return the region ids of all non-empty leaves."""
        first_regions = self.extents.filled_leaves() * self.regions_per_leaf
        return np.add.outer(first_regions, np.arange(self.regions_per_leaf)).ravel()

    def region_in(self, leaf: Column) -> Column:
        """Return each row's ``region`` within ``leaf``, salted by its ``id``."""
        return _salted_region_column(leaf, self.regions_per_leaf)

    def onward(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every ``region`` of its ``leaves``, except its original ``home`` region."""
        first_region = F.col("_leaf") * self.regions_per_leaf
        per_leaf = rows.withColumnRenamed("region", "home").withColumn(
            "_leaf", F.explode("leaves")
        )
        replicated = per_leaf.withColumn(
            "region",
            F.explode(
                F.sequence(first_region, first_region + self.regions_per_leaf - 1)
            ),
        )
        return replicated.where(F.col("region") != F.col("home")).drop(
            "leaves", "_leaf"
        )

    def at_home(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every region, using the region's own rows as the queries."""
        scales = self.spread

        def apply_kernel(rows: pa.Table) -> pa.Table:
            block = Block(rows, scales)
            return pa.table(kernel(block, block.rows))

        tasks_per_region = dict.fromkeys(self.regions().tolist(), 1)
        rows = _repartition_by_task(
            _with_task_id(self.members, tasks_per_region, F.col("_first")),
            tasks_per_region,
        )
        return rows.groupBy("_task").applyInArrow(apply_kernel, schema)

    def visit(self, queries: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Shuffle ``queries`` to their ``region`` and run ``kernel`` on them in batches.

        To handle skew, queries are counted first and hot regions are replicated to several tasks that split them.
        Each task holds its region in memory and streams the queries, whereas a cogroup would load them all at once.
        """
        scales = self.spread
        output_columns = StructType.fromDDL(schema).names
        target_columns = self.members.columns
        query_columns = queries.columns

        def apply_kernel(batches: ArrowBatches) -> ArrowBatches:
            for block, query_batch in _iter_block_queries(
                batches, scales, target_columns, query_columns
            ):
                yield from pa.table(kernel(block, query_batch)).select(
                    output_columns
                ).to_batches()

        query_counts = queries.groupBy("region").count().collect()
        if not query_counts:
            return create_local_df(queries.sparkSession, [], schema)
        queries_per_task = _rows_per_task(sum(count for _, count in query_counts))
        tasks_per_region = {
            region: math.ceil(count / queries_per_task)
            for region, count in query_counts
        }
        first_task = F.col("_first")
        num_tasks = F.col("_shares")
        target_rows = _with_task_id(
            self.members,
            tasks_per_region,
            F.explode(F.sequence(first_task, first_task + num_tasks - 1)),
        )
        query_rows = _with_task_id(
            queries, tasks_per_region, first_task + F.pmod(F.hash("id"), num_tasks)
        ).withColumn("_is_guest", F.lit(True))
        # Long runs of null arrays are slow to convert to Arrow, so targets get empty arrays in query-only columns.
        array_columns = [
            (name, dtype)
            for name, dtype in query_rows.dtypes
            if dtype.startswith("array") and name not in target_columns
        ]
        target_rows = target_rows.select(
            "*", *[F.array().cast(dtype).alias(name) for name, dtype in array_columns]
        )
        rows = target_rows.withColumn("_is_guest", F.lit(False)).unionByName(
            query_rows, allowMissingColumns=True
        )
        return map_in_arrow_buffered(
            _repartition_by_task(rows, tasks_per_region).sortWithinPartitions(
                "_is_guest"
            ),
            apply_kernel,
            schema,
        )

    def with_surplus_copies(self, results: DataFrame) -> DataFrame:
        """Extend ``results``, keyed by ``id``, to unindexed duplicates by copying those of the last indexed one."""
        if self.stand_ins is None:
            return results
        results = materialize(results)
        representative_results = materialize(
            self.stand_ins.join(results, "id").withColumnRenamed("id", "_stand_in")
        )
        duplicate_results = join_lookup(
            self.points, representative_results, ["vector"]
        ).where(F.col("id") > F.col("_stand_in"))
        return results.union(duplicate_results.select(*results.columns))


def _rows_per_task(count: int) -> int:
    rows_per_block = count // block_count(
        count, FEWEST_ROWS_PER_REGION, MOST_ROWS_PER_REGION
    )
    return min(max(rows_per_block, FEWEST_ROWS_PER_REGION), MOST_ROWS_PER_REGION)


def _with_task_id(
    rows: DataFrame, tasks_per_region: Mapping[int, int], task_id: Column
) -> DataFrame:
    """Add a ``_task`` column with the id of the task each row is assigned to.

    Each region gets a range of ``_shares`` task ids starting at ``_first``. ``task_id`` selects from that range.
    """
    task_ranges = zip(
        tasks_per_region,
        tasks_per_region.values(),
        accumulate(tasks_per_region.values(), initial=0),
    )
    task_lookup = create_local_df(
        rows.sparkSession, task_ranges, "region long, _shares int, _first int"
    )
    joined = join_lookup(
        rows, task_lookup, ["region"], lookup_bytes=32 * len(tasks_per_region)
    )
    return joined.select(*rows.columns, task_id.alias("_task"))


def _repartition_by_task(
    rows: DataFrame, tasks_per_region: Mapping[int, int]
) -> DataFrame:
    """Repartition ``rows`` into one partition per ``_task``."""
    return rows.repartitionById(max(sum(tasks_per_region.values()), 1), "_task")


def _iter_block_queries(
    batches: ArrowBatches,
    scales: np.ndarray,
    target_columns: Sequence[str],
    query_columns: Sequence[str],
) -> Iterator[tuple[Block, pa.Table]]:
    """Build a block from a task's target rows, which arrive first, and yield it with each batch of query rows."""
    buffered = []
    for batch in batches:
        num_targets = batch["_is_guest"].false_count
        buffered.append(batch.slice(0, num_targets))
        if num_targets < len(batch):
            break
    else:
        return
    block = Block(pa.Table.from_batches(buffered).select(target_columns), scales)
    block.release_table()

    buffered = [batch.slice(num_targets)]
    for batch in batches:
        if sum(map(len, buffered)) + len(batch) > VISITORS_AT_ONCE:
            yield block, pa.Table.from_batches(buffered).select(query_columns)
            buffered = []
        buffered.append(batch)
    yield block, pa.Table.from_batches(buffered).select(query_columns)


def _salted_region_column(leaf: Column, regions_per_leaf: int) -> Column:
    return (
        leaf * regions_per_leaf + F.pmod(F.xxhash64("id"), F.lit(regions_per_leaf))
    ).alias("region")


def _build_split_tree(
    rows: DataFrame, count: int, scales: np.ndarray, rows_per_leaf: int
) -> SplitTree:
    """Choose region boundaries from a sample, like a range partitioner. The boundaries affect performance only."""
    sample_fraction = min(
        1.0, max(SAMPLE_PER_LEAF / rows_per_leaf, _MIN_SAMPLE_SIZE / max(count, 1))
    )
    sample_df = rows.where(
        F.pmod(F.xxhash64("id"), F.lit(2**40)) < sample_fraction * 2**40
    ).select("vector")
    sample_pdf = pd.DataFrame(
        vectors_to_matrix(sample_df.toArrow()["vector"], len(scales))
    ).drop_duplicates()
    return SplitTree.grow(
        sample_pdf.to_numpy() / scales, rows_per_leaf * sample_fraction
    )


def _compute_extents(
    members: DataFrame, tree: SplitTree, scales: np.ndarray, regions_per_leaf: int
) -> Extents:
    """Compute the exact extents of all leaves from statistics aggregated by leaf and column."""
    cells = members.select(
        F.floor(F.col("region") / regions_per_leaf).alias("leaf"),
        F.posexplode("vector"),
    )
    value = F.col("col")
    has_no_nulls = F.count("col") == F.count("*")
    stats_df = cells.groupBy("leaf", "pos").agg(
        F.when(has_no_nulls, F.min(value)).otherwise(-math.inf).alias("low"),
        F.when(has_no_nulls, F.max(value)).otherwise(math.inf).alias("high"),
        F.count(value).alias("filled"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
    )
    leaf, column, low, high, non_null_count, total = (
        stat.to_numpy() for stat in stats_df.toArrow().columns
    )
    scale, stats = scales[column], Extents.blank(tree)
    stats[:, leaf, column] = low / scale, high / scale, non_null_count, total / scale
    return Extents.gather(tree, stats)
