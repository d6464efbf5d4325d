"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child of a node gets an exponentially distributed score, derived from a hash of the row key and
the child's name and divided by its weight, and the lowest score is selected. A child therefore receives rows in
proportion to its weight. Its scores are independent of its siblings, so a row never moves between two subtrees whose
weights are unchanged.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.ranking import with_group_row_number

_LEVEL_TYPE = "array<array<struct<name: long, weight: double, node: int>>>"


class Shard(NamedTuple):
    """A leaf of the shard tree. Rack and region weights are the sum of their shards'; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The topology of regions, racks and shards. The order of ``shards`` does not affect placement."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if (
            len({shard.number for shard in self.shards}) < len(weights)
            or not any(weights)
            or min(weights) < 0
        ):
            raise ValueError(
                "Shards need different numbers and weights of 0 or more, not all of them 0."
            )

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0."""
        locations = enumerate(
            product(range(regions), range(racks_per_region), range(shards_per_rack))
        )
        return cls(
            tuple(
                Shard(f"region-{region}", f"rack-{rack}", number)
                for number, (region, rack, _) in locations
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy with a new shard in its own region. Other weights are unchanged, so rows move only into it."""
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(f"region-of-shard-{number}", "rack-0", number, weight))
        )

    def shard_of(self, key: Column | str = "doc_id") -> Column:
        """Return the shard number for ``key``. Equal keys map to the same shard, as do all null keys."""
        seed, node = F.xxhash64(key), F.lit(0)
        for level in self._levels():
            node = _select_child_node(
                F.from_json(F.lit(json.dumps(level)), _LEVEL_TYPE)[node], seed
            )
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return each parent's children, by level. A child's ``node`` is its index, or the shard number for a leaf."""
        levels, parents = [], {(): 0}
        for depth in (1, 2, 3):
            weights = defaultdict(float)
            for shard in sorted(self.shards):
                if shard.weight:
                    weights[shard[:depth]] += shard.weight
            nodes = {
                path: path[-1] if depth == 3 else index
                for index, path in enumerate(weights)
            }
            levels.append([[] for _ in parents])
            for path, weight in weights.items():
                path_hash = xxhash.xxh64_intdigest(json.dumps(path).encode()) >> 1
                levels[-1][parents[path[:-1]]].append(
                    {"name": path_hash, "weight": weight, "node": nodes[path]}
                )
            parents = nodes
        return levels


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based index within the shard, ordered by key hash.

    Rows with the same key, including null, get adjacent slots. No task has to hold an entire shard.
    """
    columns = [
        tree.shard_of(key).alias("shard"),
        F.xxhash64(key).alias("lot"),
        F.struct("*").alias("row"),
    ]
    sharded = df.drop("shard", "slot").select(*columns)
    numbered = with_group_row_number(sharded, ["shard"], ["lot"])
    return numbered.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write each shard as Parquet files in ``<path>/shard=<number>``. ``path`` must not exist yet."""
    df.withColumn("shard", tree.shard_of(key)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def _select_child_node(children: Column, seed: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(seed, child["name"]), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("wait"),
            child["node"].alias("node"),
        )

    return F.array_min(F.transform(children, score_child))["node"]
