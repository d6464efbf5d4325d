"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Searching a single tree of all fingerprints would take nearly linear time, because unrelated fingerprints all have a
Hamming distance of about 32, so they are sharded first. When split into blocks, two fingerprints within ``r`` bits
differ in at most ``r`` blocks; for each combination of matching blocks, the fingerprints are sharded by those bits.
Each shard builds its own trees, which are joined to its fingerprints by broadcast if their measured size is small, and
by a shuffle otherwise. Skewed shards are split into parts of bounded size. Tasks emit spanning forests rather than
every edge they find.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import ArrowBatches, materialize
from aislewise.llm.bk_tree import BkForest
from aislewise.llm.documents import filter_kept_documents, map_texts, text_hash
from aislewise.operators.components import connected_components, union_sets
from aislewise.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 4_096

_HASH_SEED = 42
_TARGET_TREE_SIZE = 128
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 21


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated as
    a single shingle; a text with no words has fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> np.ndarray:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, skip, None)
                    for skip in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
        votes = np.zeros(64, np.int64)
        while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
        return np.packbits(votes > 0)

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(list(map(compute_fingerprint, texts.to_pylist())))
            .view(">i8")
            .astype(np.int64)
        )

    return map_texts(kernel, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` for each input row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    id in the row's connected component, and that document is marked ``kept``; if several texts share that id, only
    one of them is. Null ids sort last. Duplicate rows get the same result.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", text_hash(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_key).alias("leader"), F.count("*").alias("rows")
        )
    )

    components = connected_components(
        find_fingerprint_edges(distinct, max_distance), finish_in_task=False
    )
    duplicates = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR rows > 1")
        .select(
            "fingerprint",
            "leader",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    leaders = materialize(
        duplicates.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    leader_lookup = materialize(
        join_lookup(duplicates.drop("leader"), leaders, ["component"]).drop("component")
    )

    leader = F.coalesce("leader", doc_key)
    return join_lookup(fingerprints, leader_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        leader["doc_id"].alias("component_id"),
        (leader == doc_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one smallest-id row per component of :func:`find_near_duplicate_groups`."""
    return filter_kept_documents(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` should be materialized and unique on ``fingerprint``.
    """
    total = fingerprints.count()
    masks = F.explode(
        F.array(
            *[
                F.lit(mask).cast("long")
                for mask in build_block_masks(total, max_distance)
            ]
        )
    )
    blocking_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = fingerprints.select("fingerprint", masks.alias("mask"))
    entries = entries.withColumn(
        "shard", F.pmod(blocking_key, max(1, math.ceil(2 * total / shard_size)))
    )

    shard_keys = ["mask", "shard"]
    part_counts = entries.groupBy(*shard_keys).agg(
        F.ceil(F.count("*") / shard_size).alias("parts")
    )
    trees = materialize(
        join_lookup(
            entries, materialize(part_counts.filter("parts > 1")), shard_keys, "left"
        )
        .select(
            *shard_keys,
            F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).alias(
                "part"
            ),
            "fingerprint",
        )
        .groupBy(*shard_keys, "part")
        .applyInArrow(
            _build_bk_forest,
            "mask long, shard long, part long, nodes binary, edges binary",
        )
    )
    # Hamming distance is symmetric, so each part probes only its own trees and those of lower-numbered parts.
    target_parts = F.explode(F.sequence(F.lit(0).cast("long"), "part"))
    probes = trees.select(
        *shard_keys, target_parts.alias("part"), F.col("nodes").alias("probes")
    )
    search_inputs = join_lookup(probes, trees, [*shard_keys, "part"]).select(
        "mask", "nodes", "edges", "probes"
    )
    return search_inputs.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance), "left long, right long"
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``max_distance`` bits match under at least one.

    Larger inputs use more blocks to keep the trees small: a distance of 4 takes 5 masks for up to half a million
    fingerprints, 15 for up to 130 million and 35 for up to 17 billion.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    min_mask_bits = math.log2(max(1, num_fingerprints / _TARGET_TREE_SIZE))
    num_blocks = next(
        n
        for n in count(max_distance + 1)
        if 64 // n * (n - max_distance) >= min_mask_bits
    )
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            list(map(sum, combinations(masks, num_blocks - max_distance))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_bk_forest(part: pa.Table) -> pa.Table:
    fingerprints, masks = (
        part[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    _, nodes, edges = BkForest.build(fingerprints, masks[0])
    key = part.drop_columns("fingerprint").slice(0, 1)
    return key.append_column("nodes", [[nodes.tobytes()]]).append_column(
        "edges", [[edges.tobytes()]]
    )


def _find_spanning_edges(batches: ArrowBatches, radius: int) -> ArrowBatches:
    for batch in batches:
        spanning_edges = [np.zeros((2, 0), np.uint64)]
        for mask, nodes, edges, probes in zip(
            batch["mask"].to_numpy().view(np.uint64), *batch.columns[1:]
        ):
            forest = BkForest(
                mask,
                np.frombuffer(nodes.as_py(), np.uint64),
                np.frombuffer(edges.as_py(), np.int32),
            )
            spanning_edges.append(
                _build_spanning_forest(
                    forest, np.frombuffer(probes.as_py(), np.uint64), radius
                )
            )
        yield pa.record_batch(
            list(np.concatenate(spanning_edges, axis=1).view(np.int64)),
            ["left", "right"],
        )


def _build_spanning_forest(
    forest: BkForest, probes: np.ndarray, radius: int
) -> np.ndarray:
    vertices = np.concatenate([forest.nodes, probes])
    roots = np.arange(len(vertices))
    max_tree_size = np.unique(forest.nodes & forest.mask, return_counts=True)[1].max()
    batch_size = max(1, _PAIRS_PER_BATCH // max_tree_size)
    for start in range(0, len(probes), batch_size):
        probe_indices, node_indices = forest.search(
            probes[start : start + batch_size], radius
        )
        roots = union_sets(
            roots, len(forest.nodes) + start + probe_indices, node_indices
        )
    edges = np.stack([vertices[roots], vertices])
    return np.unique(edges[:, edges[0] != edges[1]], axis=1)
