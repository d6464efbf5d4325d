"""k-nearest-neighbour search for rows, and k-nearest-donor search for imputing missing values.

Each query first searches one region, which bounds its search radius (``reach``). Exact search then probes all regions
within that radius, most promising first, since their matches shrink it. Approximate search probes only the most
promising few. The number of probes is calibrated by running an exact search on a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.operators.neighbours.block import (
    NO_LEAF,
    Block,
    find_leaves_in_radius,
    find_top_leaves,
    collect_lists_by_row,
    concat_array_tuples,
)
from aislewise.operators.neighbours.index import VISITORS_AT_ONCE, Kernel, RegionIndex
from aislewise.operators.neighbours.sieve import DistancePrefilter, get_prefilter_order
from aislewise.operators.ranking import top_per_group
from aislewise.operators.vectors.distances import (
    COARSE_ROUNDING_TOLERANCE,
    middle,
    paired_distances,
    iter_approx_squared_distances,
    sparse_nonzero,
)
from aislewise.operators.vectors.points import vectors_to_matrix

log = logging.getLogger(__name__)

PILOT_ROWS = 4_096

# Up to this many regions, a second search pass costs more than it saves, and so does grouping a row's missing
# cells before the shuffle. Neither changes the result.
REGIONS_IN_ONE_WAVE = 24
REGIONS_WITHOUT_GATHERING = 24
_INITIAL_PROBES = 2

# Number of pair distances a task computes at a time. Affects memory usage only.
PAIRS_PER_CHUNK = 16_384

# The prefilter costs more than it saves when more than this fraction of a leaf's pairs pass it, as with ties.
_MAX_PREFILTER_FRACTION = 1 / 32

_CELL_KEY = ["id", "column_no"]
_ROUTING_COLUMNS = ["vector", "column_no", "reach", "region"]
_MATCHES_SCHEMA = "id long, column_no int, finds array<struct<neighbour_id: long, value: double, distance: double>>, region long"
_INITIAL_MATCHES_SCHEMA = f"{_MATCHES_SCHEMA}, vector array<double>, reach double"


class Tolerance(NamedTuple):
    """Accuracy target: a fraction ``recall`` of matches must be within ``stretch`` times the true k-th distance."""

    recall: float
    stretch: float = 1.0


def find_nearest_neighbours(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    count: int,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """Return each complete row's ``count`` nearest other rows as ``neighbour_rank``, ``neighbour_id`` and ``distance``.

    Ties are broken by the smaller key. With a ``tolerance`` the search is approximate: every row still gets ``count``
    neighbours with exact distances, but a few may not be the nearest.
    """
    index = RegionIndex.build(df, key, columns, copies=count + 1)
    candidates = _find_candidates(index, None, count + 1, tolerance).filter(
        F.col("id") != F.col("neighbour_id")
    )
    nearest = top_per_group(
        candidates, ["id"], ["distance", "neighbour_id"], count, "neighbour_rank"
    )
    with_duplicates = index.with_surplus_copies(
        nearest.select("id", "neighbour_rank", "neighbour_id", "distance")
    )
    return with_duplicates.withColumnRenamed("id", key)


def find_nearest_donors(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    count: int,
    scales: Sequence[float] | None = None,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """For each null cell, find the ``count`` nearest rows with a value in its column and a shared non-null column.

    The result has the cell's ``key`` and ``column_no``, and the ``donor_id``, ``donor_value`` and ``distance``.
    Distances use the columns that are non-null in both rows, divided by ``scales``. Ties are broken by the smaller key.
    """
    index = RegionIndex.build(
        df.dropna(how="all", subset=list(columns)), key, columns, count, scales
    )
    extents = index.extents
    index_scales = index.spread

    # A recipient's home region is missing the same columns, so each cell starts in a region that has donors for it.
    @F.arrow_udf("long")
    def find_initial_leaf(vectors: pa.Array, needed: pa.Array) -> pa.Array:
        scaled = vectors_to_matrix(vectors, len(index_scales)) / index_scales
        return pa.array(extents.nearby_leaves_having(scaled, needed.to_numpy(), count))

    cells = index.members.select(
        "id", "vector", F.posexplode("vector").alias("column_no", "value")
    )
    is_imputable = F.col("value").isNull() & F.col("column_no").isin(
        np.flatnonzero(extents.filled[0]).tolist()
    )
    region = index.region_in(find_initial_leaf("vector", "column_no"))
    missing_cells = materialize(
        cells.filter(is_imputable).select("id", "vector", "column_no", region)
    )

    candidates = _find_candidates(index, missing_cells, count, tolerance)
    nearest = top_per_group(
        candidates, _CELL_KEY, ["distance", "neighbour_id"], count, "_rank"
    ).drop("_rank")
    column_renames = {"id": key, "neighbour_id": "donor_id", "value": "donor_value"}
    return index.with_surplus_copies(nearest).withColumnsRenamed(column_renames)


def _find_candidates(
    index: RegionIndex,
    missing_cells: DataFrame | None,
    count: int,
    tolerance: Tolerance | None,
) -> DataFrame:
    """Return candidates for the ``count`` nearest rows to each of ``missing_cells``, or to each member if ``None``."""
    use_two_passes = not tolerance and len(index.regions()) > REGIONS_IN_ONE_WAVE
    group_cells = (
        missing_cells is not None and len(index.regions()) > REGIONS_WITHOUT_GATHERING
    )
    route = _build_router(index, _INITIAL_PROBES if use_two_passes else None)

    def search_initial_region(block: Block, queries: pa.Table) -> dict[str, Any]:
        matches, radii = search_block(
            block, queries, np.full(len(queries), np.inf), count
        )
        return {
            **matches,
            "region": queries["region"],
            "vector": queries["vector"],
            "reach": radii,
        }

    def search_and_route(block: Block, queries: pa.Table) -> dict[str, Any]:
        results = search_initial_region(block, queries)
        return {
            **results,
            "leaves": route(*pa.table(results).select(_ROUTING_COLUMNS).columns),
        }

    schema = (
        _INITIAL_MATCHES_SCHEMA
        if tolerance
        else f"{_INITIAL_MATCHES_SCHEMA}, leaves array<long>"
    )
    search_args = (
        _make_chunked_kernel(search_initial_region if tolerance else search_and_route),
        schema,
    )
    initial_matches = materialize(
        index.at_home(*search_args)
        if missing_cells is None
        else index.visit(missing_cells, *search_args)
    )
    if tolerance:
        initial_matches = _route_queries(
            index,
            initial_matches,
            _estimate_probe_count(index, initial_matches, count, tolerance),
        )
    candidates = _search_routed_leaves(index, initial_matches, count, group_cells)
    if use_two_passes:
        candidates = _search_routed_leaves(
            index,
            _route_queries(
                index, _tighten_search_radius(initial_matches, candidates, count), None
            ),
            count,
            group_cells,
        )
    return candidates.drop("region")


def _make_chunked_kernel(kernel: Kernel) -> Kernel:
    """Wrap ``kernel`` to process queries in chunks of bounded size. Grouped missing cells count individually."""

    def apply_in_chunks(block: Block, queries: pa.Table) -> dict[str, Any]:
        cell_counts = np.ones(len(queries), np.int64)
        if "column_no" in queries.column_names and pa.types.is_list(
            queries["column_no"].type
        ):
            cell_counts = (
                queries["column_no"].combine_chunks().value_lengths().to_numpy()
            )
        _, starts, sizes = np.unique(
            (cell_counts.cumsum() - 1) // VISITORS_AT_ONCE,
            return_index=True,
            return_counts=True,
        )
        results = pa.concat_tables(
            pa.table(kernel(block, queries.slice(*chunk)))
            for chunk in zip(starts, sizes)
        )
        return dict(zip(results.column_names, results.columns))

    return apply_in_chunks


def _route_queries(
    index: RegionIndex, rows: DataFrame, num_probes: float | None
) -> DataFrame:
    """Materialize ``rows`` with the unsearched ``leaves`` in their radius, or the ``num_probes`` most promising."""
    leaves = F.arrow_udf(_build_router(index, num_probes), "array<long>")(
        *_ROUTING_COLUMNS
    )
    unvisited = F.array_except(leaves, "leaves") if "leaves" in rows.columns else leaves
    return materialize(rows.withColumn("leaves", unvisited))


def _build_router(
    index: RegionIndex, num_probes: float | None
) -> Callable[..., pa.Array]:
    extents = index.extents
    scales = index.spread
    is_salted = index.regions_per_leaf > 1

    def find_candidate_leaves(
        vectors: pa.Array, columns: pa.Array, search_radii: pa.Array, regions: pa.Array
    ) -> pa.Array:
        scaled = vectors_to_matrix(vectors, len(scales)) / scales
        required_columns = columns.to_numpy()
        radii = search_radii.to_numpy()
        home_regions = regions.to_numpy()

        def has_unsearched_targets(node: int, rows: np.ndarray) -> np.ndarray:
            return (extents.filled[node, required_columns[rows]] > 0) & (
                (home_regions[rows] != node) | is_salted
            )

        if num_probes is None:
            return find_leaves_in_radius(extents, scaled, radii, has_unsearched_targets)
        # A query whose radius is still infinite has too few neighbours, so it gets no probe limit.
        return find_top_leaves(
            extents,
            scaled,
            radii,
            np.where(np.isinf(radii), np.inf, num_probes),
            has_unsearched_targets,
        )

    return find_candidate_leaves


def _search_routed_leaves(
    index: RegionIndex, routed: DataFrame, count: int, group_cells: bool = False
) -> DataFrame:
    """Search the leaves of the ``routed`` queries and return one row per match, including their existing ``finds``.

    With ``group_cells``, a row's vector is shuffled to each region once rather than once per missing cell.
    """

    def search_region(block: Block, queries: pa.Table) -> dict[str, Any]:
        queries = _explode_missing_cells(queries) if group_cells else queries
        matches, _ = search_block(block, queries, queries["reach"].to_numpy(), count)
        return {**matches, "region": queries["region"]}

    region_queries = (
        _group_queries_by_region(index, routed)
        if group_cells
        else index.onward(routed.drop("finds"))
    )
    new_matches = index.visit(
        region_queries, _make_chunked_kernel(search_region), _MATCHES_SCHEMA
    )
    return new_matches.unionByName(routed.select(*new_matches.columns)).select(
        *_CELL_KEY, "region", F.inline("finds")
    )


def _group_queries_by_region(index: RegionIndex, missing_cells: DataFrame) -> DataFrame:
    """Return one query per row and ``region``, with ``column_no`` and ``reach`` arrays for the cells routed there."""
    cell_list = F.collect_list(
        F.struct("column_no", "reach", "region", "leaves")
    ).alias("gaps")
    grouped = missing_cells.groupBy("id").agg(
        F.first("vector").alias("vector"), cell_list
    )
    grouped = grouped.withColumns(
        {"leaves": F.array_distinct(F.flatten("gaps.leaves")), "region": F.lit(NO_LEAF)}
    )
    region = F.col("region")
    leaf = F.floor(region / index.regions_per_leaf)
    routed_cells = F.filter(
        "gaps",
        lambda cell: F.array_contains(cell["leaves"], leaf)
        & (cell["region"] != region),
    )
    region_queries = (
        index.onward(grouped)
        .withColumn("gaps", routed_cells)
        .filter(F.size("gaps") > 0)
    )
    return region_queries.select(
        "id", "vector", "region", "gaps.column_no", "gaps.reach"
    )


def _explode_missing_cells(visits: pa.Table) -> pa.Table:
    columns = visits["column_no"].combine_chunks()
    radii = visits["reach"].combine_chunks()
    rows = visits.drop_columns(["column_no", "reach"]).take(
        columns.value_parent_indices()
    )
    return rows.append_column("column_no", columns.flatten()).append_column(
        "reach", radii.flatten()
    )


def _tighten_search_radius(
    rows: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Update ``rows`` with their ``count`` nearest ``candidates`` and shrink ``reach`` to the k-th distance."""
    top_k = (
        top_per_group(
            candidates, _CELL_KEY, ["distance", "neighbour_id"], count, "_rank"
        )
        .groupBy(*_CELL_KEY)
        .agg(
            F.collect_list(F.struct("neighbour_id", "value", "distance")).alias(
                "finds"
            ),
            F.max(F.when(F.col("_rank") == count, F.col("distance"))).alias("reach"),
        )
    )
    return (
        rows.drop("finds", "reach")
        .join(top_k, _CELL_KEY, "left")
        .fillna({"reach": math.inf})
    )


def _estimate_probe_count(
    index: RegionIndex, rows: DataFrame, count: int, tolerance: Tolerance
) -> int:
    """Return the fewest additional leaves to probe per query for a sample of ``rows`` to meet ``tolerance``."""
    sample_fraction = PILOT_ROWS / max(rows.count(), 1)
    sample_df = _route_queries(
        index,
        rows.filter(
            F.pmod(F.xxhash64(*_CELL_KEY), F.lit(2**40)) < sample_fraction * 2**40
        ),
        math.inf,
    )

    by_distance = Window.partitionBy(*_CELL_KEY).orderBy("distance")
    unbounded_window = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_distance = F.coalesce(
        F.nth_value("distance", count).over(unbounded_window) * tolerance.stretch,
        F.lit(math.inf),
    )
    matches = (
        _search_routed_leaves(index, sample_df, count)
        .withColumn("_limit", max_distance)
        .filter(F.col("distance") <= F.col("_limit"))
    )

    probe_rank = F.array_position(
        "leaves", F.floor(F.col("region") / index.regions_per_leaf)
    )
    with_probe_rank = (
        matches.join(sample_df.select(*_CELL_KEY, "leaves"), _CELL_KEY)
        .withColumn("probe", probe_rank)
        .drop("leaves")
    )
    earliest_matches = top_per_group(
        with_probe_rank,
        _CELL_KEY,
        ["probe", "distance", "neighbour_id"],
        count,
        "_rank",
    )
    matches_per_probe = sorted(
        earliest_matches.filter(F.col("id") != F.col("neighbour_id"))
        .groupBy("probe")
        .count()
        .collect()
    )
    if not matches_per_probe:
        return 0
    cumulative_matches = np.cumsum(
        [num_matches for _, num_matches in matches_per_probe]
    )
    num_probes = matches_per_probe[
        np.searchsorted(
            cumulative_matches, min(tolerance.recall, 1.0) * cumulative_matches[-1]
        )
    ].probe
    log.info(
        "Each row visits up to %d more leaves, for a recall of %s in the pilot.",
        num_probes,
        tolerance.recall,
    )
    return num_probes


def search_block(
    block: Block, queries: pa.Table, reach: np.ndarray, count: int
) -> tuple[dict[str, Any], np.ndarray]:
    """Return each query's nearest targets within ``reach`` that have a value in its column, and its updated radius."""
    vectors = block.vectors_of(queries)
    has_column = "column_no" in queries.column_names
    required_columns = (
        queries["column_no"].to_numpy()
        if has_column
        else np.zeros(len(queries), np.int32)
    )
    nearby_leaves = block.extents.nearby_leaves_having(
        vectors / block.spread, required_columns, count
    )
    order = get_prefilter_order(vectors, nearby_leaves)
    vectors = vectors[order]
    inverse_order = np.argsort(order)
    nearest = _find_nearest_targets(
        block,
        vectors,
        required_columns[order],
        reach[order],
        nearby_leaves[order],
        count,
    )
    best_distances, best_targets = (array[inverse_order] for array in nearest)

    query_idx, rank = sparse_nonzero(best_targets != len(block.ids))
    target_idx = best_targets[query_idx, rank]
    fields = [
        block.ids[target_idx],
        block.vectors[target_idx, required_columns[query_idx]],
        best_distances[query_idx, rank],
    ]
    matches = pa.StructArray.from_arrays(fields, ["neighbour_id", "value", "distance"])
    results = {
        "id": queries["id"],
        "column_no": required_columns,
        "finds": collect_lists_by_row(len(queries), query_idx, matches),
    }
    return results, best_distances[:, -1].copy()


def _find_nearest_targets(
    block: Block,
    vectors: np.ndarray,
    needed: np.ndarray,
    reach: np.ndarray,
    nearby_leaves: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's nearest targets with a value in its ``needed`` column.

    Queries with an infinite radius start in their ``nearby_leaves``.
    """
    scaled = vectors / block.spread
    radii = reach.copy()
    initial_leaves = np.where(np.isinf(reach), nearby_leaves, NO_LEAF)

    # Running top k per query. Empty slots hold the search radius and a sentinel index that loses every tie.
    sentinel_idx = len(block.ids)
    best_distances = np.repeat(reach[:, None], count, axis=1)
    best_targets = np.full((len(reach), count), sentinel_idx)
    prefilter = DistancePrefilter(scaled, middle(block.vectors) / block.spread)

    def can_improve(query_idx: np.ndarray, host: np.ndarray) -> np.ndarray:
        return (radii[query_idx] > 0) | (host < best_targets[query_idx, -1])

    def iter_candidate_pairs(
        guests: np.ndarray, hosts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs that pass the prefilter. Queries with too many candidates fall back to top-k screening."""
        target_vectors = block.vectors[hosts] / block.spread
        needs_screening = np.isinf(radii.take(guests))
        bounded_pos = np.flatnonzero(~needs_screening)
        bounded_queries = guests.take(bounded_pos)
        for query_pos, target_pos in prefilter.pairs(
            bounded_queries,
            radii.take(bounded_queries),
            target_vectors,
            PAIRS_PER_CHUNK,
        ):
            if len(query_pos) >= PAIRS_PER_CHUNK and len(
                query_pos
            ) > _MAX_PREFILTER_FRACTION * (np.ptp(query_pos) + 1) * len(hosts):
                needs_screening[bounded_pos[query_pos[0] :]] = True
                break
            is_candidate = can_improve(
                bounded_queries[query_pos], hosts[target_pos]
            ) & ~np.isnan(
                target_vectors[target_pos, needed[bounded_queries[query_pos]]]
            )
            query_pos = query_pos[is_candidate]
            target_pos = target_pos[is_candidate]
            has_few_candidates = np.bincount(query_pos)[query_pos] <= 2 * count
            needs_screening[bounded_pos[query_pos[~has_few_candidates]]] = True
            yield from _iter_pair_chunks(
                [
                    (
                        bounded_queries[query_pos[has_few_candidates]],
                        hosts[target_pos[has_few_candidates]],
                    )
                ]
            )
        if len(guests := guests[needs_screening]):
            for query_pos, target_pos in _screen(
                scaled[guests], needed[guests], radii[guests], target_vectors, count
            ):
                yield guests[query_pos], hosts[target_pos]

    for leaf, leaf_queries in block.tour(scaled, radii, initial_leaves, roughly=True):
        if not block.extents.filled[leaf].all():
            leaf_queries = leaf_queries[
                block.extents.filled[leaf, needed[leaf_queries]] > 0
            ]
        if not len(leaf_queries):
            continue
        for query_idx, target_idx in iter_candidate_pairs(
            leaf_queries, block.leaves[leaf]
        ):
            is_viable = can_improve(query_idx, target_idx)
            query_idx, target_idx = query_idx[is_viable], target_idx[is_viable]
            distance = paired_distances(
                vectors[query_idx], block.vectors[target_idx], block.spread
            )
            _merge_top_k(best_distances, best_targets, query_idx, target_idx, distance)
            radii[query_idx] = best_distances[query_idx, -1]
    return best_distances, best_targets


def _merge_top_k(
    best_distances: np.ndarray,
    best_targets: np.ndarray,
    query_idx: np.ndarray,
    host: np.ndarray,
    distance: np.ndarray,
) -> None:
    """Merge scored pairs in place into each query's sorted row of ``best_distances`` and ``best_targets``."""
    count = best_distances.shape[1]
    in_radius = np.flatnonzero(
        (distance <= best_distances[query_idx, -1]) & np.isfinite(distance)
    )
    selected, rank = _select_top_k_per_query(
        query_idx[in_radius], host[in_radius], distance[in_radius], count
    )
    selected = in_radius[selected]
    row = np.cumsum(rank == 0) - 1
    updated_queries = query_idx[selected][rank == 0]
    # Pad the slots for new candidates with copies of the k-th entry, which cannot displace an existing one.
    padded_idx = updated_queries[:, None], np.minimum(np.arange(2 * count), count - 1)
    distances = best_distances[padded_idx]
    targets = best_targets[padded_idx]
    distances[row, count + rank], targets[row, count + rank] = (
        distance[selected],
        host[selected],
    )
    order = np.lexsort((targets, distances))[:, :count]
    best_distances[updated_queries], best_targets[updated_queries] = (
        np.take_along_axis(array, order, axis=1) for array in (distances, targets)
    )


def _screen(
    guests: np.ndarray,
    needed: np.ndarray,
    reach: np.ndarray,
    hosts: np.ndarray,
    count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, target) pairs that may be within ``reach`` and among the query's ``count`` nearest.

    Pairs are indices into ``guests`` and ``hosts``. With tied distances every pair can qualify, so they are yielded
    in chunks of bounded size.
    """
    target_missing = np.isnan(hosts.T)
    pairs = []
    num_buffered = 0
    column_has_missing = target_missing.any(axis=1)
    for tile, sq_distances, error_bound in iter_approx_squared_distances(
        guests, hosts, coarse=True
    ):
        limit = _add_rounding_margin(reach[tile] ** 2, error_bound, sq_distances.dtype)
        in_radius = np.flatnonzero(sq_distances.min(axis=1) <= limit)
        sq_distances = sq_distances[in_radius]
        error_bound = error_bound[in_radius]
        limit = limit[in_radius]
        in_radius = in_radius + tile.start
        if column_has_missing[needed[in_radius]].any():
            sq_distances[target_missing[needed[in_radius]]] = np.inf
        mask = sq_distances <= limit[:, None]
        if np.count_nonzero(mask) > 2 * count * len(mask):
            kth = np.partition(sq_distances, count - 1, axis=1)[:, count - 1]
            mask &= (
                sq_distances
                <= _add_rounding_margin(kth, error_bound, sq_distances.dtype)[:, None]
            )
        query_pos, target_idx = sparse_nonzero(mask)
        pairs.append((in_radius[query_pos], target_idx))
        num_buffered += len(target_idx)
        if num_buffered >= PAIRS_PER_CHUNK:
            yield from _iter_pair_chunks(pairs)
            pairs, num_buffered = [], 0
    yield from _iter_pair_chunks(pairs)


def _iter_pair_chunks(
    pairs: list[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    query_idx, target_idx = concat_array_tuples(pairs, np.int64, np.int64)
    for start in range(0, len(query_idx), PAIRS_PER_CHUNK):
        yield query_idx[start : start + PAIRS_PER_CHUNK], target_idx[
            start : start + PAIRS_PER_CHUNK
        ]


def _add_rounding_margin(
    limit: np.ndarray, error_bound: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Raise a screening threshold to allow for rounding error on both sides, keeping it finite in ``dtype``."""
    padded_limit = (np.maximum(limit, 0.0) + 3 * error_bound) * (
        1 + 3 * COARSE_ROUNDING_TOLERANCE
    )
    return np.minimum(padded_limit, np.finfo(dtype).max).astype(dtype)


def _select_top_k_per_query(
    query_idx: np.ndarray, host: np.ndarray, distance: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and zero-based ranks of each query's ``count`` nearest pairs, breaking ties by target index."""
    order = np.lexsort((host, distance, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return order[rank < count], rank[rank < count]
