"""Tests that neighbour search memory stays bounded regardless of the number of queries, ties or candidate leaves."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aislewise.operators.neighbours import block, index, nearest
from aislewise.operators.vectors.points import matrix_to_vectors
from tests.support.memory import measure_peak_megabytes


def make_block(matrix):
    table = pa.table(
        {"id": np.arange(len(matrix)), "vector": matrix_to_vectors(matrix)}
    )
    return block.Block(table, np.ones(matrix.shape[1]))


def test_search_with_tied_donors_uses_bounded_memory():
    region_block = make_block(np.column_stack([np.arange(1000.0), np.ones((1000, 5))]))
    vectors = matrix_to_vectors(np.tile([np.nan, 2, 1, 1, 1, 1], (2000, 1)))
    queries = pa.table(
        {
            "id": np.arange(2000),
            "vector": vectors,
            "column_no": np.zeros(2000, np.int32),
        }
    )
    (result, _), peak_mb = measure_peak_megabytes(
        lambda: nearest.search_block(region_block, queries, np.full(2000, np.inf), 4)
    )
    assert (
        result["finds"].flatten().field("neighbour_id").to_pylist()
        == [0, 1, 2, 3] * 2000
    )
    assert peak_mb < 30


def test_find_top_leaves_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(block, "LEAF_ROWS", 100)
    matrix = np.random.default_rng(0).normal(size=(10_000, 3))
    extents = make_block(matrix).extents
    radii = np.full(10_000, np.inf)
    max_leaves = np.full(10_000, 2)
    top_leaves, peak_mb = measure_peak_megabytes(
        lambda: block.find_top_leaves(extents, matrix, radii, max_leaves)
    )
    ranked_leaves = block.find_top_leaves(
        extents, matrix[:50], radii[:50], np.full(50, np.inf)
    )
    assert top_leaves[:50].to_pylist() == [
        leaves[:2] for leaves in ranked_leaves.to_pylist()
    ]
    assert peak_mb < 40


def test_grouped_missing_cells_are_searched_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(nearest, "VISITORS_AT_ONCE", 6)
    queries = pa.table(
        {"id": range(5), "column_no": [[0, 1, 2]] * 5, "reach": [[1.0, 2.0, 3.0]] * 5}
    )

    def kernel(_, chunk):
        missing_cells = nearest._explode_missing_cells(chunk)
        return {
            "id": missing_cells["id"],
            "run": np.full(len(missing_cells), len(missing_cells)),
        }

    result = nearest._make_chunked_kernel(kernel)(None, queries)
    assert result["id"].to_pylist() == np.repeat(range(5), 3).tolist()
    assert result["run"].to_pylist() == [6] * 12 + [3] * 3


def test_block_copies_region_data_only_once():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100_000, 20))
    ids = rng.permutation(100_000)
    table = pa.Table.from_batches(
        pa.table({"id": ids, "vector": matrix_to_vectors(matrix)}).to_batches(10_000)
    )
    baseline_bytes = pa.total_allocated_bytes()
    region_block, peak_mb = measure_peak_megabytes(
        lambda: block.Block(table, np.ones(20))
    )
    assert (
        peak_mb * 2**20 + pa.total_allocated_bytes() - baseline_bytes
        < 2 * matrix.nbytes
    )
    assert np.array_equal(region_block.vectors[ids], matrix) and np.array_equal(
        region_block.ids, np.arange(100_000)
    )
    assert region_block.rows.equals(table.sort_by("id"))


def test_routing_to_all_leaves_keeps_peak_memory_near_output_size(monkeypatch):
    monkeypatch.setattr(block, "LEAF_ROWS", 100)
    matrix = np.column_stack([np.arange(10_000.0), np.ones(10_000)])
    extents = make_block(matrix).extents
    incomplete = matrix * [np.nan, 1]
    leaf_lists, peak_mb = measure_peak_megabytes(
        lambda: block.find_leaves_in_radius(extents, incomplete, np.zeros(10_000))
    )
    assert (
        np.sort(leaf_lists.flatten().to_numpy().reshape(10_000, -1))
        == extents.filled_leaves()
    ).all()
    assert peak_mb * 2**20 < 1.5 * leaf_lists.nbytes


def test_initial_leaf_selection_does_not_copy_rows():
    matrix = np.random.default_rng(0).normal(size=(30_000, 40))
    matrix[15_000:] += 10
    extents = make_block(matrix).extents
    incomplete = matrix * np.tile([np.nan, 1], 20)
    leaves, peak_mb = measure_peak_megabytes(
        lambda: extents.nearby_leaves_having(incomplete, np.zeros(30_000, int), 5)
    )
    assert not set(leaves[:15_000]) & set(leaves[15_000:])
    assert peak_mb * 2**20 < matrix.nbytes


def test_task_runs_queries_against_full_region_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(index, "FEWEST_ROWS_PER_REGION", index.MOST_ROWS_PER_REGION)
    region_index = index.RegionIndex.build(
        spark.range(25_000).withColumn("x", F.col("id") / 2), "id", ["x"], copies=1
    )
    queries_df = region_index.members.withColumn(
        "visit", F.explode(F.lit([1, 2, 3, 4]))
    )

    def summarize_chunk(region_block, queries):
        return {
            "visits": [queries["visit"].to_numpy().sum()],
            "guests": [len(queries)],
            "hosts": [len(region_block.ids)],
        }

    chunk_stats = region_index.visit(
        queries_df, summarize_chunk, "hosts long, guests long, visits long"
    ).toPandas()
    assert (chunk_stats["hosts"] == 25_000).all()
    assert (
        chunk_stats["guests"].sum() == 100_000
        and chunk_stats["visits"].sum() == 250_000
    )
    assert chunk_stats["guests"].max() <= nearest.VISITORS_AT_ONCE


def test_task_releases_region_table_and_streams_queries():
    def make_batch(start):
        ids = np.arange(start, start + 10_000)
        vectors = matrix_to_vectors(np.outer(ids, np.ones(20)))
        # take() copies the rows into Arrow's memory pool, which is what this test measures.
        return pa.record_batch(
            {"id": ids, "vector": vectors, "_is_guest": ids >= 100_000}
        ).take(ids - start)

    baseline_bytes = pa.total_allocated_bytes()
    query_ids = []
    batches = map(make_batch, range(0, 400_000, 10_000))
    for region_block, queries in index._iter_block_queries(
        batches, np.ones(20), ["id", "vector"], ["id", "vector"]
    ):
        assert (
            pa.total_allocated_bytes() - baseline_bytes
            < 0.75 * region_block.vectors.nbytes
        )
        query_ids += queries["id"].to_pylist()
    assert query_ids == list(range(100_000, 400_000))
    assert (
        region_block.rows["id"].to_pylist()
        == region_block.vectors[:, 0].tolist()
        == list(range(100_000))
    )
