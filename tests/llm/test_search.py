import math

import numpy as np
import pytest

from aislewise.execution import create_local_df
from aislewise.llm import search
from aislewise.llm.search import quantize_embedding, find_top_inner_products
from aislewise.llm.va_file import VaFile

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_id, query, rows, k):
    scores = [
        (sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
    return [
        (query_id, rank, vec_id, score)
        for rank, (score, vec_id) in enumerate(top_k, start=1)
    ]


@pytest.mark.parametrize(
    ("bits", "spread", "most_read"), [(1, 100, 2_000), (6, 100, 100), (8, 10**8, 40)]
)
def test_va_file_finds_exact_top_k_with_bounded_reads(bits, spread, most_read):
    vectors = np.random.default_rng(0).integers(-spread, spread, (2_000, 16))
    va_file = VaFile.build(np.arange(2_000), vectors, bits)
    for query_id, hits in enumerate(va_file.search(np.arange(8), vectors[:8], 5)):
        expected = brute_force_top_k(
            query_id, vectors[query_id].tolist(), enumerate(vectors.tolist()), 5
        )
        assert (
            list(zip(hits.ids, hits.scores)) == [row[2:] for row in expected]
            and hits.vectors_read <= most_read
        )


def test_score_lower_bound_prunes_reads_but_keeps_ties():
    vectors = np.random.default_rng(0).integers(-128, 129, (2_000, 16))
    va_file = VaFile.build(np.arange(2_000), vectors, 8)
    search_args = (np.array([-1]), vectors[:1], 5)
    (baseline,) = va_file.search(*search_args)
    (tied,), (pruned,) = va_file.search(
        *search_args, floors=baseline.scores[0]
    ), va_file.search(*search_args, floors=2 * baseline.scores[0])
    assert (
        tied.ids[0] == baseline.ids[0]
        and pruned.vectors_read == 0 < tied.vectors_read < baseline.vectors_read
    )


def test_scores_exceeding_64_bits_raise_overflow_error():
    vectors = np.full((2, 4), 2**40)
    with pytest.raises(OverflowError):
        list(VaFile.build(np.arange(2), vectors, 4).search(np.arange(2), vectors, 1))


@pytest.mark.parametrize("shelf", [2, 16])
def test_block_search_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, monkeypatch, shelf
):
    monkeypatch.setattr(search, "BLOCKS_PER_SHELF", shelf)
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (120, 4)).tolist()))
    rows += [(vec_id, [3, 3, 3, 3]) for vec_id in range(-60, 0)] + [
        (200, []),
        (202, [9]),
        (204, [1] * 6),
        (0, [5] * 4),
    ]
    vectors = create_local_df(
        spark,
        [*rows, *rows[:9], (None, [9] * 4), (300, None), (302, [9, None])],
        VECTOR_SCHEMA,
    )
    vectors = vectors.selectExpr(
        "*", "1 AS score", "2 AS rank", "3 AS query_block", "4 AS query_id"
    )
    actual_df = find_top_inner_products(
        vectors.filter("vec_id % 2 = 0"), vectors, 5, bits=2, block_components=200
    )
    expected = [
        hit
        for row in rows
        if row[0] % 2 == 0
        for hit in brute_force_top_k(*row, rows, 5)
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, [2])], [(1, [2]), (2, [-3])]])
def test_handles_fewer_than_k_vectors(spark, rows):
    vectors = create_local_df(spark, rows, VECTOR_SCHEMA)
    expected = [hit for row in rows for hit in brute_force_top_k(*row, rows, 5)]
    assert (
        sorted(map(tuple, find_top_inner_products(vectors, vectors, 5).collect()))
        == expected
    )


def test_quantization_floors_components_and_nulls_invalid_vectors(spark):
    embeddings = [[0.5, -0.001, 0.0], [1.0, None], [math.nan], [-math.inf], None]
    df = create_local_df(spark, zip(embeddings), "embedding array<float>")
    assert [
        row[0] for row in df.select(quantize_embedding("embedding", 256)).collect()
    ] == [[128, -1, 0], *[None] * 4]
