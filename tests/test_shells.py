"""Test SOM training and error metrics with shell index pruning against exhaustive distance computation."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from aislewise.operators.clustering import som
from aislewise.operators.vectors import points as point_sets
from aislewise.operators.vectors.distances import nearest_centres
from aislewise.operators.vectors.shells import ShellIndex
from tests.support.tables import matrix_to_df


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(0)
    return rng.normal(size=(20_000, 4)) + 12 * rng.integers(0, 2, (20_000, 4)) * [
        1,
        1,
        0,
        0,
    ]


def test_shell_index_prunes_most_centres_and_keeps_nearest(blobs):
    centres = np.vstack([blobs[:200], blobs[:20]])
    index = ShellIndex(blobs, 50_000)
    nearest = nearest_centres(blobs, centres, 2)
    candidate_pair_count = 0
    for rows, candidates in zip(
        index.members, index.contenders(centres, blobs.mean(axis=0), 2), strict=True
    ):
        assert np.isin(nearest[rows], candidates).all()
        candidate_pair_count += len(rows) * len(candidates)
    assert sorted(np.concatenate(index.members)) == list(range(len(blobs)))
    assert candidate_pair_count < 0.5 * len(blobs) * len(centres)


def test_som_weights_and_errors_match_with_and_without_shell_index(
    spark, blobs, monkeypatch
):
    monkeypatch.setattr(point_sets, "FEWEST_ROWS_PER_TASK", len(blobs))
    df, columns = matrix_to_df(spark, blobs)
    small = som.MapSettings(6, 6, 1.0)
    large = som.MapSettings(64, 64, 1.0)
    with point_sets.PointSet.of(df, "id", columns) as points:
        (baseline,), indexed_maps = som.train_maps(
            points, [small], 2, 0
        ), som.train_maps(points, [small, large], 2, 0)
        errors = som.compute_map_errors(points, indexed_maps)[0]
    assert_allclose(indexed_maps[0].weights, baseline.weights, atol=1e-9)
    distances = np.linalg.norm(blobs[:, None] - baseline.weights, axis=2)
    grid_distances = np.abs(
        np.diff(np.divmod(np.argsort(distances, axis=1, kind="stable")[:, :2], 6))
    ).max(axis=0)
    assert errors == pytest.approx(
        (distances.min(axis=1).mean(), (grid_distances > 1).mean()), abs=1e-9
    )
