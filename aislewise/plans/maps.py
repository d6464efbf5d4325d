"""Self-organizing map (SOM) jobs that group customers into grids of micro-segments with similar adjacent nodes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import create_local_df, materialize, spread
from aislewise.operators.clustering.som import (
    NEIGHBOURHOODS,
    MapSettings,
    compute_map_errors,
    train_maps,
    training_history,
)
from aislewise.operators.distributions import histograms
from aislewise.operators.profile import describe
from aislewise.operators.quantiles import exact_quantiles
from aislewise.operators.vectors.distances import nearest_centre_column
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.settings import CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import CONTINUOUS_FEATURES, CUSTOMER_FEATURES, FEATURES

# Hyperparameter values for the grid search.
GRID_SIZES = (10, 15, 20, 25, 30)
SIGMAS = (0.3, 0.6, 1.0, 1.5)
LEARNING_RATES = (0.1, 0.5, 1.0)


def som_train_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Train a 12x12 SOM on the customer features and return each node's weights, hit count and U-matrix value.

    Writes ``component_planes`` and the ``error_summary`` and ``error_histogram`` of per-customer quantization errors.
    """
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(features, CUSTOMER_KEY, FEATURES) as points:
        (som,) = train_maps(points, [MapSettings(12, 12, sigma=3.5)], epochs, seed)
    assignments = materialize(som.place(features).select("node_no", "distance"))
    reports = {
        "component_planes": som.component_planes(spark),
        "error_summary": describe(assignments, ["distance"]),
        "error_histogram": histograms(assignments, ["distance"], bins=40),
    }
    OutputFolder(spark, output_dir).write(csv=reports)
    return som.hit_map(assignments).select(
        "node_row", "node_col", "weights", "hits", "mean_error", "u_value"
    )


def som_customer_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 15,
    seed: int = SEED,
) -> DataFrame:
    """Assign customers to their best matching units in a 30x30 SOM of the continuous features. Writes ``hit_map``."""
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(features, CUSTOMER_KEY, CONTINUOUS_FEATURES) as points:
        (som,) = train_maps(points, [MapSettings(30, 30, sigma=1.5)], epochs, seed)
    assignments = materialize(
        som.place(features).select(CUSTOMER_KEY, "node_no", "distance")
    )
    OutputFolder(spark, output_dir).write(
        csv={"hit_map": som.hit_map(assignments).drop("weights")}
    )
    return assignments.join(F.broadcast(som.nodes(spark)), "node_no").select(
        CUSTOMER_KEY,
        "node_no",
        "node_row",
        "node_col",
        F.col("weights").alias("node_weights"),
        "distance",
    )


def som_error_history(
    spark: SparkSession, data_dir: str, epochs: int = 12, seed: int = SEED
) -> DataFrame:
    """Track the errors of a 3x3 SOM from initialization through the last epoch to check convergence."""
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(features, CUSTOMER_KEY, FEATURES) as points:
        history = [
            som
            for (som,) in training_history(
                points, [MapSettings(3, 3, sigma=0.5)], epochs, seed
            )
        ]
        errors = compute_map_errors(points, history)
    rows = [
        (checkpoint_no, som.weights.tolist(), *errors[checkpoint_no])
        for checkpoint_no, som in enumerate(history)
    ]
    schema = "checkpoint_no int, weights array<array<double>>, mean_error double, topographic_error double"

    distances = F.array(
        *[nearest_centre_column(FEATURES, som.weights)["distance"] for som in history]
    )
    customer_errors = materialize(spread(features).select(distances.alias("distances")))
    customer_errors = customer_errors.select(
        F.posexplode("distances").alias("checkpoint_no", "value")
    )
    medians = exact_quantiles(customer_errors, ["checkpoint_no"], {"median_error": 0.5})
    checkpoints = create_local_df(spark, rows, schema).join(
        F.broadcast(medians), "checkpoint_no", "left"
    )
    return checkpoints.select(
        "checkpoint_no", "weights", "mean_error", "median_error", "topographic_error"
    )


def som_grid_search(
    spark: SparkSession, data_dir: str, epochs: int = 10, seed: int = SEED
) -> DataFrame:
    """Train 120 SOM configurations in shared data passes and rank them by quantization, then topographic error."""
    param_grid = list(product(GRID_SIZES, SIGMAS, LEARNING_RATES, NEIGHBOURHOODS))
    with PointSet.of(
        read_table(spark, data_dir, CUSTOMER_FEATURES),
        CUSTOMER_KEY,
        CONTINUOUS_FEATURES,
    ) as points:
        soms = train_maps(
            points,
            [MapSettings(size, size, *params) for size, *params in param_grid],
            epochs,
            seed,
        )
        errors = [
            [error and round(error, 4) for error in error_pair]
            for error_pair in compute_map_errors(points, soms)
        ]
    ranked_indices = sorted(
        range(len(param_grid)), key=lambda index: (*errors[index], *param_grid[index])
    )
    rows = [
        (*param_grid[index], *errors[index], rank, soms[index].weights.tolist())
        for rank, index in enumerate(ranked_indices, start=1)
    ]
    param_schema = (
        "grid_size int, sigma double, learning_rate double, neighbourhood string"
    )
    result_schema = "quantization_error double, topographic_error double, setting_rank int, weights array<array<double>>"
    return create_local_df(spark, rows, f"{param_schema}, {result_schema}")
