"""Customer similarity jobs: nearest neighbour search and two-dimensional projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.operators.clustering.pca import fit_principal_axes
from aislewise.operators.neighbours.nearest import Tolerance, find_nearest_neighbours
from aislewise.operators.sampling import sample_per_group
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.inputs import read_segment_labels
from aislewise.plans.settings import COORDINATES, CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.schemas import CUSTOMER_FEATURES, CUSTOMERS, FEATURES


def nearest_customers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each customer's exact nearest neighbours, excluding self-matches."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, CUSTOMER_FEATURES), CUSTOMER_KEY, FEATURES, count
    )


def approx_nearest_customers(
    spark: SparkSession, data_dir: str, count: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find each customer's approximate nearest neighbours at the target ``recall``; much cheaper than exact search."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, CUSTOMER_FEATURES),
        CUSTOMER_KEY,
        FEATURES,
        count,
        Tolerance(recall),
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all customers onto the first two principal components and include each component's explained variance."""
    features_df = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(features_df, CUSTOMER_KEY, FEATURES) as points:
        pca = fit_principal_axes(points)
    explained_variance = [
        F.lit(pca.explained(component))
        .cast("double")
        .alias(f"explained_{component + 1}")
        for component in range(2)
    ]
    return features_df.select(CUSTOMER_KEY, *pca.coordinates(2), *explained_variance)


def embedding_region_sample(
    spark: SparkSession,
    data_dir: str,
    pc1_range: tuple[float, float] = (-1.0, 1.0),
    pc2_range: tuple[float, float] = (-1.0, 1.0),
    count: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Sample customers per segment within a bounding box of the PCA projection and return their home coordinates."""
    in_bounds_df = pca_projection(spark, data_dir).filter(
        F.col("pc1").between(*pc1_range) & F.col("pc2").between(*pc2_range)
    )
    region_df = materialize(
        read_segment_labels(spark, data_dir).join(
            in_bounds_df, CUSTOMER_KEY, "left_semi"
        )
    )
    counts_df = region_df.groupBy("segment").agg(F.count("*").alias("region_customers"))
    sample_df = sample_per_group(
        region_df, ["segment"], CUSTOMER_KEY, count, seed
    ).join(counts_df, "segment")
    enriched_df = sample_df.join(
        read_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY, "left"
    )
    return enriched_df.select(CUSTOMER_KEY, "segment", "region_customers", *COORDINATES)
