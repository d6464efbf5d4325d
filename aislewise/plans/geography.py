"""Geographic segmentation and comparison of in-town and out-of-town customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.functions.codes import to_flag
from aislewise.functions.customers import is_trade_customer
from aislewise.functions.geo import Circle, is_valid_coordinate
from aislewise.operators.profile import describe
from aislewise.plans.inputs import read_segment_labels
from aislewise.plans.settings import COORDINATES, CUSTOMER_KEY, TOWN
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import BEHAVIOUR_COLUMNS, CUSTOMERS


def split_by_distance(customers: DataFrame, town: Circle) -> DataFrame:
    """Replace the coordinates with ``distance_km``, ``in_town`` and an initial ``segment``.

    In-town customers are left for clustering; all others, including those without valid coordinates, form one segment.
    """
    with_distance = customers.withColumns(
        {"distance_km": town.distance_km(), "in_town": town.contains()}
    )
    segment = F.when(F.col("in_town"), "Unspecified").otherwise("Out Of Town")
    return with_distance.withColumn("segment", segment).drop(*COORDINATES)


def geo_split_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    town: Circle = TOWN,
) -> DataFrame:
    """Assign customers who are not within the ``town`` radius to a separate segment.

    Writes ``customers_located``, without coordinates, and reports customer counts per segment in ``side_sizes``.
    """
    segmented = split_by_distance(read_table(spark, data_dir, CUSTOMERS), town)
    segment_sizes = segmented.groupBy("segment").agg(F.count("*").alias("customers"))
    OutputFolder(spark, output_dir).write(
        parquet={"customers_located": segmented}, csv={"side_sizes": segment_sizes}
    )
    return segmented.select(CUSTOMER_KEY, "distance_km", "in_town", "segment")


def geo_region_comparison(
    spark: SparkSession, data_dir: str, town: Circle = TOWN
) -> DataFrame:
    """Compute summary statistics and the trade buyer share for customers inside and outside the ``town`` radius."""
    area = F.when(town.contains(), "inside").otherwise("outside")
    customers = read_table(spark, data_dir, CUSTOMERS).withColumn("area", area)
    area_stats = customers.groupBy("area").agg(
        F.count("*").alias("customers"),
        F.avg(to_flag(is_trade_customer())).alias("trade_share"),
    )
    column_stats = describe(customers, BEHAVIOUR_COLUMNS, ["area"]).drop("skewness")
    comparison = column_stats.join(F.broadcast(area_stats), "area")
    return comparison.select(
        "area", "column_name", "customers", "trade_share", *column_stats.columns[2:]
    )


def segment_home_map(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Count each segment's customers and trade buyers per grid cell, to show geographic concentration.

    Cells are keyed by their ``south`` and ``west`` edges. Customers without valid coordinates are excluded.
    """
    customers = read_table(spark, data_dir, CUSTOMERS).filter(
        is_valid_coordinate(*map(F.col, COORDINATES))
    )
    south, west = (
        F.floor(F.col(name) * cells_per_degree) / cells_per_degree
        for name in COORDINATES
    )
    counts = (
        customers.join(read_segment_labels(spark, data_dir), CUSTOMER_KEY, "left")
        .groupBy(south.alias("south"), west.alias("west"), "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_trade_customer()).alias("trade_buyers"),
        )
    )
    cell_total = F.sum("customers").over(Window.partitionBy("south", "west"))
    return counts.withColumn("cell_share", F.col("customers") / cell_total)
