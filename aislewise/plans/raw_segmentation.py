"""End-to-end segmentation jobs for raw customer data. Customers that would distort a model are excluded from its fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import run_in_parallel, materialize, spread
from aislewise.operators.clustering.hierarchy import build_hierarchy
from aislewise.operators.clustering.kmeans import fit_kmeans
from aislewise.operators.clustering.partition import fit_micro_clusters
from aislewise.operators.columns import union_all
from aislewise.operators.imputation import apply_imputed_values, fill_with_medians
from aislewise.operators.joins import join_lookup
from aislewise.operators.quality import verify_same_keys
from aislewise.operators.scaling import fit_scaler
from aislewise.operators.segments import profile_groups, resolve_label_names
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.baskets import mine_lift_rules
from aislewise.plans.features import prepare_cohort_features
from aislewise.plans.imputation import knn_impute_weighted
from aislewise.plans.inputs import read_raw_baskets, with_items
from aislewise.plans.labels import WHOLESALE_LABEL
from aislewise.plans.outliers import screen_by_consensus
from aislewise.plans.preparation import BOUNDED_FEATURES, build_bounded_features
from aislewise.plans.settings import AS_OF, COORDINATES, CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    CUSTOMERS,
    SEGMENT_CATALOG,
    SPEND_COLUMNS,
    WHOLESALE_CUSTOMERS,
    spend_category,
)

_SHOPPING_HABIT_COLUMNS = (
    "number_complaints",
    "distinct_stores_visited",
    "typical_hour",
    "lifetime_total_distinct_products",
)
_RAW_FEATURES = (*SPEND_COLUMNS, *_SHOPPING_HABIT_COLUMNS, *COORDINATES)
_DERIVED_FEATURES = (
    "age",
    "tenure",
    "children",
    "promotion",
    *(f"share_{spend_category(name)}" for name in SPEND_COLUMNS),
)
HOUSEHOLD_FEATURES = (*_DERIVED_FEATURES, *_RAW_FEATURES)


def outlier_aware_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 6,
    max_percent: float = 5.0,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means without outliers or wholesale customers, then assign outliers to clusters and label all customers.

    Writes the preprocessed ``main_customers`` and ``outlier_customers``, ``stored_labels``, ``final_labels``, and the
    ``flag_counts`` and ``label_sizes`` reports. No outliers are excluded if their rate exceeds ``max_percent``.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    output = OutputFolder(spark, output_dir)

    def build_scaled_features() -> DataFrame:
        imputed = fill_with_medians(
            materialize(build_bounded_features(spread(customers), AS_OF)),
            BOUNDED_FEATURES,
        )
        return (
            fit_scaler(imputed, BOUNDED_FEATURES, "standard")
            .apply(imputed)
            .fillna(0.0, list(BOUNDED_FEATURES))
        )

    tasks = [
        build_scaled_features,
        lambda: screen_by_consensus(customers, max_percent, seed),
    ]
    scaled, (flags, flag_counts, aborted) = run_in_parallel(spark, tasks)
    wholesale = read_table(spark, data_dir, WHOLESALE_CUSTOMERS).select(
        CUSTOMER_KEY, "near_wholesaler"
    )
    origin = F.when(F.col("near_wholesaler") == 1, "wholesale").when(
        F.col("is_outlier") & (not aborted), "outlier"
    )
    screening_columns = [CUSTOMER_KEY, "iqr_flag", "density_flag", "map_error"]
    origins = materialize(
        flags.join(wholesale, CUSTOMER_KEY, "left").select(
            *screening_columns, origin.otherwise("main").alias("origin")
        )
    )
    inliers, outliers = (
        output.table(f"{name}_customers").replace(
            scaled.join(
                origins.filter(F.col("origin") == name), CUSTOMER_KEY, "left_semi"
            )
        )
        for name in ("main", "outlier")
    )

    with PointSet.of(inliers, CUSTOMER_KEY, BOUNDED_FEATURES) as points:
        model = fit_kmeans(points, [clusters], seed)[0].by_size()
    assignments = model.assign(inliers.union(outliers), distance="distance").select(
        CUSTOMER_KEY, "cluster_no", "distance"
    )
    label_expr = F.when(F.col("origin") == "wholesale", WHOLESALE_LABEL).otherwise(
        F.col("cluster_no").cast("string")
    )
    stored_labels = output.table("stored_labels").replace(
        origins.join(assignments, CUSTOMER_KEY, "left").withColumn(
            "stored_label", label_expr
        )
    )
    verify_same_keys(customers, stored_labels, CUSTOMER_KEY)

    catalog = read_table(spark, data_dir, SEGMENT_CATALOG).select(
        "cluster_no", "segment"
    )
    final_labels = resolve_label_names(stored_labels, "stored_label", catalog, "label")
    reports = {
        "flag_counts": flag_counts,
        "label_sizes": final_labels.groupBy("label").agg(
            F.count("*").alias("customers")
        ),
    }
    output.write(
        parquet={"final_labels": final_labels.select(CUSTOMER_KEY, "label")},
        csv=reports,
    )
    return final_labels


def household_ward_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 9,
    seed: int = SEED,
) -> DataFrame:
    """Segment min-max scaled households with Ward clustering and mine association rules for each segment.

    Trade customers form an additional, last segment. Writes the imputed ``households``, ``trade_buyers``,
    ``customer_segments``, ``segment_profiles`` (in original units) and ``segment_rules``, and reports the number of
    customers dropped for an ``unknown_diet``.
    """
    output = OutputFolder(spark, output_dir)
    cohort_features = prepare_cohort_features(spark, data_dir, output.path).withColumn(
        "age", F.col("age").cast("double")
    )
    raw_features = read_table(spark, data_dir, CUSTOMERS).select(
        CUSTOMER_KEY, *_RAW_FEATURES
    )
    customers = materialize(
        cohort_features.select(CUSTOMER_KEY, "cohort", *_DERIVED_FEATURES).join(
            raw_features, CUSTOMER_KEY
        )
    )
    imputed_values = knn_impute_weighted(spark, data_dir).replace(
        "vegetable_share", "share_vegetables", "column_name"
    )
    imputed = materialize(
        apply_imputed_values(
            customers.filter("cohort = 'household'"),
            CUSTOMER_KEY,
            HOUSEHOLD_FEATURES,
            imputed_values,
        )
    )
    households = output.table("households").replace(
        fill_with_medians(imputed, HOUSEHOLD_FEATURES)
    )
    trade_customers = output.table("trade_buyers").replace(
        customers.filter("cohort = 'trade'")
    )

    scaled = fit_scaler(households, HOUSEHOLD_FEATURES, "minmax").apply(households)
    scaled = scaled.fillna(0.0, list(HOUSEHOLD_FEATURES))
    with PointSet.of(scaled, CUSTOMER_KEY, HOUSEHOLD_FEATURES) as points:
        model = (
            build_hierarchy(fit_micro_clusters(points, seed)).cut(clusters).by_size()
        )
    assignments = union_all(
        [
            model.assign(scaled, "segment_no"),
            trade_customers.withColumn("segment_no", F.lit(clusters)),
        ]
    )
    labels = output.table("customer_segments").replace(
        assignments.select(CUSTOMER_KEY, "cohort", "segment_no")
    )

    baskets = join_lookup(
        read_raw_baskets(spark, data_dir), labels.drop("cohort"), [CUSTOMER_KEY]
    )
    labelled_customers = households.unionByName(trade_customers).join(
        labels.drop("cohort"), CUSTOMER_KEY
    )
    output.table("segment_profiles").replace(
        profile_groups(labelled_customers, "segment_no", HOUSEHOLD_FEATURES)
    )
    rules = output.table("segment_rules").replace(
        mine_lift_rules(with_items(baskets), "segment_no")
    )
    best_lifts = rules.filter("rule_rank = 1").select(
        "segment_no", F.col("lift").alias("best_lift")
    )
    summary = (
        baskets.groupBy("segment_no")
        .agg(F.count("*").alias("segment_baskets"))
        .join(best_lifts, "segment_no", "left")
    )
    enriched_labels = join_lookup(
        labels, materialize(summary), ["segment_no"], "left"
    ).fillna({"segment_baskets": 0})
    return enriched_labels.select(*labels.columns, "segment_baskets", "best_lift")
