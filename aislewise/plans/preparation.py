"""Three preprocessing pipelines that turn raw customer records into imputed, scaled features for clustering.

They differ in how they handle outliers: cap them by IQR, leave them unchanged, or cap them at fixed limits.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from aislewise.execution import (
    run_in_parallel,
    create_local_df,
    materialize,
    collect_aggregates,
    spread,
)
from aislewise.functions import education
from aislewise.functions.customers import (
    children,
    has_loyalty_card,
    is_male,
    share_or_zero,
)
from aislewise.functions.dates import (
    age_in_calendar_years,
    age_in_fractional_years,
    parse_birthdate,
    years_since,
)
from aislewise.functions.numeric import clamp, percent, sum_columns
from aislewise.operators.clustering.scaler_choice import (
    ScalerTrial,
    select_best_trial,
    evaluate_scalers,
)
from aislewise.operators.columns import find_columns
from aislewise.operators.correlation import pearson, filter_correlated_pairs
from aislewise.operators.duplicates import find_duplicate_keys
from aislewise.operators.imputation import (
    apply_imputed_values,
    fill_with_medians,
    imputation_issues,
    impute_from_neighbours,
)
from aislewise.operators.outliers import cap_at, cap_by_iqr
from aislewise.operators.quality import (
    find_complete_columns,
    count_above,
    verify_no_nulls,
    verify_no_violations,
)
from aislewise.operators.scaling import Scaler, fit_scaler
from aislewise.plans.features import clean_records
from aislewise.plans.quality import DUPLICATE_MATCH_COLUMNS
from aislewise.plans.settings import AS_OF, COORDINATES, COUNT_CAPS, CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    BEHAVIOUR_COLUMNS,
    COUNT_COLUMNS,
    CUSTOMERS,
    FEATURES,
    FLAG_FEATURES,
    PROMOTION_SHARE,
    SPEND_COLUMNS,
    SPEND_PREFIX,
    spend_category,
)

TECHNOLOGY_SPENDS = ("lifetime_spend_electronics", "lifetime_spend_videogames")
UNSCALED_FEATURES = ("education_level", *FLAG_FEATURES)
BOUNDED_FEATURES = (*BEHAVIOUR_COLUMNS, "age", "tenure", "years_education")

# Reference year for age and tenure in the robust pipeline, which keeps outliers.
ROBUST_YEAR = 2024


class RobustFeatures(NamedTuple):
    """Imputed, unscaled features with customer name, title and coordinates (``filled``), and the fitted ``scaler``."""

    filled: DataFrame
    scaler: Scaler

    def tables(self) -> dict[str, DataFrame]:
        """Return the scaled table for clustering and the unscaled table for interpretation."""
        scaled = self.scaler.apply(self.filled).select(
            CUSTOMER_KEY, *self.scaler.parameters
        )
        return {"customers_scaled": scaled, "customers_unscaled": self.filled}


class ClusteringFeatures(NamedTuple):
    """Cleaned records, imputed records, unscaled model features and scaler evaluation results."""

    clean: DataFrame
    filled: DataFrame
    features: DataFrame
    trials: list[ScalerTrial]

    @property
    def scaler(self) -> Scaler:
        """The best-scoring scaler, set to pass through any features it was not fitted on."""
        best_scaler = select_best_trial(self.trials).scaler
        return best_scaler.passing(
            [name for name in FEATURES if name not in best_scaler.parameters]
        )

    def points(self) -> DataFrame:
        """Return the scaled features, filling null ``is_male`` values with the mean and all-null features with 0."""
        male_share = collect_aggregates(self.features, F.avg("is_male"))[0] or 0.0
        return self.scaler.apply(self.features).fillna(
            dict.fromkeys(FEATURES, 0.0) | {"is_male": male_share}
        )


def build_clustering_features(
    customers: DataFrame, as_of: date, seed: int
) -> ClusteringFeatures:
    """Clean, impute and cap customer records, derive spend shares, and evaluate scalers by clustering quality."""
    cleaned = materialize(clean_records(spread(customers), as_of))
    numeric_columns = find_columns(cleaned, DoubleType)
    imputed_values = impute_from_neighbours(
        cleaned,
        CUSTOMER_KEY,
        numeric_columns,
        scaler=fit_scaler(cleaned, numeric_columns, "standard"),
    )
    imputed = materialize(
        apply_imputed_values(cleaned, CUSTOMER_KEY, numeric_columns, imputed_values)
    )
    features = materialize(_build_spend_features(imputed, as_of.year))

    share_sum = sum_columns(find_columns(features, prefix="pct_spend_"))
    verify_no_violations(
        features,
        (F.col("total_spend") > 0) & (F.abs(share_sum - 1) > 1e-6),
        "share sums other than 1",
    )
    columns_to_scale = find_complete_columns(
        features, [name for name in FEATURES if name not in UNSCALED_FEATURES]
    )
    return ClusteringFeatures(
        cleaned,
        imputed,
        features,
        evaluate_scalers(
            features, CUSTOMER_KEY, columns_to_scale, clusters=4, seed=seed
        ),
    )


def prepare_clustering_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Clean, impute and cap customer records, derive spend shares, and apply the best-scoring scaler.

    Writes ``customer_features`` as CSV for the clustering jobs, plus the ``imputation_issues``,
    ``correlated_features`` and ``scaler_silhouettes`` reports. Silhouette scores are accurate to within 0.01.
    Returns the raw and scaled feature values in long format.
    """
    prepared = build_clustering_features(
        read_table(spark, data_dir, CUSTOMERS), as_of, seed
    )
    cleaned, imputed, features, trials = prepared
    silhouettes = [(trial.method, trial.silhouette) for trial in trials]
    exports = {
        "customer_features": prepared.points(),
        "imputation_issues": imputation_issues(
            cleaned, imputed, find_columns(cleaned, DoubleType), signed=COORDINATES
        ),
        "correlated_features": filter_correlated_pairs(
            pearson(features, FEATURES), 0.7, inclusive=False
        ),
        "scaler_silhouettes": create_local_df(
            spark, silhouettes, "scaler string, silhouette double"
        ),
    }
    OutputFolder(spark, output_dir).write(csv=exports)
    scaling_method = F.lit(select_best_trial(trials).method).alias("scaler")
    long_features = prepared.scaler.apply_long(features, [CUSTOMER_KEY])
    return long_features.select(
        CUSTOMER_KEY,
        "feature",
        F.col("value").alias("raw_value"),
        scaling_method,
        "scaled_value",
    )


def build_robust_features(
    customers: DataFrame, year: int = ROBUST_YEAR
) -> RobustFeatures:
    """Derive spend percentages, fit a robust scaler, and impute missing values with KNN (k=5) in the scaled space."""
    total_spend = F.col("total_spend")
    derived_columns = {
        "promotion_percent": clamp(F.col(PROMOTION_SHARE), 0.0, 1.0) * 100,
        "age": age_in_calendar_years(
            parse_birthdate(F.col("customer_birthdate")), year
        ),
        "tenure": years_since(F.col("year_first_transaction"), year),
        "male": is_male(),
        "loyalty_card": has_loyalty_card(),
        "total_spend": total_spend,
        **{
            f"pct_spend_{spend_category(name)}": percent(F.col(name), total_spend)
            for name in SPEND_COLUMNS
        },
    }
    raw_columns = [*COUNT_COLUMNS, "typical_hour", "lifetime_total_distinct_products"]
    features = materialize(
        customers.withColumn("total_spend", sum_columns(SPEND_COLUMNS)).select(
            CUSTOMER_KEY,
            "customer_name",
            *education.one_hot_encode_title(
                education.printed_title(F.col("customer_name"))
            ),
            *COORDINATES,
            *raw_columns,
            *[
                expr.cast("double").alias(name)
                for name, expr in derived_columns.items()
            ],
        )
    )
    feature_columns = [*raw_columns, *derived_columns]
    scaler = fit_scaler(features, feature_columns, "robust")
    imputed = apply_imputed_values(
        features,
        CUSTOMER_KEY,
        feature_columns,
        impute_from_neighbours(features, CUSTOMER_KEY, feature_columns, scaler=scaler),
    )
    imputed = materialize(
        imputed.withColumns({name: F.rint(name) for name in COUNT_COLUMNS})
    )
    verify_no_nulls(imputed, feature_columns)
    return RobustFeatures(imputed, scaler)


def prepare_robust_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = ROBUST_YEAR,
) -> DataFrame:
    """Prepare customer features with spend percentages, robust scaling and KNN imputation, keeping outliers.

    Writes ``customers_scaled`` and ``customers_unscaled``, plus the ``repeated_ids`` and ``repeated_people``
    duplicate reports. Returns the unscaled and scaled feature values in long format.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    output = OutputFolder(spark, output_dir)
    duplicate_reports = {
        "repeated_ids": find_duplicate_keys(customers, [CUSTOMER_KEY]),
        "repeated_people": find_duplicate_keys(customers, DUPLICATE_MATCH_COLUMNS),
    }
    tasks = [
        lambda: build_robust_features(spread(customers), year),
        lambda: output.write(csv=duplicate_reports),
    ]
    prepared, _ = run_in_parallel(spark, tasks)
    output.write(parquet=prepared.tables())
    return _scale_to_long_format(prepared.filled, prepared.scaler)


def build_bounded_features(
    customers: DataFrame,
    as_of: date,
    passthrough_columns: Sequence[str] = (CUSTOMER_KEY,),
) -> DataFrame:
    """Return ``passthrough_columns``, the capped :data:`BOUNDED_FEATURES` (not imputed) and ``has_loyalty_card``."""
    derived_columns = {
        "age": age_in_fractional_years(F.col("_birth"), as_of),
        "tenure": years_since(F.col("year_first_transaction"), as_of.year),
        "years_education": education.years_of_education(F.col("customer_name")).cast(
            "double"
        ),
    }
    capped = cap_at(customers, COUNT_CAPS).withColumn(
        "_birth", parse_birthdate(F.col("customer_birthdate"))
    )
    return capped.withColumns(derived_columns).select(
        *passthrough_columns,
        *BOUNDED_FEATURES,
        has_loyalty_card().alias("has_loyalty_card"),
    )


def prepare_bounded_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Prepare customer features with fixed caps, years of education, median imputation and standard scaling.

    Writes ``customer_features`` as CSV and reports ``clipped_values`` per cap. Missing input yields an empty result.
    """
    customers = read_table(spark, data_dir, CUSTOMERS, missing="empty")
    imputed = fill_with_medians(
        materialize(build_bounded_features(spread(customers), as_of)), BOUNDED_FEATURES
    )
    scaler = fit_scaler(imputed, BOUNDED_FEATURES, "standard").passing(
        ["has_loyalty_card"]
    )
    exports = {
        "customer_features": scaler.apply(imputed),
        "clipped_values": count_above(customers, COUNT_CAPS),
    }
    OutputFolder(spark, output_dir).write(csv=exports)
    return _scale_to_long_format(imputed, scaler)


def _build_spend_features(imputed: DataFrame, year: int) -> DataFrame:
    """Build model features from imputed records: round counts, cap outliers and convert spend amounts to shares."""
    count_columns = ["distinct_stores_visited", "lifetime_total_distinct_products"]
    electronics, videogames = map(F.col, TECHNOLOGY_SPENDS)
    merged = imputed.withColumn(
        f"{SPEND_PREFIX}technology", electronics + videogames
    ).drop(*TECHNOLOGY_SPENDS)
    spend_columns = find_columns(merged, prefix=SPEND_PREFIX)
    rounded = merged.withColumns({name: F.rint(name) for name in count_columns})
    capped = cap_by_iqr(
        rounded, [*spend_columns, "customer_age", *count_columns]
    ).withColumn("total_spend", sum_columns(spend_columns))
    derived_columns = {
        f"pct_spend_{spend_category(name)}": share_or_zero(
            F.col(name), F.col("total_spend")
        )
        for name in spend_columns
    }
    derived_columns |= {
        "tenure": years_since(F.col("year_first_transaction"), year),
        "total_children": children(),
    }
    return capped.withColumns(derived_columns).select(
        CUSTOMER_KEY, *[F.col(name).cast("double") for name in FEATURES]
    )


def _scale_to_long_format(imputed: DataFrame, scaler: Scaler) -> DataFrame:
    return scaler.apply_long(imputed, [CUSTOMER_KEY]).select(
        CUSTOMER_KEY, "feature", F.col("value").alias("filled_value"), "scaled_value"
    )
