"""Cleaning of raw customer records, and feature derivation, encoding and scaling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.functions import education
from aislewise.functions.codes import nonzero_flag
from aislewise.functions.customers import (
    children,
    cohort,
    diet,
    has_loyalty_card,
    is_male,
    smoothed_share,
)
from aislewise.functions.dates import (
    age_in_calendar_years,
    age_in_whole_years,
    decode_cyclic,
    encode_cyclic,
    parse_birthdate,
    years_since,
)
from aislewise.functions.numeric import clamp, null_if_out_of_range, sum_columns
from aislewise.operators.columns import stack
from aislewise.operators.encoding import one_hot
from aislewise.operators.quality import semi_constant_columns
from aislewise.operators.scaling import Scaler, fit_scaler, fit_scalers
from aislewise.plans.settings import AS_OF, CUSTOMER_KEY
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    CONTINUOUS_FEATURES,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FLAG_FEATURES,
    HELD_OUT_FEATURES,
    MEASURE_COLUMNS,
    PROMOTION_SHARE,
    SPEND_COLUMNS,
    spend_category,
)

VALID_AGE_RANGE = (16, 100)

# Count columns where null means zero.
ZERO_FILL_COLUMNS = ("kids_home", "teens_home", "number_complaints")


def clean_records(customers: DataFrame, as_of: date) -> DataFrame:
    """Return all-numeric records for customers whose first transaction year is non-null and not in the future.

    Out-of-range promotion shares and ages are set to null so that they can be imputed later.
    """
    hour_sin, hour_cos = encode_cyclic(F.col("typical_hour"))
    age = age_in_whole_years(F.col("_birth"), as_of)
    cleaned = (
        customers.filter(F.col("year_first_transaction") <= as_of.year)
        .fillna(0, list(ZERO_FILL_COLUMNS))
        .withColumn(PROMOTION_SHARE, null_if_out_of_range(F.col(PROMOTION_SHARE), 0, 1))
        .withColumn("_birth", parse_birthdate(F.col("customer_birthdate")))
    )
    return cleaned.select(
        CUSTOMER_KEY,
        *MEASURE_COLUMNS,
        hour_sin.alias("hour_sin"),
        hour_cos.alias("hour_cos"),
        null_if_out_of_range(age, *VALID_AGE_RANGE)
        .cast("double")
        .alias("customer_age"),
        has_loyalty_card(zero_is_card=False).alias("customer_loyalty_flag"),
        is_male().alias("is_male"),
        education.prefix_level(F.col("customer_name")).alias("education_level"),
    )


def clean_customer_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate and clean raw customers, and derive age, education, gender, loyalty and cyclic hour features.

    Reports rejected customers in ``dropped_for_year`` and near-constant output columns in ``semi_constant_columns``.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    cleaned = clean_records(customers, as_of)
    year = F.col("year_first_transaction")
    semi_constant_cols = semi_constant_columns(
        cleaned, cleaned.drop(CUSTOMER_KEY).columns
    )
    reports = {
        "dropped_for_year": customers.filter(
            year.isNull() | (year > as_of.year)
        ).select(CUSTOMER_KEY, year),
        "semi_constant_columns": create_local_df(
            spark, semi_constant_cols.items(), "column_name string, top_share double"
        ),
    }
    OutputFolder(spark, output_dir).write(csv=reports)
    return cleaned


def prepare_cohort_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Derive diet, age, education and spend shares, and classify customers as trade buyers or households.

    Customers whose diet cannot be inferred are dropped and counted in the ``unknown_diet`` report.
    """
    derived_cols = {
        "diet": diet(),
        "total_spend": sum_columns(SPEND_COLUMNS),
        "_birth": parse_birthdate(F.col("customer_birthdate")),
    }
    customers = read_table(spark, data_dir, CUSTOMERS).withColumns(derived_cols)
    unknown_diet_report = customers.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("diet").isNull()).alias("dropped"),
    )
    OutputFolder(spark, output_dir).write(csv={"unknown_diet": unknown_diet_report})
    total_spend = F.col("total_spend")
    return customers.dropna(subset="diet").select(
        CUSTOMER_KEY,
        cohort().alias("cohort"),
        "diet",
        age_in_calendar_years(F.col("_birth"), as_of.year).alias("age"),
        years_since(F.col("year_first_transaction"), as_of.year).alias("tenure"),
        has_loyalty_card(zero_is_card=False).alias("loyalty"),
        education.loose_level(F.col("customer_name")).alias("education"),
        children().alias("children"),
        clamp(F.col(PROMOTION_SHARE), 0.0, 1.0).alias("promotion"),
        total_spend,
        *[
            smoothed_share(F.col(name), total_spend).alias(
                f"share_{spend_category(name)}"
            )
            for name in SPEND_COLUMNS
        ],
    )


def education_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse academic titles from customer names using three strategies, adding cleaned names and one-hot columns."""
    name = F.col("customer_name")
    parsed_names = read_table(spark, data_dir, CUSTOMERS).select(
        CUSTOMER_KEY,
        education.prefix_level(name).alias("prefix_level"),
        education.name_without_prefix(name).alias("prefix_name"),
        education.loose_level(name).alias("loose_level"),
        education.name_without_loose_title(name).alias("loose_name"),
        education.printed_title(name).alias("title"),
    )
    return parsed_names.select("*", *education.one_hot_encode_title(F.col("title")))


def encode_customer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode gender using the observed categories, and convert household counts to binary flags."""
    encoded = one_hot(
        read_table(spark, data_dir, CUSTOMERS),
        "customer_gender",
        "gender_index",
        "gender_dummies",
    )
    return encoded.select(
        CUSTOMER_KEY,
        "gender_index",
        "gender_dummies",
        nonzero_flag(F.col("kids_home")).alias("has_kids"),
        nonzero_flag(F.col("teens_home")).alias("has_teens"),
    )


def decode_typical_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the shopping hour from its scaled sine and cosine; it may be rounded up to 24."""
    hour = decode_cyclic(F.col("hour_sin"), F.col("hour_cos"))
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    return features.select(
        CUSTOMER_KEY,
        hour.alias("exact_hour"),
        F.rint(hour).cast("int").alias("typical_hour"),
    )


def scale_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, robust and min-max scaling to the customer measures, passing a binary flag through unscaled."""
    customers = read_table(spark, data_dir, CUSTOMERS).withColumn(
        "has_loyalty_card", has_loyalty_card()
    )
    fitted_scalers = fit_scalers(
        customers, MEASURE_COLUMNS, ["standard", "robust", "minmax"]
    )
    scalers = {
        f"{method}_value": scaler.passing(["has_loyalty_card"])
        for method, scaler in fitted_scalers.items()
    }
    columns = [*MEASURE_COLUMNS, "has_loyalty_card"]
    scaled_exprs = {
        name: {field: scaler.scaled(name) for field, scaler in scalers.items()}
        for name in columns
    }
    return stack(customers, [CUSTOMER_KEY], scaled_exprs)


def scaler_fit_apply_invert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a robust scaler, save it as ``scaler``, and reload it to transform and inverse-transform held-out rows."""
    training = read_table(spark, data_dir, CUSTOMER_FEATURES)
    fitted_scaler = fit_scaler(training, CONTINUOUS_FEATURES, "robust").passing(
        FLAG_FEATURES
    )
    loaded_scaler = Scaler.from_table(
        OutputFolder(spark, output_dir)
        .table("scaler")
        .replace(fitted_scaler.to_table(spark))
    )
    scaled = loaded_scaler.apply_long(
        read_table(spark, data_dir, HELD_OUT_FEATURES).distinct(), [CUSTOMER_KEY]
    )
    restored = F.col("scaled_value") * F.col("spread") + F.col("centre")
    return scaled.select(
        CUSTOMER_KEY,
        "feature",
        "centre",
        "spread",
        "scaled_value",
        restored.alias("restored_value"),
    )
