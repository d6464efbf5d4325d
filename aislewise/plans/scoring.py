"""Assign raw customer records to existing segments using a saved model, without refitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import collect_bounded, create_local_df, materialize, spread
from aislewise.operators.centroids import Centroids
from aislewise.operators.columns import require_columns
from aislewise.operators.quantiles import column_quartiles
from aislewise.operators.ranking import top_per_group
from aislewise.operators.scaling import Scaler, fit_scaler
from aislewise.operators.segments import profile_groups
from aislewise.plans.inputs import read_segment_labels
from aislewise.plans.preparation import BOUNDED_FEATURES, build_bounded_features
from aislewise.plans.settings import AS_OF, CUSTOMER_KEY
from aislewise.sources.csv_lines import STATUS_OK, parse_records
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import BEHAVIOUR_COLUMNS, CUSTOMER_CSV_LINES, CUSTOMERS

_REQUIRED_COLUMNS = (
    "customer_name",
    "customer_birthdate",
    *BEHAVIOUR_COLUMNS,
    "year_first_transaction",
    "loyalty_card_number",
)


def save_model(
    customers_df: DataFrame, labels_df: DataFrame, output: OutputFolder
) -> None:
    """Write feature medians and scaler parameters to ``model_features`` and segment centroids to ``model_centroids``."""
    features_df = materialize(build_bounded_features(spread(customers_df), AS_OF))
    medians = {
        name: quartiles.median
        for name, quartiles in column_quartiles(features_df, BOUNDED_FEATURES).items()
    }
    scaler = fit_scaler(features_df.fillna(medians), BOUNDED_FEATURES, "standard")
    rows = [
        (name, median, *scaler.parameters[name]) for name, median in medians.items()
    ]
    feature_params_df = create_local_df(
        output.spark,
        rows,
        "feature string, median double, centre double, spread double",
    )
    centroids_df = profile_groups(
        scaler.apply(features_df.fillna(medians)).join(labels_df, CUSTOMER_KEY),
        "segment",
        list(medians),
    )
    output.write(
        parquet={"model_features": feature_params_df, "model_centroids": centroids_df}
    )


def score_records(
    records_df: DataFrame,
    model_folder: OutputFolder,
    passthrough_columns: Sequence[str] = (CUSTOMER_KEY,),
) -> DataFrame:
    """Return each raw record's nearest ``segment``, centroid ``distance`` and imputed feature count (``filled_count``)."""
    require_columns(
        records_df, [*passthrough_columns, *_REQUIRED_COLUMNS], "The table of records"
    )
    feature_params = sorted(
        collect_bounded(
            model_folder.table("model_features").read(),
            len(BOUNDED_FEATURES),
            "features",
        )
    )
    medians = {row.feature: row.median for row in feature_params}
    scaler = Scaler({row.feature: (row.centre, row.spread) for row in feature_params})
    centroids = Centroids.fit(
        model_folder.table("model_centroids").read(), "segment", list(medians)
    )

    null_count = sum((F.isnull(name).cast("int") for name in medians), F.lit(0))
    imputed_df = (
        build_bounded_features(records_df, AS_OF, passthrough_columns)
        .withColumn("filled_count", null_count)
        .fillna(medians)
    )
    return centroids.assign(scaler.apply(imputed_df), "segment").select(
        *passthrough_columns, "filled_count", "segment", "distance"
    )


def score_raw_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the nearest segment for each customer's latest valid exported record, with their previous segment.

    The model is fitted on the customer table and saved to ``output_dir``. Passing that folder as ``model_dir``
    in a later run skips fitting and does not require the customer table.
    """
    model_folder = OutputFolder(spark, model_dir or output_dir)
    labels_df = read_segment_labels(spark, data_dir, "empty" if model_dir else "error")
    if not model_dir:
        save_model(read_table(spark, data_dir, CUSTOMERS), labels_df, model_folder)

    parsed_df = materialize(
        parse_records(read_table(spark, data_dir, CUSTOMER_CSV_LINES), CUSTOMERS.schema)
    )
    latest_first = [F.desc("exported_at"), F.desc("line_id")]
    latest_df = top_per_group(
        parsed_df.filter(F.col("status") == STATUS_OK),
        [CUSTOMER_KEY],
        latest_first,
        1,
        "_rank",
    )
    previous_labels_df = labels_df.withColumnRenamed("segment", "previous_segment")
    return score_records(latest_df, model_folder, [CUSTOMER_KEY, "line_id"]).join(
        previous_labels_df, CUSTOMER_KEY, "left"
    )
