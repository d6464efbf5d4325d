"""Ingestion of raw customer exports and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.functions.baskets import sorted_distinct_items
from aislewise.operators.duplicates import DuplicateKeySplit
from aislewise.operators.quality import verify_unique
from aislewise.plans.inputs import read_raw_baskets, with_items
from aislewise.sources.csv_lines import STATUS_OK, parse_records, get_rejected_lines
from aislewise.sources.files import IfMissing, read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import BASKETS, CUSTOMER_CSV_LINES, CUSTOMERS


def customer_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse customer CSV exports into typed records, with a parse status for every line.

    Writes valid records to ``customers`` and rejected lines to ``quarantine``. Missing input yields an empty result.
    """
    lines = read_table(spark, data_dir, CUSTOMER_CSV_LINES, missing="empty")
    parsed = materialize(parse_records(lines, CUSTOMERS.schema))
    customers = parsed.filter(F.col("status") == STATUS_OK).select(
        *CUSTOMERS.schema.names
    )
    OutputFolder(spark, output_dir).write(
        parquet={"customers": customers, "quarantine": get_rejected_lines(parsed)}
    )
    return parsed.select("line_id", "status", *CUSTOMERS.schema.names)


def basket_csv_handoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing: IfMissing = "error",
) -> DataFrame:
    """Write the baskets as CSV for the downstream stage, and return the data read back from those files.

    The round trip is lossless: nulls, empty strings, line breaks, whitespace padding and microseconds are preserved.
    Overwrites the ``baskets`` table from any previous run.
    """
    csv_table = OutputFolder(spark, output_dir).table("baskets", "csv")
    csv_table.replace(read_raw_baskets(spark, data_dir, missing))
    return csv_table.read(BASKETS.schema, missing)


def basket_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw baskets into one sorted, deduplicated item list per invoice, excluding duplicate invoice IDs.

    A duplicated invoice cannot be reliably attributed to a customer, so all its rows go to ``quarantine``. The
    remaining rows are written to ``clean_baskets``.
    """
    invoice_split = DuplicateKeySplit(read_raw_baskets(spark, data_dir), ["invoice_id"])
    parsed = with_items(invoice_split.others()).withColumn(
        "items", sorted_distinct_items(F.col("items"))
    )
    cleaned = parsed.select(
        "invoice_id",
        "customer_id",
        "purchased_at",
        "items",
        F.size("items").alias("item_count"),
    )
    output = OutputFolder(spark, output_dir)
    output.write(
        parquet={"clean_baskets": cleaned, "quarantine": invoice_split.members()}
    )
    saved_baskets = output.table("clean_baskets").read(cleaned.schema)
    verify_unique(saved_baskets, "invoice_id")
    return saved_baskets
