"""Tests for readers and writers. All edge-case and malformed text here is synthetic."""

import csv
import io
from datetime import datetime, timezone

import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators.columns import MissingColumnsError
from aislewise.plans import baskets, features, ingest, preparation, segmentation
from aislewise.sources.csv_lines import split_fields
from aislewise.sources.files import read_csv, read_table
from aislewise.sources.outputs import OutputFolder, VersionedTable
from aislewise.sources.schemas import BASKETS, CUSTOMERS, SEGMENT_CATALOG
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_tables

EDGE_CASE_TEXT = st.text(
    alphabet="a,\"' \t\r\n\\#é𝒜\x00\N{BYTE ORDER MARK}", max_size=8
)
FEW_LARGE_EXAMPLES = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.tuples(st.none() | EDGE_CASE_TEXT, st.none() | EDGE_CASE_TEXT),
        min_size=100,
        max_size=100,
    )
)
def test_csv_table_round_trips_arbitrary_text(spark, texts):
    df = create_local_df(
        spark,
        [(index, *pair) for index, pair in enumerate(texts)],
        "id long, a string, b string",
    )
    assert_same_rows(
        OutputFolder(spark).table("texts", "csv").replace(df).toArrow(), df.toArrow()
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4), min_size=50, max_size=50)
)
def test_split_fields_parses_csv_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [*records, ['"' * 50_000, "x" * 50_000]]
    lines_df = create_local_df(spark, zip(map(to_csv_line, records)), "line string")
    assert [
        row[0] for row in lines_df.select(split_fields(F.col("line"))).collect()
    ] == records


def test_basket_csv_handoff_is_idempotent(spark, tmp_path):
    timestamps = [
        datetime(year, 1, 2, 3, 4, 5, 678901, timezone.utc)
        for year in (1850, 2024, 9999)
    ]
    rows = [
        {"invoice_id": -(2**63), "list_of_goods": "x\n" * 20_000, "purchased_at": ts}
        for ts in timestamps
    ]
    data_dir = write_tables(tmp_path / "in [1]", {BASKETS: rows * 2})
    for _ in range(2):
        result_df = ingest.basket_csv_handoff(
            spark, data_dir, str(tmp_path / "out {a}")
        )
    assert_same_rows(
        result_df.toArrow(), read_table(spark, data_dir, BASKETS).toArrow()
    )


def test_versioned_table_ignores_incomplete_writes_and_retains_all_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    incomplete_dir = tmp_path / "v000000003-crashed"
    incomplete_dir.mkdir()
    pd.DataFrame({"id": [99]}).to_parquet(incomplete_dir / "part.parquet")
    assert sorted(row.id for row in table.read().collect()) == [10, 11, 12]
    assert table.replace(spark.range(1)).count() == table.read().count() == 1
    assert len(list(tmp_path.iterdir())) == 4


def test_missing_table_raises_unless_empty_fallback_is_requested(
    spark, tmp_path, caplog
):
    table = VersionedTable(spark, str(tmp_path / "nothing"), "csv")
    with pytest.raises(FileNotFoundError, match="nothing"):
        table.read(BASKETS.schema)
    empty_df = table.read(BASKETS.schema, missing="empty")
    assert (empty_df.count(), empty_df.schema) == (0, BASKETS.schema)
    assert "Input not found" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        ingest.customer_csv_ingest,
        preparation.prepare_bounded_features,
        segmentation.two_level_segmentation,
        baskets.rule_stability_holdout,
    ],
)
def test_jobs_that_allow_missing_input_return_no_rows(spark, tmp_path, caplog, job):
    assert job(spark, str(tmp_path)).collect() == []
    assert "Input not found" in caplog.text


def test_missing_column_is_named_in_error(spark, small_dir, tmp_path):
    customers = pd.DataFrame(read_rows(small_dir, CUSTOMERS))
    customers.drop(columns="typical_hour").to_parquet(
        tmp_path / "customer_info.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="customer_info lacks the columns: typical_hour"
    ):
        features.clean_customer_records(spark, str(tmp_path))


def test_read_table_accepts_csv_with_index_column(spark, small_dir, tmp_path):
    catalog = pd.DataFrame(read_rows(small_dir, SEGMENT_CATALOG))
    catalog.iloc[:, ::-1].to_csv(
        tmp_path / "segment_catalog.csv", lineterminator="\r\n"
    )
    assert_same_rows(
        *(
            read_table(spark, folder, SEGMENT_CATALOG).toArrow()
            for folder in (str(tmp_path), small_dir)
        )
    )
    assert (
        dict(read_csv(spark, str(tmp_path / "segment_catalog.csv")).dtypes)[
            "strict_support"
        ]
        == "double"
    )


def test_output_table_takes_precedence_over_input_until_withdrawn(
    spark, small_dir, tmp_path
):
    catalog = read_table(spark, small_dir, SEGMENT_CATALOG)
    for row_count, file_format in ((2, "parquet"), (3, "csv")):
        table = OutputFolder(spark, str(tmp_path)).table(
            SEGMENT_CATALOG.name, file_format
        )
        written_df = table.replace(catalog.limit(row_count))
        assert_same_rows(
            read_table(spark, f"{tmp_path}::{small_dir}", SEGMENT_CATALOG).toArrow(),
            written_df.toArrow(),
        )
        table.withdraw("A made-up reason.")
        assert not table.exists()
    assert (
        read_table(spark, f"{tmp_path}::{small_dir}", SEGMENT_CATALOG).count()
        == catalog.count()
    )
