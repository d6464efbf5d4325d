import duckdb
import pytest

from aislewise.llm import reports
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "report", [reports.exact_duplicates, reports.nearest_embeddings]
)
def test_report_matches_equivalent_sql(spark, medium_dir, report):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            reports.get_equivalent_sql(report.__name__)
        ).to_arrow_table()
    assert_same_rows(report(spark, medium_dir).toArrow(), expected)
