"""Helpers for comparing results regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd


def to_pandas_by_customer(df):
    """Convert a Spark DataFrame to pandas, sorted by ascending ``customer_id``."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values("customer_id", kind="stable", ignore_index=True)
    )


def read_output_table(output_dir, name):
    """Read the latest version of an output table without Spark, as an external consumer would."""
    version_dir = max((Path(output_dir) / name).glob("v*/_SUCCESS")).parent
    csv_files = sorted(version_dir.glob("*.csv"))
    if not csv_files:
        return pd.read_parquet(version_dir)
    parts = [pd.read_csv(file) for file in csv_files]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, actual_row


def _sorted_rows(table):
    def exact_values_first(row):
        values = [
            value.timestamp() if isinstance(value, datetime) else value
            for value in row.values()
        ]
        exact = [
            repr(value)
            for value in values
            if value is not None and not isinstance(value, float)
        ]
        return (
            exact,
            [value for value in values if isinstance(value, float)],
            [value is None for value in values],
        )

    return sorted(table.to_pylist(), key=exact_values_first)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
