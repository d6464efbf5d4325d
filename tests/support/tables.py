"""Helpers for reading and writing small input datasets."""

from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.sources import schemas

ALL_TABLES = [
    value for value in vars(schemas).values() if isinstance(value, schemas.Table)
]

# All names, dates, baskets and malformed lines below are synthetic test data.
EDGE_CASE_NAMES = [
    None,
    "",
    "Bsc.",
    "Bsc. ",
    " \tPHD.\t Ona Vel ",
    "Msc.Ona",
    "Phd. Bsc. bsc. BSC. Ona",
    "Ona Vel, MA",
    "Dr. Fishy Öna",
    "fishy Mast\n",
    "Ona m.sc.",
    "𝒜na 'Vel'",
]
EDGE_CASE_BIRTHDATES = [
    None,
    "",
    "02/30/1980 10:00 AM",
    "02/29/1980 12:00 AM",
    "02/29/1981 12:00 PM",
    "2/3/1980 1:00 PM",
    "06/13/2009 12:00 AM",
    "06/13/2009 12:01 AM",
    "01/01/1980 00:30 AM",
    "01/01/1980 01:30 am",
    "12/31/2030 11:59 PM",
    "01/01/1980 01:30 PM\n",
]
EDGE_CASE_LISTS = [
    None,
    "",
    "[",
    "[]",
    "['']",
    " ['tea', 'tea', ' tea'] ",
    """["it's", 'a "b"', 'cut""",
    """[it's "open", "two\nlines"]""",
    "['a\r\nb', 'c\\', 'é,ü']",
]
EDGE_CASE_FIELDS = [
    '"1e3"',
    "1e999",
    " 1",
    "+.5",
    "5.",
    "NaN",
    '""',
    "1d",
    "0x10",
    "-0",
    "٣",
    '"1,5"',
]
EDGE_CASE_LINE_PREFIXES = [
    '1,"Vel, ""Ona""",male,',
    '0,-7,"",,x',
    "9223372036854775807,a,b,c",
    "9223372036854775808,a,b,c",
    "+5,a,b,c",
    '"5",a,b,c',
    '5,a"b,b,c',
    '5,"a"b,b,c',
    '5,"a,b,c',
    ",a,b,c",
    '"customer_id",a,b,c',
]


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def read_matrix(data_dir, table=schemas.CUSTOMER_FEATURES, columns=schemas.FEATURES):
    """Return the customer IDs in ascending order and the matching matrix of ``columns``, with NaN for nulls."""
    pdf = (
        pq.read_table(f"{data_dir}/{table.name}.parquet")
        .to_pandas()
        .sort_values("customer_id")
    )
    return pdf["customer_id"].to_numpy(), pdf[list(columns)].to_numpy(float)


def write_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(data_dir, rows_by_table):
    for table, rows in rows_by_table.items():
        write_file(f"{data_dir}/{table.name}.parquet", table, rows)
    return str(data_dir)


def matrix_to_df(spark, matrix, **extra_columns):
    """Convert a matrix to a DataFrame and return it with the feature column names.

    The columns are ``id`` (the row index), ``c0``, ``c1``, ... with null for NaN, and any ``extra_columns``.
    """
    columns = {
        f"c{index}": pa.array(values, from_pandas=True)
        for index, values in enumerate(matrix.T)
    }
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), **columns, **extra_columns})
    ), list(columns)


def make_minimal_rows(data_dir):
    """Build tables for 12 customers with extreme IDs, a few short baskets, and some constant or all-null columns."""
    rows = {table: read_rows(data_dir, table) for table in ALL_TABLES}
    rows[schemas.BASKETS] = [
        row
        for row in rows[schemas.BASKETS]
        if (row["list_of_goods"] or "").count(",") < 5
    ]
    customer_tables = (
        schemas.CUSTOMERS,
        schemas.CUSTOMER_FEATURES,
        schemas.SEGMENTS,
        schemas.BASKETS,
    )
    common_ids = set.intersection(
        *({row["customer_id"] for row in rows[table]} for table in customer_tables)
    )
    id_mapping = {
        old_id: (2**63 - 1 - index) * (-1) ** index
        for index, old_id in enumerate(sorted(common_ids)[-12:])
    }
    for table in customer_tables:
        selected_rows = (row for row in rows[table] if row["customer_id"] in id_mapping)
        rows[table] = [
            row | {"customer_id": id_mapping[row["customer_id"]]}
            for row in selected_rows
        ]
    for row in rows[schemas.CUSTOMERS]:
        row.update(
            customer_gender=None,
            typical_hour=None,
            lifetime_spend_petfood=None,
            teens_home=0.1,
        )
    for row in rows[schemas.CUSTOMER_FEATURES]:
        row.update(tenure=0.1, is_male=1.0)
    return rows


def make_edge_case_rows(data_dir):
    """Read the tables in ``data_dir``, make a third of the customers identical except for ID, and add edge cases."""
    rows = {table: read_rows(data_dir, table) for table in ALL_TABLES}
    customers, baskets, lines = (
        rows[schemas.CUSTOMERS],
        rows[schemas.BASKETS],
        rows[schemas.CUSTOMER_CSV_LINES],
    )

    customers[0].update(customer_name=None, customer_birthdate=None, latitude=None)
    for table_rows in (customers, rows[schemas.CUSTOMER_FEATURES]):
        for row in table_rows[::3]:
            row.update({**table_rows[0], "customer_id": row["customer_id"]})
    for row, name, birthdate in zip(
        customers[1::3], EDGE_CASE_NAMES, EDGE_CASE_BIRTHDATES
    ):
        row.update(customer_name=name, customer_birthdate=birthdate)
    customers[2].update(dict.fromkeys(schemas.NUMERIC_COLUMNS))
    customers[5].update(
        dict.fromkeys(schemas.SPEND_COLUMNS, 0.0), kids_home=-0.0, latitude=404.5
    )
    customers[8].update(
        dict.fromkeys(schemas.SPEND_COLUMNS, 0.0), lifetime_spend_hygiene=-0.01
    )
    rows[schemas.CUSTOMER_FEATURES][1].update(hour_sin=-0.0, hour_cos=-0.0)
    rows[schemas.CUSTOMER_FEATURES][2].update(hour_sin=-0.01, hour_cos=9.0)

    labels = rows[schemas.SEGMENTS]
    buyer_ids = {basket["customer_id"] for basket in baskets}
    non_buyer_labels = [
        label for label in labels if label["customer_id"] not in buyer_ids
    ]
    for label, segment in zip(
        non_buyer_labels, ["mean", "Mean", "(none)", "", "column_name", "a.b"]
    ):
        label["segment"] = segment

    buyer_id = next(
        label["customer_id"]
        for label in labels
        if label["segment"] and label["customer_id"] in buyer_ids
    )
    pre_epoch_timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    base_basket = {"customer_id": buyer_id, "purchased_at": pre_epoch_timestamp}
    baskets += [
        {**base_basket, "invoice_id": 2**63 - 1, "list_of_goods": "['tea', 'milk']"}
    ] * (len(baskets) // 2)
    baskets += [
        {**base_basket, "invoice_id": -index, "list_of_goods": text}
        for index, text in enumerate(EDGE_CASE_LISTS)
    ]
    rows[schemas.HELD_OUT_FEATURES] += rows[schemas.HELD_OUT_FEATURES][:1] * 7
    rows[schemas.PRODUCT_MAPPING] += [
        {"product_name": "tea", "category": name} for name in ("a", "a", "b", None)
    ]

    numeric_fields = ",".join((EDGE_CASE_FIELDS * 2)[: len(schemas.NUMERIC_COLUMNS)])
    texts = [
        None,
        "",
        *(f"{prefix},{numeric_fields}" for prefix in EDGE_CASE_LINE_PREFIXES),
    ]
    lines += [
        {**lines[0], "line_id": 10**6 + index, "line_text": text}
        for index, text in enumerate(texts)
    ]
    return rows
