"""Input table schemas and column groups used by the jobs."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPEND_PREFIX = "lifetime_spend_"
PROMOTION_SHARE = "percentage_of_products_bought_promotion"

TEXT_COLUMNS = ("customer_name", "customer_gender", "customer_birthdate")
COUNT_COLUMNS = (
    "kids_home",
    "teens_home",
    "number_complaints",
    "distinct_stores_visited",
)

# Household and shopping behaviour columns, in schema order.
BEHAVIOUR_COLUMNS = (
    *COUNT_COLUMNS,
    "lifetime_spend_groceries",
    "lifetime_spend_electronics",
    "typical_hour",
    "lifetime_spend_vegetables",
    "lifetime_spend_nonalcohol_drinks",
    "lifetime_spend_alcohol_drinks",
    "lifetime_spend_meat",
    "lifetime_spend_fish",
    "lifetime_spend_hygiene",
    "lifetime_spend_videogames",
    "lifetime_spend_petfood",
    "lifetime_total_distinct_products",
    PROMOTION_SHARE,
)
NUMERIC_COLUMNS = (
    *BEHAVIOUR_COLUMNS,
    "year_first_transaction",
    "loyalty_card_number",
    "latitude",
    "longitude",
)

# The loyalty card number is an identifier, so means, scaling and distances do not apply to it.
MEASURE_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name != "loyalty_card_number"
)
SPEND_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name.startswith(SPEND_PREFIX))

CONTINUOUS_FEATURES = (
    "number_complaints",
    "distinct_stores_visited",
    "lifetime_total_distinct_products",
    PROMOTION_SHARE,
    "customer_age",
    "education_level",
    "tenure",
    "total_children",
    "total_spend",
    "pct_spend_groceries",
    "pct_spend_vegetables",
    "pct_spend_nonalcohol_drinks",
    "pct_spend_alcohol_drinks",
    "pct_spend_meat",
    "pct_spend_fish",
    "pct_spend_hygiene",
    "pct_spend_petfood",
    "pct_spend_technology",
    "hour_sin",
    "hour_cos",
)
FLAG_FEATURES = ("is_male", "customer_loyalty_flag")
FEATURES = (*CONTINUOUS_FEATURES, *FLAG_FEATURES)


def spend_category(column: str) -> str:
    """Extract the product category from a spend column name."""
    return column.removeprefix(SPEND_PREFIX)


class Table(NamedTuple):
    """An input table definition: its name within an input folder and its required schema."""

    name: str
    schema: StructType

    def only(self, *columns: str) -> Table:
        """Return a copy of this table definition with its schema restricted to ``columns``."""
        return Table(self.name, StructType([self.schema[name] for name in columns]))


def _define_table(name: str, *groups: tuple[Iterable[str], DataType]) -> Table:
    return Table(
        name,
        StructType(
            [
                StructField(column, data_type)
                for columns, data_type in groups
                for column in columns
            ]
        ),
    )


_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()
_ID_FIELD_GROUP = (["customer_id"], _LONG)
_CUSTOMER_FIELD_GROUPS = (
    _ID_FIELD_GROUP,
    (TEXT_COLUMNS, _STRING),
    (NUMERIC_COLUMNS, _DOUBLE),
)

CUSTOMERS = _define_table("customer_info", *_CUSTOMER_FIELD_GROUPS)
WHOLESALE_CUSTOMERS = _define_table(
    "wholesale_customers",
    *_CUSTOMER_FIELD_GROUPS,
    (["near_wholesaler"], _LONG),
    (["area"], _STRING),
)
CUSTOMER_FEATURES = _define_table(
    "customer_features", _ID_FIELD_GROUP, (FEATURES, _DOUBLE)
)
HELD_OUT_FEATURES = _define_table(
    "held_out_features", _ID_FIELD_GROUP, (FEATURES, _DOUBLE)
)
SEGMENTS = _define_table(
    "customer_segments",
    _ID_FIELD_GROUP,
    (["segment"], _STRING),
    (["prior_cluster"], _LONG),
)
PRODUCT_MAPPING = _define_table(
    "product_mapping", (["product_name", "category"], _STRING)
)
BASKETS = _define_table(
    "customer_basket",
    (["invoice_id", "customer_id"], _LONG),
    (["list_of_goods"], _STRING),
    (["purchased_at"], _TIMESTAMP),
)
CUSTOMER_CSV_LINES = _define_table(
    "customer_csv_lines",
    (["line_id"], _LONG),
    (["file_name"], _STRING),
    (["line_no"], _LONG),
    (["exported_at"], _TIMESTAMP),
    (["line_text"], _STRING),
)
SEGMENT_CATALOG = _define_table(
    "segment_catalog",
    (["cluster_no"], _LONG),
    (["segment", "recommended_action"], _STRING),
    (["strict_support", "loose_support"], _DOUBLE),
)
