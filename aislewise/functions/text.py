"""String helpers. Whitespace follows the input files: space, tab, carriage return and line feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty_string(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))
