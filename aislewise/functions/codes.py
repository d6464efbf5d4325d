"""Expressions for encoding categorical values as codes and binary flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the first non-null value among the matching ``(condition, value)`` cases, or ``default``."""
    return F.coalesce(
        *[F.when(condition, value) for condition, value in cases], F.lit(default)
    )


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Map values to codes using a small dictionary. Unmapped values become null."""
    return case_when((value == category, code) for category, code in mapping.items())


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def nonzero_flag(count: Column) -> Column:
    """Return 1 for a non-zero count and 0 for zero, preserving nulls."""
    return (count != 0).cast("int")
