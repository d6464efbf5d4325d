"""Expressions for parsing, clamping and comparing numbers. Nulls propagate unless stated otherwise."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent as a double; null if invalid or padded with whitespace."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer; null for any other input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def clamp(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clamp a value to ``[low, high]``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    """Replace values outside ``[low, high]`` with null."""
    return F.when(value.between(low, high), value)


def sum_columns(columns: Iterable[str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    zero = F.lit(0.0)
    return reduce(add, (F.coalesce(name, zero) for name in columns))


def as_vector(columns: Iterable[str]) -> Column:
    """Assemble numeric columns into an array of doubles, preserving nulls."""
    return F.array(*columns).cast("array<double>")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow and rounding."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders integer fractions exactly, for denominators up to 10**25.

    Doubles lack the precision to distinguish close ratios of large counts. The key holds the integer part and the
    first 52 decimal places, computed by long division, which is enough to distinguish any two such fractions.
    """
    divisor = denominator.cast("decimal(25,0)")
    dividend = numerator.cast("decimal(38,0)")
    quotients = []
    for _ in range(5):
        quotients.append(F.call_function("div", dividend, divisor))
        dividend = (dividend % divisor) * 10**13
    return F.array(*quotients)
