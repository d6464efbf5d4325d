"""Expressions for birth dates, ages and time of day.

The reference date is always passed explicitly and no result depends on the session time zone, so job output is
reproducible across runs and environments.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.numeric import clamp

BIRTHDATE_FORMAT = "MM/dd/yyyy hh:mm a"
_BIRTHDATE_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} (?:0[1-9]|1[0-2]):[0-5][0-9] [AP]M\z"
)
_MICROSECONDS_PER_DAY = 86_400_000_000


def parse_birthdate(text: Column) -> Column:
    """Parse a string formatted exactly like ``07/15/1983 09:05 PM`` as ``timestamp_ntz``; null if invalid."""
    return F.when(
        text.rlike(_BIRTHDATE_PATTERN),
        F.try_make_timestamp_ntz(*_extract_birthdate_parts(text)),
    )


def whole_days_since(timestamp: Column, as_of: date) -> Column:
    """Return the number of days from a ``timestamp_ntz`` to the start of ``as_of``, rounded down."""
    past_midnight = (
        F.hour(timestamp) + F.minute(timestamp) + F.second(timestamp) > 0
    ).cast("int")
    return (
        F.datediff(F.lit(as_of.isoformat()).cast("date"), timestamp.cast("date"))
        - past_midnight
    )


def age_in_whole_years(birthdate: Column, as_of: date) -> Column:
    """Return the age in completed 365-day years."""
    return F.floor(whole_days_since(birthdate, as_of) / 365)


def age_in_fractional_years(birthdate: Column, as_of: date) -> Column:
    """Return the age in fractional 365.25-day years."""
    return whole_days_since(birthdate, as_of) / 365.25


def age_in_calendar_years(birthdate: Column, year: int) -> Column:
    """Return the age a customer reaches during ``year``."""
    return years_since(F.year(birthdate), year)


def years_since(start_year: Column, year: int) -> Column:
    """Return the number of calendar years from ``start_year`` to ``year``, e.g. for customer tenure."""
    return year - start_year


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = F.unix_micros(instant)
    day_micros = F.lit(_MICROSECONDS_PER_DAY)
    return F.date_from_unix_date(
        F.call_function("div", micros - F.pmod(micros, day_micros), day_micros).cast(
            "int"
        )
    )


def encode_cyclic(value: Column, period: float = 24.0) -> tuple[Column, Column]:
    """Encode a cyclic value as sine and cosine, so 23:00 is close to midnight. Values are capped at ``period``."""
    angle = 2 * math.pi * clamp(value, high=period) / period
    return F.sin(angle), F.cos(angle)


def decode_cyclic(
    sine: Column, cosine: Column, period: float = 24.0, limit: float = 3.0
) -> Column:
    """Decode a scaled sine and cosine to a value in ``[0, period)``, first clamping each to ``[-limit, limit]``."""
    # Adding zero normalizes -0.0 to 0.0; otherwise the origin could decode half a period off.
    angle = F.atan2(
        clamp(sine, -limit, limit) + 0.0, clamp(cosine, -limit, limit) + 0.0
    )
    return F.pmod(angle * period / (2 * math.pi), F.lit(period))


def _extract_birthdate_parts(text: Column) -> list[Column]:
    def parse_field(pattern: str) -> Column:
        return F.substring(
            text, BIRTHDATE_FORMAT.index(pattern) + 1, len(pattern)
        ).try_cast("int")

    hour = parse_field("hh") % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    return [
        parse_field("yyyy"),
        parse_field("MM"),
        parse_field("dd"),
        hour,
        parse_field("mm"),
        F.lit(0),
    ]
