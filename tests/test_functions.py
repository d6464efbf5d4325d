"""Tests for column expressions on hand-picked values. All names and dates are fictional."""

from datetime import date, datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.functions import baskets, dates, education, numeric
from aislewise.functions.geo import Circle


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dictionary key to its value."""

    def assert_mapping(column_fn, expected, data_type="string"):
        rows = (
            create_local_df(spark, zip(expected), f"value {data_type}")
            .select(column_fn(F.col("value")))
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in rows))) == expected

    return assert_mapping


@pytest.fixture
def far_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_title_parsers_differ_in_strictness(check):
    check(
        education.prefix_level,
        {" pHD.\tOna": 3, "Phd.Ona": 0, "Phd. ": 0, "Ona Msc. Vel": 0, None: 0},
    )
    check(education.name_without_prefix, {"Bsc.  Bsc. Ona ": "Bsc. Ona", None: ""})
    check(education.loose_level, {"Phd. Ona BSC.": 1, "Onamsc.": 2, "Ona Phd": 0})
    check(education.name_without_loose_title, {"Phd. Ona bsc. BSC.": "Phd. Ona  BSC."})
    check(
        education.printed_title, {"Msc.Ona": "Msc.", " Msc. Ona": "Hsc.", None: "Hsc."}
    )
    check(
        education.years_of_education,
        {"BA Ona, Dr.": 22, "Ona Ma.": 17, "Mara Base": 12, "Lic. Ona": 15, None: 12},
    )


def test_date_functions_ignore_session_time_zone(check, far_time_zone):
    dst_gap_case = {"03/10/2024 02:30 AM": datetime(2024, 3, 10, 2, 30)}
    check(
        dates.parse_birthdate,
        {**dst_gap_case, "02/30/2024 02:30 AM": None, "03/10/2024 14:30 PM": None},
    )
    check(
        lambda text: dates.whole_days_since(
            dates.parse_birthdate(text), date(2025, 6, 9)
        ),
        {"06/08/2025 12:00 AM": 1, "06/08/2025 12:01 AM": 0, "06/09/2025 12:00 PM": -1},
    )
    timestamps = [
        datetime(2024, 1, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
    ]
    check(
        dates.utc_date,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_cyclic_hour_encoding_round_trips(check):
    hours = {0.0: 0.0, 6.5: pytest.approx(6.5), 23.0: pytest.approx(23.0), None: None}
    check(lambda hour: dates.decode_cyclic(*dates.encode_cyclic(hour)), hours, "double")
    check(lambda hour: dates.encode_cyclic(hour)[1], {30.0: 1.0}, "double")


def test_strict_numeric_parsing_and_clamping(check):
    check(
        numeric.parse_decimal,
        {
            "-1.5e2": -150.0,
            ".5": 0.5,
            "1e999": None,
            "inf": None,
            "1 ": None,
            "1f": None,
        },
    )
    check(
        numeric.parse_integer,
        {"-9223372036854775808": -(2**63), "9223372036854775808": None, "1.0": None},
    )
    check(
        lambda value: numeric.clamp(value, 0, 1),
        {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None},
        "double",
    )


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    base = 10**12
    rows = [(base - offset, base - offset + 1, base) for offset in (3, 1, 4, 2)] + [
        (7, 1, 2),
        (1, 3, 1),
    ]
    sort_key = numeric.fraction_sort_key(
        F.col("top"), numeric.exact_product(F.col("a"), F.col("b"))
    )
    sorted_rows = (
        create_local_df(spark, rows, "top long, a long, b long")
        .orderBy(sort_key)
        .collect()
    )
    assert sorted_rows == sorted(
        rows, key=lambda row: Fraction(row[0], row[1] * row[2])
    )


def test_basket_parsers_handle_truncated_and_empty_lists(check):
    text = """['beans, baked', "baker's [rye]", 'cut"""
    check(
        baskets.quoted_items,
        {text: ["beans, baked", "baker's [rye]"], "[]": [], None: []},
    )
    check(
        baskets.squeezed_items,
        {text: ["beans", "baked", '"bakersrye"', "cut"], "[]": [""]},
    )
    check(
        baskets.split_items,
        {text: ["'beans", "baked'", '"baker\'s [rye]"', "'cu"], "[]": [""]},
    )


def test_distance_handles_antimeridian_and_invalid_coordinates(spark):
    area = Circle(0.0, 179.5, radius_km=200.0)
    rows = [(0, -179.5), (0, -0.5), (0, 180.5), (None, 179.5)]
    coordinates_df = create_local_df(spark, rows, "latitude double, longitude double")
    assert coordinates_df.select(
        F.round(area.distance_km()), area.contains()
    ).collect() == [
        (111.0, True),
        (20015.0, False),
        (None, False),
        (None, False),
    ]
