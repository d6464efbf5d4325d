"""Education features derived from the academic title in a customer's name.

Matching ranges from strict (a prefix exactly as printed at the point of sale) to lenient (a title or common
abbreviation anywhere in the name). A null name is treated as having no title.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.codes import case_when, to_flag
from aislewise.functions.text import WHITESPACE, null_to_empty_string, strip

# Education level for each academic title; names without a title get level 0.
TITLE_LEVELS = {"Bsc.": 1, "Msc.": 2, "Phd.": 3}
NO_DEGREE_TITLE = "Hsc."

# Degree abbreviations keyed by years of education, highest degree first.
DEGREE_YEARS = {
    22: ("phd", "dr."),
    17: ("msc", "m.sc", "ms", "ma"),
    15: ("bsc", "bs", "ba", "lic."),
}
SCHOOL_YEARS = 12


def prefix_level(name: Column) -> Column:
    """Return the level of a leading title followed by whitespace (case-insensitive), or 0 if there is none."""
    return case_when(
        (
            (name.rlike(_build_title_prefix_pattern(title)), level)
            for title, level in TITLE_LEVELS.items()
        ),
        0,
    )


def name_without_prefix(name: Column) -> Column:
    """Trim the name and remove the single title matched by :func:`prefix_level`."""
    return F.regexp_replace(
        strip(null_to_empty_string(name)),
        _build_title_prefix_pattern(*TITLE_LEVELS),
        "",
    )


def loose_level(name: Column) -> Column:
    """Return the level of the lowest title anywhere in the name (case-insensitive), or 0 if there is none."""
    return case_when(
        (
            (_contains_title(name, title), level)
            for title, level in TITLE_LEVELS.items()
        ),
        0,
    )


def name_without_loose_title(name: Column) -> Column:
    """Remove the capitalized and lowercase forms of the title matched by :func:`loose_level`, then trim the name."""
    cases = (
        (
            _contains_title(name, title),
            F.regexp_replace(
                name, _build_alternation_pattern(title, title.lower()), ""
            ),
        )
        for title in TITLE_LEVELS
    )
    return strip(case_when(cases, null_to_empty_string(name)))


def printed_title(name: Column) -> Column:
    """Return the title the name starts with (case-sensitive), or :data:`NO_DEGREE_TITLE` if there is none."""
    return case_when(
        ((name.startswith(title), title) for title in TITLE_LEVELS), NO_DEGREE_TITLE
    )


def one_hot_encode_title(title: Column) -> list[Column]:
    """One-hot encode the output of :func:`printed_title` into 0/1 columns such as ``is_bsc``."""
    categories = sorted([*TITLE_LEVELS, NO_DEGREE_TITLE])
    return [
        to_flag(title == category).alias(f"is_{category.rstrip('.').lower()}")
        for category in categories
    ]


def years_of_education(name: Column) -> Column:
    """Return the years of education for the highest degree that appears as a whole word in the name."""
    lower_name = F.lower(name)
    cases = (
        (
            lower_name.rlike(
                rf"(?<![^{WHITESPACE}]){_build_alternation_pattern(*words)}(?![^{WHITESPACE},.])"
            ),
            years,
        )
        for years, words in DEGREE_YEARS.items()
    )
    return case_when(cases, SCHOOL_YEARS)


def _build_alternation_pattern(*words: str) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _build_title_prefix_pattern(*titles: str) -> str:
    return rf"(?i)\A[{WHITESPACE}]*+{_build_alternation_pattern(*titles)}[{WHITESPACE}]++(?!\z)"


def _contains_title(name: Column, title: str) -> Column:
    return F.lower(name).contains(title.lower())
