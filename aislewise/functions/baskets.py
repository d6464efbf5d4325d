"""Parsers for basket strings, which are list literals such as ``['beans, baked', "baker's loaf"]``.

:func:`quoted_items` preserves item names exactly. The other two parsers reproduce the names that simpler tools
derive from the same string, for compatibility with their results. Null input yields an empty array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.text import strip

_QUOTED_ITEM_PATTERN = r"""(['"])((?<=')[^']*|(?<=")[^"]*)\1"""


def quoted_items(text: Column) -> Column:
    """Extract the item names between matching quotes verbatim, skipping unclosed quotes."""
    return _null_to_empty_array(
        F.regexp_extract_all(text, F.lit(_QUOTED_ITEM_PATTERN), 2)
    )


def squeezed_items(text: Column) -> Column:
    """Remove all spaces, single quotes and square brackets, then split on commas."""
    return _null_to_empty_array(
        F.split(reduce(F.replace, map(F.lit, " '[]"), text), ",")
    )


def split_items(text: Column) -> Column:
    """Drop the first and last character, split on commas and trim each item. Quotes are preserved."""
    return _null_to_empty_array(
        F.transform(F.split(F.substring(text, 2, F.length(text) - 2), ","), strip)
    )


ITEM_PARSERS = {
    "quoted": quoted_items,
    "squeezed": squeezed_items,
    "split": split_items,
}


def sorted_distinct_items(items: Column) -> Column:
    """Deduplicate a basket's items and sort them in code point order."""
    return F.sort_array(F.array_distinct(items))


def _null_to_empty_array(items: Column) -> Column:
    return F.coalesce(items, F.array().cast("array<string>"))
