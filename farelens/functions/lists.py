"""Double-pipe joined segment lists to typed arrays.

The itinerary feed packs one item per flight segment into a single cell,
joined by ``||``.  Splitting keeps every item, including empty ones, so the
twelve lists of one row stay aligned by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.numbers import INTEGER_PATTERN
from farelens.functions.time import parse_offset_timestamp

LIST_SEPARATOR_PATTERN = r"\|\|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(c: Column | str) -> Column:
    """Split a ``||`` joined cell into its items; NULL stays NULL."""
    return F.split(_col(c), LIST_SEPARATOR_PATTERN)


def split_strings(c: Column | str) -> Column:
    """String list: items unchanged, empty ones kept as empty strings."""
    return split_items(c)


def split_integers(c: Column | str, type_name: str = "int") -> Column:
    """Integer list: each item parsed as base-10; bad or empty items are NULL in place."""
    return F.transform(
        split_items(c),
        lambda item: F.when(item.rlike(INTEGER_PATTERN), item.try_cast(type_name)),
    )


def split_timestamps(c: Column | str) -> Column:
    """List of ISO-8601 local times with UTC offset to instants; bad items NULL in place."""
    return F.transform(split_items(c), parse_offset_timestamp)


def first_item(c: Column | str) -> Column:
    """First item of an array; NULL for a NULL or empty array."""
    return F.get(_col(c), 0)
