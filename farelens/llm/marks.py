"""Find the rows of a few ids in a large table without shuffling the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 24
"""Bits that stand for ids: at most 262,144 rows of 64 bits are broadcast, whatever the input."""


def _place(key: Column) -> tuple[Column, Column]:
    """The row and the bit that stand for a key."""
    spread = F.xxhash64(key)
    return F.pmod(spread, F.lit(MARKS // 64)), F.pmod(F.shiftright(spread, 32), F.lit(64)).cast("int")


def with_mark(rows: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: true for every row whose ``key`` is in the only column of ``ids``, and for a few others.

    A row that isn't marked is surely not among the ids; marked ones still need
    an exact join, which then shuffles few rows.  The more ids there are, the
    more rows are marked, up to all of them.  Null keys are never marked.
    """
    word, bit = _place(F.col(ids.columns[0]))
    marks = ids.where(F.col(ids.columns[0]).isNotNull()).select(word.alias(f"{name}__word"), bit.alias(f"{name}__bit"))
    marks = marks.groupBy(f"{name}__word").agg(F.bit_or(F.expr(f"shiftleft(1L, {name}__bit)")).alias(f"{name}__bits"))
    word, bit = _place(F.col(key))
    found = rows.withColumn(f"{name}__word", F.when(F.col(key).isNotNull(), word)).join(F.broadcast(marks), f"{name}__word", "left")
    mark = F.coalesce(F.getbit(f"{name}__bits", bit) == 1, F.lit(False)) & F.col(key).isNotNull()
    return found.select(*(F.col(x) for x in rows.columns), mark.alias(name))
