"""Set operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_distinct(df: DataFrame, names: list[str], *column_groups: list[Column | str]) -> DataFrame:
    """Distinct rows across several column groups of one table, in a single scan.

    Each group yields one struct per input row; ``inline`` unrolls them and a
    partially aggregated ``distinct`` removes copies before any shuffle.
    """
    structs = []
    for group in column_groups:
        cols = [F.col(c) if isinstance(c, str) else c for c in group]
        structs.append(F.struct(*[c.alias(n) for c, n in zip(cols, names)]))
    return df.select(F.inline(F.array(*structs))).distinct()


_TOGETHER = 1 << 16


def repeated(df: DataFrame, count: Column) -> DataFrame:
    """Every row as often as ``count`` says, in order; large counts are unrolled in steps, never as one array."""
    columns = df.columns
    steps = F.sequence(F.lit(0).cast("long"), count.cast("long") - 1, F.lit(_TOGETHER).cast("long"))
    parts = df.withColumn("__count", count.cast("long")).where("__count > 0").withColumn("__from", F.explode(steps))
    size = F.least(F.lit(_TOGETHER).cast("long"), F.col("__count") - F.col("__from")).cast("int")
    return parts.withColumn("__copy", F.explode(F.sequence(F.lit(1), size))).select(*columns)
