"""Grouped and whole-table aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.numbers import exact_mean


def group_mean(df: DataFrame, keys: list[str], column: str, scale: int = 2,
               alias: str | None = None) -> DataFrame:
    """Mean of the non-NULL values per group, rounded half up from the exact mean, as double."""
    name = alias or f"avg_{column}"
    return df.groupBy(*keys).agg(exact_mean(column, scale).cast("double").alias(name))


def null_profile(df: DataFrame, cols: list[str] | None = None, is_missing=None,
                 name_col: str = "column_name", count_col: str = "missing") -> DataFrame:
    """Missing values per column, computed in one pass and returned one row per column."""
    names = cols or df.columns
    test = is_missing or (lambda c: F.col(c).isNull())
    counts = df.agg(*[F.count_if(test(n)).alias(f"c{i}") for i, n in enumerate(names)])
    stack = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {stack}) as ({name_col}, {count_col})")
