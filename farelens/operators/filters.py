"""Row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def near_minimum(df: DataFrame, column: str, tolerance: object, inclusive: bool = False) -> DataFrame:
    """Keep rows whose value is below the column's global minimum plus ``tolerance``.

    The minimum is an uncorrelated scalar subquery: Spark computes it once with
    a partial aggregate and never moves rows to the driver.  No rows remain
    when the column holds no value.
    """
    minimum = df.select(F.min(column)).scalar()
    bound = minimum + F.lit(tolerance)
    c = F.col(column)
    return df.where((c <= bound) if inclusive else (c < bound))


def reshape_columns(df: DataFrame, derive: dict[str, Column] | None = None,
                    rename: dict[str, str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Derive, rename and drop columns in one projection (names may hold spaces or symbols)."""
    out = df
    if derive:
        out = out.withColumns(derive)
    if rename:
        out = out.withColumnsRenamed(rename)
    if drop:
        out = out.drop(*drop)
    return out
