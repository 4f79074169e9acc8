"""Window-style operators, written so that no step needs one partition for all rows.

Spark's window functions hash all rows of a partition key into one task and,
without a partition key, move the whole table into one.  The operators here
keep Spark's semantics but aggregate before windowing, or compute running
totals in two levels over bounded buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.joins import sized
from farelens.operators.sets import repeated


# Value standing in for NULL in a key column, by type (numbers use 0).
_STAND_IN_DEFAULTS = {
    "string": "",
    "date": "1970-01-01",
    "timestamp": "1970-01-01 00:00:00",
    "boolean": False,
}


def _null_safe_keys(df: DataFrame, cols: list[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add non-NULL stand-ins for key columns so NULL can be a group in plain equi-joins.

    A key becomes (value-or-default, is-null); joining on the pair matches NULL
    with NULL, and it is a plain equi-join, so Spark can keep the hash
    partitioning of an earlier stage instead of shuffling again.
    """
    names = []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType.simpleString()
        default = F.lit(_STAND_IN_DEFAULTS.get(dtype, 0)).cast(dtype)
        v, n = f"{prefix}{i}v", f"{prefix}{i}n"
        df = df.withColumn(v, F.coalesce(F.col(c), default)).withColumn(n, F.col(c).isNull())
        names += [v, n]
    return df, names


def rows_at_group_max(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Rows whose value equals the maximum of their group (NULL keys are a group).

    The maxima come from a partially aggregated ``groupBy``, so a hot key costs
    no more than any other.  While they are few they are joined back by
    broadcast, which also avoids shuffling the rows.
    """
    maxima = df.groupBy(*keys).agg(F.max(column).alias("__group_max")).where(
        F.col("__group_max").isNotNull()
    )
    maxima, key_cols = _null_safe_keys(maxima, keys, "__m")
    maxima = maxima.select(*key_cols, "__group_max")
    right = sized(maxima)
    left, left_cols = _null_safe_keys(df, keys, "__r")
    cond = [F.col(a) == right[b] for a, b in zip(left_cols, key_cols)]
    joined = left.join(right, cond + [F.col(column) == right["__group_max"]], "inner")
    return joined.select(*df.columns)


def top_ranked(df: DataFrame, column: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked by descending value with gaps (NULL last); keeps rank <= k, ties included.

    Fewer than ``k`` rows lie above any row that is kept, so the ``k`` largest
    distinct values hold all of them.  Only these values and their counts are
    ranked in one task; rows join them by value, however many are tied.
    """
    above = Window.orderBy(F.col("__value").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    largest = value_histogram(df, column).orderBy(F.col(column).desc_nulls_last()).limit(k)
    ranked = largest.select(F.col(column).alias("__value"), "rows").select(
        "__value", (F.coalesce(F.sum("rows").over(above), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    kept = sized(ranked.where(F.col(rank_col) <= k))
    return df.join(kept, F.col(column).eqNullSafe(F.col("__value"))).drop("__value")


def value_histogram(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is its own value), as ``column, rows``.

    A partially aggregated ``groupBy``: a value held by a third of the rows
    costs no more than any other.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def descending_cumulative_counts(df: DataFrame, column: str, bucket_width: float = 100.0,
                                 histogram: DataFrame | None = None) -> DataFrame:
    """For each distinct non-NULL value, the number of rows with a value at least as large.

    Two-level running sum over the value histogram (rows per distinct value,
    :func:`value_histogram`, computed here unless given): values are grouped
    into fixed-width buckets, bucket totals are summed from the top over the
    bucket table (one row per bucket),
    and each bucket adds its own running sum.  No window ever holds more than
    one bucket's distinct values.  Returns ``column``, ``rows`` and ``at_least``.
    """
    hist = (histogram if histogram is not None else value_histogram(df, column)).where(
        F.col(column).isNotNull()
    ).withColumn("__bucket", F.floor(F.col(column) / F.lit(bucket_width)).cast("bigint"))
    totals = hist.groupBy("__bucket").agg(F.sum("rows").alias("__bucket_rows"))
    above = totals.select(
        "__bucket",
        F.coalesce(
            F.sum("__bucket_rows").over(
                Window.orderBy(F.col("__bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__above"),
    )
    within = hist.withColumn(
        "__within",
        F.sum("rows").over(
            Window.partitionBy("__bucket")
            .orderBy(F.col(column).desc())
            .rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    joined = within.join(sized(above), "__bucket")
    return joined.select(column, "rows", (F.col("__above") + F.col("__within")).alias("at_least"))


def top_fraction(df: DataFrame, column: str, fraction: float, cume_col: str = "cume_dist",
                 bucket_width: float = 100.0, histogram: DataFrame | None = None) -> DataFrame:
    """Rows whose descending cumulative distribution is at most ``fraction``.

    Equal to ``cume_dist()`` over ``column`` descending with NULLs last: for a
    value v it is (rows with value >= v) / (all rows, NULL values included),
    and NULL values get 1.  A tie group that crosses the cut is left out
    whole.  Computed from a value histogram, stored once unless a stored one is
    given, which has both the row count and the running counts; a global window
    would move every row into one task.  The values kept are the largest ones,
    so rows below the least of them are dropped before the join.
    """
    from farelens.config import save_and_reload

    hist = histogram if histogram is not None else save_and_reload(value_histogram(df, column), "histogram")
    total = hist.select(F.sum("rows")).scalar()
    cume = descending_cumulative_counts(df, column, bucket_width, histogram=hist).select(
        F.col(column).alias("__value"),
        (F.col("at_least").cast("double") / total).alias(cume_col),
    )
    kept = sized(cume.where(F.col(cume_col) <= fraction))
    largest = df.where(F.col(column) >= kept.select(F.min("__value")).scalar())
    out = largest.join(kept, F.col(column) == F.col("__value"), "inner").drop("__value")
    if fraction >= 1:
        out = out.unionByName(df.where(F.col(column).isNull()).withColumn(cume_col, F.lit(1.0)))
    return out


def previous_values(df: DataFrame, partition_cols: list[str], order: list[Column], value_col: str, n: int,
                    prefix: str = "prev", changes_only: bool = False) -> DataFrame:
    """Add ``prefix1`` .. ``prefix{n}``: the value 1..n rows earlier in the partition's order.

    Semantically ``lag(value, k) over (partition by partition_cols order by
    order)``, NULL where no such row exists.  ``order`` must order rows totally
    up to rows that are equal in every column.

    Equal rows follow one another, so all but the first ``n`` copies have
    copies of themselves before them.  Rows are therefore counted first, and
    the window sees at most ``n + 1`` copies of each: a partition is as large
    as its distinct rows, however often they repeat.  Select only the columns
    needed beforehand.

    The other copies repeat the value of all ``n`` rows before them.
    ``changes_only`` leaves them out, for callers that drop such rows anyway:
    the input is then read and counted once, not once more for the copies.
    """
    seen = n + 1
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    first = repeated(counted, F.least(F.lit(seen), F.col("__copies"))).select(
        *df.columns, *(F.lag(value_col, k).over(window).alias(f"{prefix}{k}") for k in range(1, seen))
    )
    if changes_only:
        return first
    rest = repeated(counted, F.col("__copies") - seen)
    return first.union(rest.select(*df.columns, *(F.col(value_col).alias(f"{prefix}{k}") for k in range(1, seen))))


def mean_of_present(values: list[Column], scale: int = 2) -> Column:
    """Mean of the non-NULL columns in ``values``, rounded half up; NULL when none."""
    present = F.filter(F.array(*[v.cast("decimal(30,2)") for v in values]), lambda x: x.isNotNull())
    total = F.aggregate(
        present, F.lit(0).cast("decimal(30,2)"), lambda acc, x: (acc + x).cast("decimal(30,2)")
    )
    return F.when(F.size(present) > 0, F.round(total / F.size(present), scale))


def share_within_group(df: DataFrame, keys: list[str], category: str, scale: int = 4,
                       alias: str = "ratio") -> DataFrame:
    """Per group and category value: non-NULL category rows over the group's row count.

    Rows are counted per (group, category) first; the group totals are then a
    window over those few counts rather than over the rows.
    """
    counts = df.groupBy(*keys, category).agg(
        F.count(F.lit(1)).alias("__rows"), F.count(category).alias("__present")
    )
    group_rows = F.sum("__rows").over(Window.partitionBy(*keys))
    ratio = F.round(
        F.col("__present").cast("decimal(20,0)") / group_rows.cast("decimal(20,0)"), scale
    ).cast("double")
    return counts.select(*keys, category, ratio.alias(alias))
