"""Event-time operators for the fare stream (they also accept batch frames)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECEIPT_TIME = "timestamp_received"


def bound_lateness(sdf: DataFrame, delay: str = "1 second", time_col: str = RECEIPT_TIME) -> DataFrame:
    """Watermark: windows close once event time passes their end by ``delay``.

    In append mode a window is emitted once, when it closes, and rows that
    arrive for it later are dropped.  On a batch frame this is a no-op.
    """
    return sdf.withWatermark(time_col, delay)


def _seconds(n: int) -> str:
    return f"{n} seconds"


def sliding_aggregate(sdf: DataFrame, keys: list[str], aggs: list[Column], size: int, slide: int,
                      time_col: str = RECEIPT_TIME) -> DataFrame:
    """Aggregate over overlapping, epoch-aligned, half-open windows of ``size`` seconds.

    Returns the ``window`` struct (start, end), the keys and the aggregates.
    The struct keeps the watermark, so a second aggregation can follow.
    """
    grouped = sdf.groupBy(F.window(time_col, _seconds(size), _seconds(slide)).alias("window"), *keys)
    return grouped.agg(*aggs)


def tumbling_aggregate(sdf: DataFrame, keys: list[str], aggs: list[Column], size: int,
                       time_col: str = RECEIPT_TIME) -> DataFrame:
    """Aggregate over disjoint, epoch-aligned windows of ``size`` seconds."""
    return sliding_aggregate(sdf, keys, aggs, size, size, time_col)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def window_leader(counts: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Per window, the row with the largest ``measure``; ties go to the smallest keys, NULL first.

    A second grouping by the ``window`` struct over an aggregated stream; in
    append mode it emits each window once, after the first aggregation has
    closed it.
    """
    best = F.min(F.struct((-F.col(measure)).alias("__neg"), *[F.col(k) for k in keys]))
    leaders = counts.groupBy("window").agg(best.alias("__best"))
    return leaders.select(
        "window",
        *[F.col(f"__best.{k}").alias(k) for k in keys],
        (-F.col("__best.__neg")).alias(measure),
    )
