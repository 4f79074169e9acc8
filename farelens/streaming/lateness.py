"""Which fare messages arrive too late for their windows, and what the live counts lack for it.

A windowed job in append mode keeps a watermark, the largest event time seen so
far in any partition minus the allowed lateness, and leaves a record out of
every window that already ended at or before it.  Replaying the messages in the
order in which they were read, one record per trigger, gives each record's
watermark and the windows it misses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.joins import sized
from farelens.plans.messages import decode_fare_messages
from farelens.streaming.windows import RECEIPT_TIME, flatten_window

CHUNK = 1 << 20
"""Places in the reading order whose running maximum one task finds."""

MICROS = 1_000_000


def with_watermark(messages: DataFrame, order: str = "offset", delay: int = 1, chunk: int = CHUNK) -> DataFrame:
    """Add ``watermark``, the one in force when a record is read; NULL for the first.

    ``order`` is a whole number that gives the reading order over all
    partitions; equal numbers are read by partition.  The running maximum is
    found per chunk of that order and within each chunk, so no task reads the
    whole log.  ``delay`` is the allowed lateness in seconds.
    """
    dealt = messages.withColumn("__chunk", F.floor(F.col(order) / chunk))
    earlier = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = dealt.groupBy("__chunk").agg(F.max("timestamp").alias("__own"))
    before = sized(chunks.select("__chunk", F.max("__own").over(earlier).alias("__before")))
    within = Window.partitionBy("__chunk").orderBy(order, "partition").rowsBetween(Window.unboundedPreceding, -1)
    seen = dealt.withColumn("__within", F.max("timestamp").over(within)).join(before, "__chunk")
    latest = F.unix_micros(F.greatest("__before", "__within"))
    return seen.select(*messages.columns, F.timestamp_micros(latest - delay * MICROS).alias("watermark"))


def late_messages(messages: DataFrame, size: int = 30, slide: int = 5, delay_seconds: int = 1, order: str = "offset",
                  chunk_rows: int = CHUNK) -> DataFrame:
    """Records that miss at least one of their sliding windows (size and slide in seconds).

    Returns topic, partition, offset, key, timestamp, the watermark in force
    when the record arrives, ``windows_missed`` out of ``windows_total``, and
    ``dropped`` when every window of the record had closed.
    """
    total = size // slide
    missed = _windows_missed("timestamp", F.col("watermark"), size, slide)
    found = with_watermark(messages, order, delay_seconds, chunk_rows).where("watermark is not null").withColumn("windows_missed", missed)
    return found.where("windows_missed > 0").select(
        "topic", "partition", "offset", "key", "timestamp", "watermark", "windows_missed",
        F.lit(total).alias("windows_total"), (F.col("windows_missed") == total).alias("dropped"),
    )


def _windows_missed(time_col: str, watermark: Column, size: int, slide: int) -> Column:
    """How many of a row's sliding windows end at or before ``watermark``."""
    total = size // slide
    first_end = F.floor(F.unix_micros(time_col) / (slide * MICROS)) * slide + size - (total - 1) * slide
    late = F.floor((F.unix_micros(watermark) - first_end * MICROS) / (slide * MICROS)) + 1
    return F.greatest(F.lit(0), F.least(F.lit(total), late)).cast("int")


def _counted(messages: DataFrame, order: str, size: int, slide: int) -> DataFrame:
    """Per window and route: ``count`` of all records, ``live_count`` of those in time, and ``missing`` records."""
    offers = decode_fare_messages(with_watermark(messages, order), keep=("watermark",))
    window = F.window(RECEIPT_TIME, f"{size} seconds", f"{slide} seconds").alias("window")
    missed = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    rows = offers.select(window, "departure_code", "arrival_code", "watermark").withColumn("missed", missed)
    counted = rows.groupBy("window", "departure_code", "arrival_code").agg(
        F.count(F.when(~F.col("missed"), F.col("departure_code"))).alias("live_count"),
        F.count("departure_code").alias("count"),
        F.count_if(~F.col("missed")).alias("in_time"),
        F.count_if("missed").alias("missing"),
    )
    return flatten_window(counted)


def route_count_repairs(messages: DataFrame, order: str = "received", size: int = 30, slide: int = 5) -> DataFrame:
    """The windows and routes whose live count lacks records that came too late, with both counts.

    ``live_count`` is what the live job counted, 0 where it published nothing.
    """
    return _counted(messages, order, size, slide).where("missing > 0").drop("in_time", "missing")


def live_route_counts(messages: DataFrame, order: str = "received", size: int = 30, slide: int = 5, delay: int = 1) -> DataFrame:
    """What the live job publishes when it reads one record at a time: closed windows, without late records."""
    newest = messages.select(F.max("timestamp") - F.make_dt_interval(secs=F.lit(delay))).scalar()
    counted = _counted(messages, order, size, slide).where((F.col("in_time") > 0) & (F.col("window_end") <= newest))
    return counted.select("window_start", "window_end", "departure_code", "arrival_code", F.col("live_count").alias("count"))


def repaired(published: DataFrame, repairs: DataFrame) -> DataFrame:
    """Published counts with the repaired ones put in their place or added; applying repairs twice changes nothing."""
    keys = ["window_start", "window_end", "departure_code", "arrival_code"]
    same = [F.col(f"old.{x}").eqNullSafe(F.col(f"new.{x}")) for x in keys]
    kept = published.alias("old").join(repairs.alias("new"), same, "left_anti")
    return kept.select(*keys, "count").union(repairs.select(*keys, "count"))
