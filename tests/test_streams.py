"""Stream behaviour: closing windows, late rows, restarts, and the running top five."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from farelens.schemas import MESSAGE_SCHEMA
from farelens.plans.messages import decode_fare_messages
from farelens.sources.streams import read_message_stream, read_table_as_stream
from farelens.streaming import jobs as stream_jobs
from farelens.streaming.sinks import latest_table, running_top_k, write_file_stream
from farelens.streaming.windows import bound_lateness, flatten_window, tumbling_aggregate

EPOCH = dt.datetime(1970, 1, 1)


def _write_events(spark, folder, index, seconds):
    rows = [(EPOCH + dt.timedelta(seconds=s),) for s in seconds]
    spark.createDataFrame(rows, "t timestamp").coalesce(1).write.parquet(f"{folder}/part{index:02d}")


def test_late_rows_follow_the_watermark(spark):
    """40 s tumbling counts with a 2 s watermark, one file per trigger."""
    root = tempfile.mkdtemp(prefix="late-")
    src = f"{root}/in"
    batches = [[1, 20], [45], [5, 50], [6, 55], [200]]
    for i, b in enumerate(batches):
        _write_events(spark, src, i, b)
    stream = read_table_as_stream(spark, f"{src}/*", spark.read.parquet(f"{src}/part00").schema,
                                  max_files_per_trigger=1)
    counts = flatten_window(
        tumbling_aggregate(bound_lateness(stream, "2 seconds", "t"), [], [F.count(F.lit(1)).alias("n")], 40, "t")
    )
    q = write_file_stream(counts, f"{root}/out", f"{root}/ck", available_now=True)
    q.awaitTermination()
    got = sorted((r.window_start, r.n) for r in spark.read.schema(counts.schema).json(f"{root}/out").collect())
    assert got == [(EPOCH, 3), (EPOCH + dt.timedelta(seconds=40), 3)]


def _message_rows(start_offset, n):
    rows = []
    for i in range(start_offset, start_offset + n):
        # Made-up fare offers for the test.
        value = (
            '{"departure_code":"CGN","arrival_code":"MUC","scrape_date":"2024-03-01",'
            '"departure_date_distance":1,"airline":"Test Air","stops":%d,"price":%d.5,'
            '"departure":"2024-03-08 10:00:00","arrival":"2024-03-08 %02d:%02d:00"}'
        ) % (i % 2, 50 + i, 10 + (i % 5), i % 60)
        rows.append((str(i).encode(), value.encode(), "fares", 0, i,
                     dt.datetime(2024, 3, 4, 8, 0, 0) + dt.timedelta(seconds=3 * i), 0))
    return rows


def test_archive_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    src = f"{root}/topic"
    spark.createDataFrame(_message_rows(0, 30), MESSAGE_SCHEMA).write.parquet(f"{src}/a")
    def run():
        msgs = read_message_stream(spark, fmt="parquet", path=f"{src}/*")
        decoded = decode_fare_messages(msgs, with_receipt_time=False)
        q = write_file_stream(decoded, f"{root}/out", f"{root}/ck", available_now=True)
        q.awaitTermination()
        return decoded.schema
    schema = run()
    spark.createDataFrame(_message_rows(30, 20), MESSAGE_SCHEMA).write.parquet(f"{src}/b")
    run()
    run()
    out = spark.read.schema(schema).json(f"{root}/out")
    assert out.count() == 50
    assert out.select("price").distinct().count() == 50


def test_running_top_five_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="top-")
    src = f"{root}/topic"
    all_rows = _message_rows(0, 40)
    spark.createDataFrame(all_rows[:25], MESSAGE_SCHEMA).write.parquet(f"{src}/a")
    def run():
        msgs = read_message_stream(spark, fmt="parquet", path=f"{src}/*")
        fares = decode_fare_messages(msgs, with_receipt_time=False)
        q = running_top_k(fares, lambda b: stream_jobs.shortest_flights(b, 5), f"{root}/top",
                          f"{root}/ck", available_now=True, console=False)
        q.awaitTermination()
    run()
    spark.createDataFrame(all_rows[25:], MESSAGE_SCHEMA).write.parquet(f"{src}/b")
    run()
    got = latest_table(spark, f"{root}/top").orderBy("min_flight_duration", "price").collect()
    batch = decode_fare_messages(spark.createDataFrame(all_rows, MESSAGE_SCHEMA), with_receipt_time=False)
    want = stream_jobs.shortest_flights(batch, 5).orderBy("min_flight_duration", "price").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_stream_equals_backfill_on_closed_windows(spark, small_tables):
    from farelens import jobs

    streamed = jobs.max_price_by_origin(spark, small_tables)
    backfill = jobs.max_price_by_origin_backfill(spark, small_tables)
    last_end = streamed.agg(F.max("window_end")).first()[0]
    closed = backfill.where(F.col("window_end") <= F.lit(last_end))
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, closed.collect()), key=repr)


def test_late_message_report_matches_replay(spark, small_tables):
    from farelens import jobs

    got = {r.offset: (r.windows_missed, r.dropped) for r in jobs.late_message_report(spark, small_tables).collect()}
    pdf = pd.read_parquet(os.path.join(small_tables, "fare_messages.parquet")).sort_values(["partition", "offset"])
    want = {}
    seen = None
    for row in pdf.itertuples():
        ts = row.timestamp.tz_convert(None) if row.timestamp.tzinfo else row.timestamp
        if seen is not None:
            wm = (seen - pd.Timestamp(0)).total_seconds() - 1
            sec = (ts - pd.Timestamp(0)).total_seconds()
            last_end = (sec // 5) * 5 + 30
            ends = [last_end - 5 * j for j in range(6)]
            missed = sum(1 for e in ends if e <= wm)
            if missed:
                want[row.offset] = (missed, missed == 6)
        seen = ts if seen is None or ts > seen else seen
    assert got == want


def test_windowed_counts_resume_without_duplicates(spark):
    from farelens.streaming.sinks import fan_out_stream, read_written

    root = tempfile.mkdtemp(prefix="resume-")
    src = f"{root}/topic"
    rows = _message_rows(0, 60)
    spark.createDataFrame(rows[:30], MESSAGE_SCHEMA).write.parquet(f"{src}/a")

    def run():
        msgs = read_message_stream(spark, fmt="parquet", path=f"{src}/*")
        counts = stream_jobs.route_counts(decode_fare_messages(msgs))
        q = fan_out_stream(counts, f"{root}/out", f"{root}/ck", console=False, available_now=True)
        q.awaitTermination()
        return counts.schema

    schema = run()
    spark.createDataFrame(rows[30:], MESSAGE_SCHEMA).write.parquet(f"{src}/b")
    run()
    run()
    got = read_written(spark, f"{root}/out", schema)
    batch = stream_jobs.route_counts(decode_fare_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    last = max(r[5] for r in rows)
    closed = batch.where(F.col("window_end") <= F.lit(last - dt.timedelta(seconds=1)))
    assert got.count() == got.distinct().count()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, closed.collect()), key=repr)
