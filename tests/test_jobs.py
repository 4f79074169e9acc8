"""Whole jobs: message round trip, the approximate cut, and the batch report runner."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from farelens import jobs
from farelens.functions.messages import decode_fare_value


def test_encoded_messages_decode_back(spark, small_tables):
    clean = jobs.clean_fares(spark, small_tables)
    messages = jobs.encode_fare_messages(spark, small_tables)
    back = messages.select(
        F.col("key").cast("string").cast("bigint").alias("key"), decode_fare_value("value").alias("v")
    ).select("key", "v.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def test_approximate_cut_respects_rank_error(spark, small_tables):
    it = jobs._itineraries(spark, small_tables)
    fraction, eps = 0.1, 0.001
    exact = it.select(
        "startingAirport", "destinationAirport", "totalFare",
        F.cume_dist().over(Window.orderBy(F.col("totalFare").desc_nulls_last())).alias("cume"),
    )
    approx = jobs.top_fraction_fares_approx(spark, small_tables)
    kept = {r.totalFare for r in approx.select("totalFare").distinct().collect()}
    for row in exact.select("totalFare", "cume").distinct().collect():
        if row.cume <= fraction - eps:
            assert row.totalFare in kept
        if row.cume > fraction + eps:
            assert row.totalFare not in kept
    counts = dict(approx.groupBy("totalFare").count().collect())
    full = dict(it.where(F.col("totalFare").isin(list(kept))).groupBy("totalFare").count().collect())
    assert counts == full


def test_batch_runner_publishes_every_report(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    summary = {r.report: r.rows for r in jobs.run_batch_reports(spark, tables).collect()}
    assert list(summary) == list(jobs.BATCH_REPORTS)
    for name, rows in summary.items():
        assert rows == getattr(jobs, name)(spark, tables).count(), name


def test_batch_runner_matches_sql(spark, small_tables):
    from farelens.plans.report_sql import RUN_BATCH_REPORTS_SQL
    from tests.compare import assert_same

    assert_same(jobs.run_batch_reports(spark, small_tables), small_tables, RUN_BATCH_REPORTS_SQL)


def test_command_line_lists_and_runs_jobs(spark, data_dir, tmp_path):
    from farelens.cli import available_jobs, main

    catalog = available_jobs()
    assert {"fare_increases", "route_counts", "clean_fares", "run_batch_reports"} <= set(catalog)
    out = tmp_path / "result"
    main(["fare_summary", os.path.join(data_dir, "sf0.001"), "--output", str(out)])
    assert spark.read.parquet(str(out)).count() == 1


def test_jobs_on_empty_tables(spark, data_dir, tmp_path):
    from farelens.schemas import (
        AIRPORT_COORDS_RAW_SCHEMA,
        MESSAGE_SCHEMA,
        RAW_FARE_SCHEMA,
        RAW_ITINERARY_SCHEMA,
    )

    folder = str(tmp_path)
    for name, schema in [
        ("itinerary_rows", RAW_ITINERARY_SCHEMA),
        ("scraped_fares", RAW_FARE_SCHEMA),
        ("fare_messages", MESSAGE_SCHEMA),
        ("airport_coords", AIRPORT_COORDS_RAW_SCHEMA),
    ]:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    one_row = {"fare_summary", "overpayment_summary", "overpayment_vs_prior_searches"}
    for name in [
        "route_counts", "archive_fares", "shortest_flights", "late_message_report",
        "fare_increases", "overpayment_summary", "top_fraction_fares", "clean_fares",
        "top_ranked_fares", "fare_summary", "shortest_routes", "max_fare_by_origin",
    ]:
        rows = getattr(jobs, name)(spark, folder).collect()
        assert len(rows) == (1 if name in one_row else 0), name
