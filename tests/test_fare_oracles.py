"""Fare, message and stream jobs equal their reference SQL."""

from __future__ import annotations

import os

import pytest

from farelens import jobs
from farelens.plans import fare_sql, message_sql
from farelens.streaming import stream_sql
from tests.compare import assert_same, duckdb_rows, normalize_rows

CASES = {
    "fare_row_rejects": (jobs.fare_row_rejects, fare_sql.FARE_ROW_REJECTS_SQL),
    "fare_null_profile": (jobs.fare_null_profile, fare_sql.FARE_NULL_PROFILE_SQL),
    "airport_dimension": (jobs.airport_dimension, fare_sql.AIRPORT_DIMENSION_SQL),
    "decode_fare_messages": (jobs.decode_fare_messages, message_sql.DECODE_FARE_MESSAGES_SQL),
    "quarantine_malformed_messages": (
        jobs.quarantine_malformed_messages,
        message_sql.QUARANTINE_MALFORMED_MESSAGES_SQL,
    ),
    "archive_fares": (jobs.archive_fares, message_sql.ARCHIVE_FARES_SQL),
    "route_counts": (jobs.route_counts, stream_sql.ROUTE_COUNTS_SQL),
    "route_counts_backfill": (jobs.route_counts_backfill, stream_sql.ROUTE_COUNTS_BACKFILL_SQL),
    "direct_flights_by_airline": (
        jobs.direct_flights_by_airline,
        stream_sql.DIRECT_FLIGHTS_BY_AIRLINE_SQL,
    ),
    "direct_flights_by_airline_backfill": (
        jobs.direct_flights_by_airline_backfill,
        stream_sql.DIRECT_FLIGHTS_BY_AIRLINE_BACKFILL_SQL,
    ),
    "max_price_by_origin": (jobs.max_price_by_origin, stream_sql.MAX_PRICE_BY_ORIGIN_SQL),
    "max_price_by_origin_backfill": (
        jobs.max_price_by_origin_backfill,
        stream_sql.MAX_PRICE_BY_ORIGIN_BACKFILL_SQL,
    ),
    "mean_price_by_airline": (jobs.mean_price_by_airline, stream_sql.MEAN_PRICE_BY_AIRLINE_SQL),
    "mean_price_by_airline_backfill": (
        jobs.mean_price_by_airline_backfill,
        stream_sql.MEAN_PRICE_BY_AIRLINE_BACKFILL_SQL,
    ),
    "top_route_per_window": (jobs.top_route_per_window, stream_sql.TOP_ROUTE_PER_WINDOW_SQL),
    "top_direct_airline_per_window": (
        jobs.top_direct_airline_per_window,
        stream_sql.TOP_DIRECT_AIRLINE_PER_WINDOW_SQL,
    ),
    "shortest_flights": (jobs.shortest_flights, stream_sql.SHORTEST_FLIGHTS_SQL),
    "new_low_fare_alerts": (jobs.new_low_fare_alerts, stream_sql.NEW_LOW_FARE_ALERTS_SQL),
    "live_price_board": (jobs.live_price_board, stream_sql.LIVE_PRICE_BOARD_SQL),
    "repair_live_route_counts": (jobs.repair_live_route_counts, stream_sql.REPAIR_LIVE_ROUTE_COUNTS_SQL),
    "run_stream_jobs": (jobs.run_stream_jobs, stream_sql.RUN_STREAM_JOBS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, folder):
    job, query = CASES[name]
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, query)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_fares_rows_keys_and_order(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    clean = jobs.clean_fares(spark, tables)
    rows = clean.collect()
    keys = [r["key"] for r in rows]
    assert len(set(keys)) == len(keys)
    assert sorted(keys) == list(range(len(keys)))
    by_key = sorted(rows, key=lambda r: r["key"])
    dates = [r["scrape_date"] for r in by_key]
    assert dates == sorted(dates)
    _, expected = duckdb_rows(tables, fare_sql.CLEAN_FARE_ROWS_SQL)
    got = normalize_rows([tuple(r)[1:] for r in rows])
    assert got == normalize_rows(expected)
    raw_count = spark.read.parquet(os.path.join(tables, "scraped_fares.parquet")).count()
    assert len(rows) + jobs.fare_row_rejects(spark, tables).count() == raw_count


def test_clean_fares_csv_is_in_key_order(spark, small_tables):
    import glob

    import pandas as pd

    from farelens.config import results_dir

    clean = jobs.clean_fares(spark, small_tables)
    folder = results_dir(spark).replace("file:", "") + "/clean_fares_csv"
    parts = sorted(glob.glob(folder + "/part-*.csv"))
    keys = pd.concat([pd.read_csv(p, usecols=["key"]) for p in parts])["key"].tolist()
    assert keys == list(range(clean.count()))
