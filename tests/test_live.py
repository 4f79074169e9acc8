"""Live jobs side by side, delivered CSV files and the fare feed, with failures and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelens import jobs
from farelens.config import results_dir
from farelens.schemas import RAW_ITINERARY_SCHEMA, SCRAPED_FARE_COLUMNS
from farelens.sources import read_exact_csv, read_scraped_fares, table_path, write_exact_csv
from farelens.streaming.live import LIVE_JOBS
from tests.compare import normalize_rows


@pytest.fixture
def setting(spark):
    """Sets session settings for one test."""
    changed = []

    def put(key, value):
        changed.append(key)
        spark.conf.set(key, value)

    yield put
    for key in changed:
        spark.conf.unset(key)


def _counts(frame):
    return {x.job: x.rows for x in frame.collect()}


def test_one_failing_job_leaves_the_others_running(spark, data_dir, tmp_path, setting):
    tables = os.path.join(data_dir, "sf0.001")
    setting("farelens.streams.dir", str(tmp_path / "streams"))
    whole = {name: getattr(jobs, name)(spark, tables).count() for name in LIVE_JOBS}
    setting("farelens.streams.dir", str(tmp_path / "again"))
    setting("farelens.streams.max_price_by_origin.format", "no-such-format")  # fails in its first batch
    setting("farelens.streams.archive_fares.format", "none-either")  # fails at its start
    assert _counts(jobs.run_stream_jobs(spark, tables)) == whole | {"max_price_by_origin": 0, "archive_fares": 0}
    for name in ("max_price_by_origin", "archive_fares"):
        setting(f"farelens.streams.{name}.format", "json")
    assert _counts(jobs.run_stream_jobs(spark, tables)) == whole


def test_each_job_writes_to_its_own_target(spark, data_dir, tmp_path, setting):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("archive_fares", "route_counts"):
        setting(f"farelens.streams.{name}.format", "parquet")
        setting(f"farelens.streams.{name}.path", str(tmp_path / name))
    first = _counts(jobs.run_stream_jobs(spark, tables))
    assert first == _counts(jobs.run_stream_jobs(spark, tables))
    assert {name: spark.read.parquet(str(tmp_path / name)).count() for name in ("archive_fares", "route_counts")}.items() <= first.items()


def test_a_replaced_table_is_read_anew(spark, data_dir, tmp_path):
    target = tmp_path / "fare_messages.parquet"
    for scale in ("sf0.001", "sf0.01"):
        source = os.path.join(data_dir, scale, "fare_messages.parquet")
        target.write_bytes(open(source, "rb").read())
        assert jobs.archive_fares(spark, str(tmp_path)).count() == spark.read.parquet(source).count()


CELLS = [None, "", " ", " a ", "a,b", 'say "hi"', '"', '""', "a\nb", "a\r\nb", "\r", "\t", "\\", 'a\\"', "Zürich, é漢😀", "NULL", "#"]


def _odd_rows(spark, columns):
    """Made-up cells that CSV files easily damage, each in every column."""
    rows = [[CELLS[(k + j) % len(CELLS)] for j in range(len(columns))] for k in range(len(CELLS))]
    return spark.createDataFrame([*rows, rows[0]], ", ".join(f"{x} string" for x in columns))


def test_exact_csv_keeps_every_cell(spark, tmp_path):
    rows = _odd_rows(spark, SCRAPED_FARE_COLUMNS)
    write_exact_csv(rows.repartition(3), str(tmp_path / "csv"))
    assert sorted(map(str, read_exact_csv(spark, str(tmp_path / "csv")).collect())) == sorted(map(str, rows.collect()))


def test_files_are_imported_once_in_whatever_order(spark, data_dir, tmp_path):
    """Files of two deliveries, one of them with odd cells, and a file of another kind beside them."""
    raw = spark.read.schema(RAW_ITINERARY_SCHEMA).parquet(os.path.join(data_dir, "odd", "itinerary_rows.parquet")).limit(300)
    odd = _odd_rows(spark, RAW_ITINERARY_SCHEMA.names)
    sent = tmp_path / "itinerary_csv"
    write_exact_csv(raw, str(sent / "monday"))
    (sent / "readme.txt").write_text("not a table")
    assert jobs.import_itinerary_csv(spark, str(tmp_path)).count() == 300
    write_exact_csv(odd, str(sent / "tuesday"))
    both = jobs.import_itinerary_csv(spark, str(tmp_path))
    raw.union(odd).write.parquet(str(tmp_path / "table" / "itinerary_rows.parquet"))
    wanted = jobs.normalize_itineraries(spark, str(tmp_path / "table"))
    assert both.dtypes == wanted.dtypes
    assert normalize_rows(both.collect()) == normalize_rows(wanted.collect())
    assert jobs.import_itinerary_csv(spark, str(tmp_path)).count() == 300 + len(CELLS) + 1


def test_the_feed_loses_no_row(spark, small_tables, tmp_path):
    """Clean offers and rejects together are the delivered rows, and an archive restarted changes nothing."""
    raw = read_scraped_fares(spark, table_path(small_tables, "scraped_fares"))
    broken = _odd_rows(spark, SCRAPED_FARE_COLUMNS)
    accented = raw.where("airline is not null").limit(1).withColumn("airline", F.lit('Made-up "Air",\nLine'))
    write_exact_csv(raw.union(broken).union(accented), str(tmp_path / "scraped_csv"))
    archive = jobs.scraped_csv_to_archive(spark, str(tmp_path))
    rejects = spark.read.parquet(f"{results_dir(spark)}/fare_row_rejects")
    assert archive.count() + rejects.count() == raw.count() + broken.count() + 1
    assert archive.where(F.col("airline").contains("\n")).count() == 1
    assert rejects.where("reason is null").count() == 0


def test_archiving_a_topic_twice_changes_nothing(spark, small_tables, tmp_path):
    topic = table_path(small_tables, "fare_messages")
    once = jobs.archive_topic(spark, topic, str(tmp_path)).count()
    assert jobs.archive_topic(spark, topic, str(tmp_path)).count() == once == spark.read.parquet(topic).count()


def _publish(spark, folder, rows, name):
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_the_board_is_the_same_however_offers_arrive(spark, small_tables, tmp_path):
    """Three parts in reverse, one of them twice, against all offers at once."""
    whole = spark.read.parquet(table_path(small_tables, "fare_log"))
    parts = [whole.where(F.col("received") % 3 == k) for k in (2, 1, 0, 1)]
    for part in parts:
        part.write.mode("append").parquet(table_path(str(tmp_path), "fare_log"))
        board = jobs.live_price_board(spark, str(tmp_path))
    assert normalize_rows(board.collect()) == normalize_rows(jobs.live_price_board(spark, small_tables).collect())


def test_repaired_counts_are_the_full_ones(spark, small_tables, tmp_path):
    """What the live job published, with the repairs put in, is what all records at once give."""
    from farelens.plans.messages import decode_fare_messages
    from farelens.sources.tables import read_fare_log
    from farelens.streaming.jobs import route_counts
    from farelens.streaming.lateness import live_route_counts, repaired, route_count_repairs

    log = read_fare_log(spark, table_path(small_tables, "fare_log"))
    repairs, live = route_count_repairs(log), live_route_counts(log)
    newest = log.agg(F.max("timestamp") - F.expr("INTERVAL 1 SECOND")).first()[0]
    full = route_counts(decode_fare_messages(log)).where(F.col("window_end") <= F.lit(newest))
    once = repaired(live, repairs)
    wanted = normalize_rows(full.collect())
    assert repairs.count() > 0 and normalize_rows(live.collect()) != wanted
    assert normalize_rows(once.collect()) == wanted
    assert normalize_rows(repaired(once, repairs).collect()) == wanted


def test_report_collections_hold_the_latest_reports_only(spark, data_dir, tmp_path, setting):
    setting("farelens.reports.path", str(tmp_path / "store"))
    jobs.publish_report_collections(spark, os.path.join(data_dir, "odd"))
    tables = os.path.join(data_dir, "sf0.001")
    found = jobs.publish_report_collections(spark, tables)
    for name in jobs.BATCH_REPORTS:
        report = getattr(jobs, name)(spark, tables)
        documents = found.where(F.col("report") == name).select(F.from_json("document", report.schema).alias("x")).select("x.*")
        assert normalize_rows(documents.collect()) == normalize_rows(report.collect()), name
