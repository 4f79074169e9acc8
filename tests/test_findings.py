"""Cases that small, clean tables do not show: ties in means, old files, long batches, repeated runs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farelens import jobs
from farelens.functions.durations import duration_minutes
from farelens.functions.numbers import exact_mean
from farelens.functions.time import local_wall_clock, parse_offset_timestamp
from farelens.plans.messages import decode_fare_messages, quarantine_malformed_messages
from farelens.schemas import MESSAGE_SCHEMA
from farelens.sources.streams import read_table_as_stream
from farelens.streaming.sinks import print_rows


@pytest.mark.parametrize("sign", [1, -1])
def test_mean_just_below_a_half_is_not_rounded_up(spark, sign):
    value = F.when(F.col("id") < 10_000, 0.01 * sign).otherwise(0).cast("decimal(12,2)")
    assert spark.range(20_001).select(value.alias("x")).agg(exact_mean("x")).first()[0] == 0
    half = spark.range(200).select(F.when(F.col("id") < 100, 0.01 * sign).otherwise(0).cast("decimal(12,2)").alias("x"))
    assert float(half.agg(exact_mean("x")).first()[0]) == 0.01 * sign


def test_files_far_older_than_the_newest_are_read(spark, tmp_path):
    source, out = tmp_path / "source", str(tmp_path / "out")

    def archive():
        stream = read_table_as_stream(spark, str(source), MESSAGE_SCHEMA)
        stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).option("path", out).trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(out).count()

    def add(rows, days):
        before = set(source.glob("*.parquet"))
        empty = spark.range(rows).select(*(F.lit(None).cast(x.dataType).alias(x.name) for x in MESSAGE_SCHEMA))
        empty.coalesce(1).write.mode("append").parquet(str(source))
        for file in set(source.glob("*.parquet")) - before:
            time = file.stat().st_mtime - days * 86400
            os.utime(file, (time, time))

    add(10, 0)
    assert archive() == 10
    add(5, 30)
    add(3, 0)
    assert archive() == 18


def test_whole_batches_are_printed(spark, capsys):
    print_rows(spark.range(50))
    assert len(capsys.readouterr().out.splitlines()) == 50


def test_a_result_stays_readable_after_the_next_run(spark, data_dir):
    first = jobs.mean_tax_from_origin(spark, os.path.join(data_dir, "sf0.001"))
    before = first.collect()
    jobs.mean_tax_from_origin(spark, os.path.join(data_dir, "sf0.01"))
    assert first.collect() == before


def test_times_need_no_fraction_and_end_with_the_text(spark):
    rows = spark.createDataFrame([("2022-04-17T21:30:00-07:00", "PT2H"), ("2022-04-17T21:30:00.000-07:00\n", "PT2H\n")], "t string, d string")
    good, bad = rows.select(F.unix_seconds(parse_offset_timestamp("t")), local_wall_clock("t").cast("string"), duration_minutes("d")).collect()
    assert tuple(good) == (1650256200, "2022-04-17 21:30:00", 120)
    assert tuple(bad) == (None, None, None)


def test_decoding_and_quarantine_agree_on_what_a_message_is(spark):
    """Made-up message values: strict JSON objects, and text that is only nearly one."""
    good = ['{"stops":1}', ' {"stops":1} ', '{"stops":1,"stops":1}', "{}", '{"stops":1,"other":[{"a":"]"}]}']
    bad = ["{'stops':1}", '{"stops":NaN}', '{"stops":1} more', '{"stops":1},{"stops":1}', '{"stops":1}],[{"stops":1}', '[{"stops":1}]', "1", "null", "", None]
    rows = [(k, None if x is None else x.encode()) for k, x in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "offset bigint, value binary")
    table = table.select(*(F.col(x.name) if x.name in table.columns else F.lit(None).cast(x.dataType).alias(x.name) for x in MESSAGE_SCHEMA))
    assert sorted(x.offset for x in quarantine_malformed_messages(table).collect()) == list(range(len(good), len(rows)))
    assert [x.stops for x in decode_fare_messages(table).collect()] == [1, 1, 1, None, 1] + [None] * len(bad)


@pytest.mark.parametrize("job", [jobs.archive_fares, jobs.route_counts, jobs.shortest_flights])
def test_a_stream_job_resumes_where_it_stopped(spark, data_dir, tmp_path, job):
    messages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "fare_messages.parquet")).orderBy("timestamp")
    half = messages.selectExpr("percentile_approx(timestamp, 0.5)").first()[0]
    parts = [messages.where(F.col("timestamp") <= half), messages.where(F.col("timestamp") > half)]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "twice" / "fare_messages.parquet"))
        resumed = job(spark, str(tmp_path / "twice"))
    messages.coalesce(1).write.parquet(str(tmp_path / "once" / "fare_messages.parquet"))
    once = job(spark, str(tmp_path / "once"))
    assert sorted(map(str, resumed.collect())) == sorted(map(str, once.collect()))


def test_messages_go_to_the_configured_folder_and_a_named_table_is_not_replaced(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    settings = {"farelens.topic.path": str(tmp_path / "topic"), "farelens.itineraries.path": str(tmp_path / "typed")}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        sent = jobs.encode_fare_messages(spark, tables).count()
        assert spark.read.parquet(settings["farelens.topic.path"]).count() == sent > 0
        jobs.normalize_itineraries(spark, tables)
        with pytest.raises(AnalysisException):
            jobs.normalize_itineraries(spark, tables)
    finally:
        for key in settings:
            spark.conf.unset(key)
