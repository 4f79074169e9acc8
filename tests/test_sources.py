"""Readers and writers: written tables read back unchanged, publishing replaces earlier output."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from farelens.schemas import RAW_ITINERARY_SCHEMA
from farelens.sources import (
    publish_messages,
    publish_result,
    read_json_table,
    read_text_csv,
    read_typed_csv,
    write_csv_table,
    write_json_table,
)
from farelens.sources.tables import balanced


def test_typed_csv_binds_by_position_and_nulls_bad_cells(spark):
    from pyspark.sql import types as T

    folder = tempfile.mkdtemp(prefix="csv-")
    path = f"{folder}/rows.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("b,a,c\n")  # header names differ from the schema; position decides
        out.write("1,x,2022-04-17\n")
        out.write("oops,y,not a date\n")
    schema = T.StructType(
        [T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType()),
         T.StructField("d", T.DateType())]
    )
    rows = sorted(read_typed_csv(spark, path, schema).collect(), key=lambda r: r.s)
    assert [tuple(r) for r in rows] == [(1, "x", dt.date(2022, 4, 17)), (None, "y", None)]
    assert len(RAW_ITINERARY_SCHEMA.fields) == 27


def test_csv_and_json_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="io-")
    # Made-up rows with padding, commas, quotes, an empty string and a NULL.
    rows = [(" Köln / Bonn ", "a,b", 'say "hi"', ""), ("x", None, "y", "z")]
    df = spark.createDataFrame(rows, "p string, q string, r string, s string")
    write_csv_table(df, f"{folder}/csv")
    back = read_text_csv(spark, f"{folder}/csv")
    # Text survives exactly; an empty cell reads back as NULL, as CSV readers treat it.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)
    typed = spark.createDataFrame(
        [(1, decimal.Decimal("12.50"), [1, 2], dt.date(2024, 3, 1))],
        "k int, price decimal(12,2), xs array<int>, d date",
    )
    write_json_table(typed, f"{folder}/json")
    again = read_json_table(spark, f"{folder}/json", typed.schema)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in typed.collect()]


def test_publish_replaces_earlier_output(spark):
    base = tempfile.mkdtemp(prefix="pub-")
    publish_result(spark.range(5), "report", "parquet", base)
    publish_result(spark.range(2), "report", "parquet", base)
    assert spark.read.parquet(f"{base}/report").count() == 2


def test_messages_published_to_a_folder(spark):
    base = tempfile.mkdtemp(prefix="topic-")
    msgs = spark.createDataFrame([(b"1", b"{}"), (b"2", b"{}")], "key binary, value binary")
    publish_messages(msgs, fmt="parquet", topic="fares", path=f"{base}/t")
    publish_messages(msgs, fmt="parquet", topic="fares", path=f"{base}/t")
    out = spark.read.parquet(f"{base}/t")
    assert out.columns == ["key", "value", "topic"] and out.count() == 4


def test_balanced_leaves_split_inputs_alone(spark):
    wide = spark.range(100).repartition(16)
    assert balanced(wide, 8) is wide
    assert balanced(spark.range(100).coalesce(1), 8).rdd.getNumPartitions() == 8
