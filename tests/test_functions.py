"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens.functions import (
    clock_minutes,
    duration_minutes,
    lead_time_weeks,
    parse_dotted_date,
    split_code_name,
    split_integers,
    stop_count,
    strip_whitespace,
    undirected_pair,
)
from farelens.functions.time import at_minute_of_day, roll_overnight


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_durations(spark):
    texts = ["PT2H29M", "PT2H", "PT45M", "P1DT2H5M", "P1D", "PT", "junk", None, "P", "PT0M"]
    assert _one(spark, texts, duration_minutes) == [149, 120, 45, 1565, 1440, None, None, None, None, 0]
    strict = _one(spark, texts, lambda c: duration_minutes(c, require_both=True))
    assert strict == [149, None, None, None, None, None, None, None, None, None]


def test_integer_lists_keep_positions(spark):
    got = _one(spark, ["7||None||", None, "1||2"], lambda c: split_integers(c, "int"))
    assert got == [[7, None, None], None, [1, 2]]


def test_clocks(spark):
    texts = ["6:05am", "12:10am", "12:10PM", "6:05 pm", "18:05 Uhr", "--", "13:05pm", "24:00 Uhr", None]
    assert _one(spark, texts, clock_minutes) == [365, 10, 730, 1085, 1085, None, None, None, None]
    assert _one(spark, ["0:00 Uhr", "11:59pm"], clock_minutes) == [0, 23 * 60 + 59]


def test_dotted_dates(spark):
    got = _one(spark, ["5.1.2020", "05.01.2020", "31.2.2020", "5.1.20", "1.13.2020"], parse_dotted_date)
    assert got == [dt.date(2020, 1, 5), dt.date(2020, 1, 5), None, None, None]


def test_overnight_arrivals(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 22 * 60, 6 * 60), (dt.date(2024, 3, 1), 480, 480), (dt.date(2024, 3, 1), 480, 550)],
        "d date, dep int, arr int",
    )
    dep = at_minute_of_day("d", "dep")
    got = df.select(roll_overnight(dep, at_minute_of_day("d", "arr")).alias("a")).collect()
    assert [r.a for r in got] == [
        dt.datetime(2024, 3, 2, 6, 0), dt.datetime(2024, 3, 2, 8, 0), dt.datetime(2024, 3, 1, 9, 10),
    ]


def test_stops_and_lead_time(spark):
    stops = ["Direct", "direct", "1 stop", "2 Stopps", "nonstop", "direkt", None]
    assert _one(spark, stops, stop_count) == [0, 0, 1, 2, None, None, None]
    leads = ["2 weeks", "1 week", "3 months", "5 days", "2 Weeks", " 4 weeks"]
    assert _one(spark, leads, lead_time_weeks) == [2, 1, 12, None, None, 4]


def test_codes_names_and_whitespace(spark):
    # Made-up city cells with tabs, no-break spaces and a bare code.
    texts = ["XYZ Bad Neustadt", "XYZ", " \tCGN Köln / Bonn ", "MUC  München"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    code, name = split_code_name("x")
    rows = df.select(code.alias("c"), name.alias("n")).collect()
    assert [(r.c, r.n) for r in rows] == [
        ("XYZ", "Bad Neustadt"), ("XYZ", None), ("CGN", "Köln / Bonn"), ("MUC", " München"),
    ]
    assert _one(spark, [" a b\t"], strip_whitespace) == ["a b"]


def test_undirected_pair_puts_null_last(spark):
    df = spark.createDataFrame([("LAX", "BOS"), (None, "BOS"), ("BOS", None)], "a string, b string")
    got = [r[0] for r in df.select(undirected_pair("a", "b")).collect()]
    assert got == [["BOS", "LAX"], ["BOS", None], ["BOS", None]]


@pytest.mark.parametrize("seed", [0, 7])
def test_seeded_hash_is_stable(spark, seed):
    from farelens.operators.ordering import seeded_hash

    df = spark.createDataFrame([("a",), ("b",)], "x string")
    first = [r[0] for r in df.select(seeded_hash(seed, "x")).collect()]
    again = [r[0] for r in df.repartition(3).orderBy("x").select(seeded_hash(seed, "x")).collect()]
    assert first == again


def test_reshaped_columns(spark):
    from farelens.operators import reshape_columns

    df = spark.createDataFrame([("1,234", "12.5", "x")], "a string, b string, c string")
    renamed = reshape_columns(df, derive={"d": F.lit(1)}, rename={"a": "price (€)"}, drop=["c"])
    assert renamed.columns == ["price (€)", "b", "d"]


def test_message_values_that_are_not_one_object(spark):
    from farelens.functions.messages import decode_fare_value, is_fare_document, parse_message

    # Made-up message values: valid, truncated, an array, invalid UTF-8, and fields of wrong types.
    values = [
        b'{"departure_code":"CGN","stops":1,"price":12.345,"departure":"2024-03-04 10:00:00"}',
        b'{"departure_code":"CGN","sto',
        b'[{"departure_code":"CGN"}]',
        b'{"departure_code":"\xff\xfe"}',
        b'{"departure_code":5,"stops":"1","price":"1,049","departure":"2024-03-04T10:00:00"}',
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = df.select(
        is_fare_document(parse_message("value")).alias("ok"), decode_fare_value("value").alias("v")
    ).collect()
    assert [r.ok for r in rows] == [True, False, False, False, True, False]
    first = rows[0].v
    assert (first.departure_code, first.stops, str(first.price)) == ("CGN", 1, "12.35")
    assert first.departure == dt.datetime(2024, 3, 4, 10, 0)
    wrong = rows[4].v
    assert (wrong.departure_code, wrong.stops, wrong.price, wrong.departure) == (None, None, None, None)
    assert all(all(x is None for x in r.v) for r in rows[1:4] + rows[5:])
