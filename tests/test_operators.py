"""Operators that replace single-partition windows agree with the plain Spark window."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelens.operators import number_in_shuffled_order, previous_values, top_fraction, top_ranked
from farelens.operators import keys, sets
from farelens.plans.reports import shortest_routes, top_ranked_fares


def _history_rows(n: int = 400, seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds a third of the rows; a NULL key and NULL values are included.
        leg = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        day = rng.choice([dt.date(2022, 4, d) for d in range(1, 6)] + [None])
        fare = rng.choice([None, 100, 120, 130, 150, 170])
        rows.append((leg, day, fare, i))
    return rows


def test_previous_values_equals_lag(spark):
    df = spark.createDataFrame(_history_rows(), "leg string, day date, fare int, id int")
    order = [F.col("day").asc_nulls_first(), F.col("fare").asc_nulls_first(), F.col("id")]
    got = previous_values(df, ["leg"], order, "fare", 3, "p")
    w = Window.partitionBy("leg").orderBy(*order)
    want = df.select("*", *[F.lag("fare", k).over(w).alias(f"p{k}") for k in (1, 2, 3)])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )


def test_top_fraction_equals_cume_dist(spark):
    rows = [(i, v) for i, v in enumerate([5, 5, 4, 3, 3, 3, None, 2, 1, 1, 9, 9, 9, 9, None])]
    df = spark.createDataFrame(rows, "id int, v int")
    w = Window.orderBy(F.col("v").desc_nulls_last())
    for fraction in (0.1, 0.3, 0.5, 1.0):
        want = df.select("*", F.cume_dist().over(w).alias("cume_dist")).where(
            F.col("cume_dist") <= fraction
        )
        got = top_fraction(df, "v", fraction, bucket_width=2)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(
            map(tuple, want.collect()), key=repr
        )


def test_top_fraction_joins_no_rows_below_the_cut(spark):
    df = spark.range(3000).select(F.col("id").alias("v"), F.col("id").alias("n"))
    found = top_fraction(df, "v", 0.1)
    assert sorted(x.v for x in found.collect()) == list(range(2700, 3000))
    assert ">= scalar-subquery" in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("k", [1, 2, 3, 10])
def test_ranked_fares_count_each_route_and_fare_once(spark, k):
    rows = [("A", "B", 9), ("A", "B", 9), (None, "B", 9), ("C", None, 7), ("C", None, 7), ("C", "A", 5), ("A", "C", None), ("A", "C", None)]
    it = spark.createDataFrame(rows, "startingAirport string, destinationAirport string, totalFare int")
    want = it.distinct().withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("totalFare")))).where(F.col("rank") <= k)
    assert sorted(map(str, top_ranked_fares(it, k).collect())) == sorted(map(str, want.collect()))


def test_shuffled_keys_do_not_depend_on_partitioning(spark):
    rows = [(d % 4, f"x{d % 7}") for d in range(300)] + [(1, "copy")] * 50
    df = spark.createDataFrame(rows, "g int, v string")
    a = number_in_shuffled_order(df, "g", seed=11).collect()
    b = number_in_shuffled_order(df.repartition(7), "g", seed=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    keys = sorted(r.key for r in a)
    assert keys == list(range(len(rows)))
    by_key = sorted(a, key=lambda r: r.key)
    assert [r.g for r in by_key] == sorted(r.g for r in by_key)


def test_previous_values_of_repeated_rows(spark):
    rows = _history_rows(300, seed=5)
    # A hot group of identical rows, and one with a single day.
    rows += [("hot", dt.date(2022, 4, 2), 120, -1)] * 40
    rows += [("day", dt.date(2022, 4, 3), v, 1000 + i) for i, v in enumerate([5, None, 7, 7, 9] * 8)]
    df = spark.createDataFrame(rows, "leg string, day date, fare int, id int").repartition(5)
    order = [F.col("day").asc_nulls_first(), F.col("fare").asc_nulls_first(), F.col("id")]
    got = previous_values(df, ["leg"], order, "fare", 3, "p")
    w = Window.partitionBy("leg").orderBy(*order)
    want = df.select("*", *[F.lag("fare", k).over(w).alias(f"p{k}") for k in (1, 2, 3)])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )


@pytest.mark.parametrize("k", [1, 3, 4, 7, 8, 9, 11, 5000])
def test_top_ranked_equals_rank(spark, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 9, 9, 7, 5, 5, 5, 4, None, None])], "id int, v int")
    want = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).where(F.col("rank") <= k)
    assert sorted(map(str, top_ranked(df, "v", k).collect())) == sorted(map(str, want.collect()))


def test_top_ranked_sends_no_rows_to_one_task(spark):
    df = spark.range(5000).select((F.col("id") % 10).alias("v"), "id").repartition(4)
    found = top_ranked(df, "v", 2000)
    assert found.count() == 2000 and "SinglePartition" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_large_group_is_numbered_by_many_tasks(spark, monkeypatch):
    """One group with one row that is repeated a thousand times."""
    monkeypatch.setattr(keys, "COPIES_TOGETHER", 16)
    monkeypatch.setattr(sets, "_TOGETHER", 5)
    df = spark.range(3000).select(F.lit(1).alias("g"), F.greatest(F.col("id"), F.lit(1000)).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_in_shuffled_order(df, "g")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = numbered.collect()
    assert sorted(x.key for x in rows) == list(range(3000))
    assert sorted(x.v for x in rows) == sorted(x.v for x in df.collect())
    copies = sorted(x.key for x in rows if x.v == 1000)
    assert copies == list(range(copies[0], copies[0] + 1001))


def test_shortest_routes_keep_missing_airports_and_need_a_duration(spark):
    rows = [("A", "B", 60), ("B", "A", 64), ("A", "B", 90), (None, "C", 61), ("C", None, 60), (None, None, 60), ("D", "A", 65), ("E", "A", None)]
    it = spark.createDataFrame(rows, "startingAirport string, destinationAirport string, travelDurationMinutes int")
    found = sorted((x.flight for x in shortest_routes(it).collect()), key=str)
    assert found == [["A", "B"], ["C", None], [None, None]]
    assert shortest_routes(it, inclusive=True).count() == 4
    assert shortest_routes(it.where("startingAirport = 'E'")).count() == 0
