"""Trips of several tickets, waiting and predicted fares on small made-up observations."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import random

import pytest
from pyspark.sql import functions as F

from farelens import jobs
from farelens.plans import fare_model, trips

DAY = dt.date(2022, 5, 1)
SCHEMA = (
    "legId string, searchDate date, flightDate date, startingAirport string, destinationAirport string, totalFare decimal(12,2),"
    "segmentsDepartureTimeRaw array<timestamp>, segmentsArrivalTimeRaw array<timestamp>"
)


def _ticket(start, end, fare, leaves=0.0, arrives=0.0, search=0, flight=10, leg="x"):
    """A ticket with times in hours after midnight of the flight day."""
    at = lambda hours: [dt.datetime(2022, 5, 1) + dt.timedelta(days=flight, hours=hours)]
    day = lambda days: None if days is None else DAY + dt.timedelta(days=days)
    return leg, day(search), day(flight), start, end, None if fare is None else decimal.Decimal(fare), at(leaves), at(arrives)


def _transfers(spark, tickets):
    found = trips.self_transfer_fares(spark.createDataFrame(tickets, SCHEMA)).collect()
    return {(x.startingAirport, x.destinationAirport): (x.viaAirport, float(x.transferFare), x.saving and float(x.saving)) for x in found}


@pytest.mark.parametrize(("wait", "found"), [(1.999, False), (2, True), (13, True), (24, True), (24.001, False)])
def test_a_transfer_waits_two_to_twenty_four_hours(spark, wait, found):
    for arrives in (1, 9, 22, 23.5):
        pair = [_ticket("A", "B", 100, 0, arrives), _ticket("B", "C", 50, arrives + wait, 99)]
        assert _transfers(spark, pair) == ({("A", "C"): ("B", 150.0, None)} if found else {})


def test_transfers_take_the_cheapest_way_and_no_round_trip(spark):
    tickets = [
        _ticket("A", "B", 100, 0, 2), _ticket("A", "B", 90, 0, 2), _ticket("A", "B", 90, 0, 2),
        _ticket("B", "C", 50, 5, 7), _ticket("B", "C", 45, 6, 8), _ticket("B", "C", 1, 40, 42),
        _ticket("A", "D", 35, 0, 2), _ticket("D", "C", 100, 6, 8),
        _ticket("B", "A", 5, 6, 8), _ticket("B", "B", 1, 6, 8), _ticket("A", "C", 130, 0, 9), _ticket("A", "C", 140, None or 0, 9),
        _ticket("B", "E", 5, 6, 8, search=1), _ticket(None, "B", 1, 0, 2), _ticket("B", None, 1, 6, 8), _ticket("B", "F", None, 6, 8),
    ]
    assert _transfers(spark, tickets) == {("A", "C"): ("B", 135.0, -5.0)}


def test_pairs_of_tickets_are_reduced_without_sorting_them(spark):
    found = trips.self_transfer_fares(spark.createDataFrame([_ticket("A", "B", 1)], SCHEMA))
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    pairs = next(i for i, line in enumerate(plan) if "Join" in line and "opens" in line)
    nearest = next(line for line in reversed(plan[:pairs]) if "Aggregate" in line)
    assert "HashAggregate" in nearest and "partial_min" in nearest


def test_transfers_match_a_plain_search(spark):
    """Made-up tickets, many at the same distance, against every pair of them."""
    rng = random.Random(3)
    tickets = []
    for _ in range(400):
        start, end = rng.sample("ABCDE", 2)
        leaves = rng.randrange(0, 120)
        tickets.append(_ticket(start, end, rng.randrange(20, 60), leaves, leaves + rng.randrange(1, 9)))
    best = {}
    for a in tickets:
        for b in tickets:
            if a[4] == b[3] and a[3] != b[4] and 2 <= (b[6][0] - a[7][0]).total_seconds() / 3600 <= 24:
                best[a[3], b[4]] = min(best.get((a[3], b[4]), (999, "")), (float(a[5] + b[5]), a[4]))
    assert {route: (fare, via) for route, (via, fare, _) in _transfers(spark, tickets).items()} == best


def test_arrivals_are_not_listed_for_every_end(spark):
    """What an arrival is joined with is ordered before, so the joined rows are only summed up."""
    plan = trips.self_transfer_fares(spark.createDataFrame([_ticket("A", "B", 100, 0, 2)], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    lines = plan.splitlines()
    windows = [k for k, line in enumerate(lines) if line.lstrip(" :+-").startswith("Window")]
    assert windows
    for k in windows:
        below = itertools.takewhile(lambda line, top=depth(lines[k]): depth(line) > top, lines[k + 1 :])
        assert not [line for line in below if "Join" in line]


def test_one_busy_route_and_time(spark):
    """Ten thousand equal observations of one ticket are one ticket."""
    busy = spark.createDataFrame([_ticket("A", "B", 100, 0, 2)], SCHEMA).crossJoin(spark.range(10_000)).drop("id")
    rest = spark.createDataFrame([_ticket("B", "C", 50, 5, 7)], SCHEMA)
    assert [x.transferFare for x in trips.self_transfer_fares(busy.union(rest)).collect()] == [150]


def test_waiting_compares_with_any_later_search(spark):
    offers = [(0, 100), (0, 120), (1, 80), (1, 80), (2, 90), (4, 200), (10, 95), (11, 1)]
    rows = [_ticket("A", "B", fare, search=search, leg="one") for search, fare in offers]
    rows += [_ticket("A", "B", 10, search=3, leg="two"), _ticket("A", "B", None, search=5, leg="one"), _ticket("A", "B", 7, search=None, leg="one")]
    found = {x.days_ahead: (x.offers, x.cheaper_later, x.mean_saving) for x in trips.buy_or_wait(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {10: (1, 1, 20.0), 9: (1, 0, -10.0), 8: (1, 0, -5.0), 6: (1, 1, 105.0)}


def test_round_trips_of_two_to_fourteen_days(spark):
    rows = [_ticket("A", "B", 100, flight=10), _ticket("A", "B", 90, flight=10), *(_ticket("B", "A", 50 - day, flight=10 + day) for day in (1, 2, 14, 15))]
    rows += [_ticket("B", "A", 36, flight=20), _ticket("B", "A", 1, flight=14, search=1)]
    found = trips.round_trip_fares(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(x.startingAirport, x.returnDate, x.roundTripFare) for x in found] == [("A", DAY + dt.timedelta(days=20), 126)]


def test_predictions_beat_the_mean_by_a_fifth(spark, small_tables):
    found = jobs.predict_fares(spark, small_tables)
    it = jobs._itineraries(spark, small_tables)
    past = it.where("searchDate < '2022-07-01'").agg(F.avg("totalFare").cast("double")).first()[0]
    error = lambda x: F.avg(F.abs(F.col("totalFare").cast("double") - x))
    ours, plain, least, unknown = found.agg(error(F.col("predictedFare")), error(F.lit(past)), F.min("predictedFare"), F.count_if(F.col("predictedFare").isNull())).first()
    assert ours <= 0.8 * plain and least > 0 and unknown == 0
    assert found.count() == it.where("searchDate >= '2022-07-01'").count()


def test_a_stored_model_scores_without_fares(spark, small_tables, tmp_path):
    """The same rows get the same predictions from the stored model when their fares are gone or doubled."""
    it = jobs._itineraries(spark, small_tables)
    path = str(tmp_path / "model")
    fare_model.learn_fare_model(it.where("searchDate < '2022-07-01'"), path)
    later = it.where("searchDate >= '2022-07-01'")
    plain = lambda rows: sorted(tuple(x) for x in fare_model.predict_fares(rows, path).select("legId", F.hash("segmentsDepartureTimeRaw", "searchDate"), "predictedFare").collect())
    blind = later.withColumn("totalFare", F.lit(None).cast("decimal(12,2)")).withColumn("baseFare", F.lit(1).cast("decimal(12,2)"))
    assert plain(later) == plain(blind)


def test_nothing_to_learn_from(spark, small_tables, tmp_path):
    it = jobs._itineraries(spark, small_tables).limit(5)
    fare_model.learn_fare_model(it.where("false"), str(tmp_path))
    assert fare_model.predict_fares(it, str(tmp_path)).where("predictedFare > 0").count() == 5
