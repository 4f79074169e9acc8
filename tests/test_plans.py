"""Physical plans: no Python evaluation, and no single-partition step over unreduced rows."""

from __future__ import annotations

import os
import re

import pytest

from farelens import jobs
from farelens.plans import messages as message_plans
from farelens.plans import reports
from farelens.streaming import jobs as stream_jobs

ITINERARY_REPORTS = [
    "mean_seats_to_destination",
    "mean_seats_by_destination_and_date",
    "top_ranked_fares",
    "top_fraction_fares",
    "top_fraction_fares_approx",
    "mean_tax_from_origin",
    "mean_tax_by_origin",
    "busiest_arrival_airport",
    "arrival_airport_counts",
    "night_departures",
    "departures_by_hour",
    "shortest_routes",
    "undirected_route_counts",
    "fare_increases",
    "overpayment_rows",
    "overpayment_summary",
    "basic_economy_share",
    "dearest_observations_by_origin",
    "mean_fare_by_route",
    "fare_summary",
    "airline_segment_counts",
]

# Operators after which rows are already reduced to a bounded or aggregated set.
REDUCING = ("WindowGroupLimit", "HashAggregate", "TakeOrderedAndProject", "LocalLimit", "Scan ExistingRDD")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _check(plan: str) -> None:
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert any(op in below for op in REDUCING), below


@pytest.mark.parametrize("name", ITINERARY_REPORTS)
def test_report_plan(spark, data_dir, name):
    it = jobs._itineraries(spark, os.path.join(data_dir, "sf0.001"))
    _check(_plan(getattr(reports, name)(it)))


@pytest.mark.parametrize("name", ["shortest_routes", "fare_increases", "overpayment_summary"])
def test_report_reads_the_typed_table_once(spark, data_dir, name):
    it = jobs.normalize_itineraries(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(getattr(reports, name)(it))
    assert len(re.findall(r"\*\(\d+\) ColumnarToRow", plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        stream_jobs.route_counts,
        stream_jobs.direct_flights_by_airline,
        stream_jobs.max_price_by_origin,
        stream_jobs.mean_price_by_airline,
        stream_jobs.top_route_per_window,
        stream_jobs.shortest_flights,
    ],
)
def test_stream_job_plan_on_archive(spark, data_dir, job):
    messages = jobs._messages(spark, os.path.join(data_dir, "sf0.001"))
    _check(_plan(job(message_plans.decode_fare_messages(messages))))


def test_scan_prunes_and_pushes(spark, data_dir):
    it = jobs._itineraries(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(reports.mean_tax_from_origin(it))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "EqualTo(startingAirport,LAX)" in scan
    assert "ReadSchema: struct<startingAirport:string,baseFare:string,totalFare:string>" in scan
