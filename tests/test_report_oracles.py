"""Each itinerary report equals its reference SQL, on regular and on odd tables."""

from __future__ import annotations

import os

import pytest

from farelens import jobs
from farelens.plans import report_sql as sql
from farelens.plans import trip_sql
from tests.compare import assert_same

CASES = {
    "normalize_itineraries": (jobs.normalize_itineraries, sql.NORMALIZE_ITINERARIES_SQL),
    "normalize_itineraries_strict": (
        jobs.normalize_itineraries_strict,
        sql.NORMALIZE_ITINERARIES_STRICT_SQL,
    ),
    "itinerary_cell_rejects": (jobs.itinerary_cell_rejects, sql.ITINERARY_CELL_REJECTS_SQL),
    "itinerary_segments": (jobs.itinerary_segments, sql.ITINERARY_SEGMENTS_SQL),
    "airport_coordinates": (jobs.airport_coordinates, sql.AIRPORT_COORDINATES_SQL),
    "max_fare_by_origin": (jobs.max_fare_by_origin, sql.MAX_FARE_BY_ORIGIN_SQL),
    "mean_seats_to_destination": (jobs.mean_seats_to_destination, sql.MEAN_SEATS_TO_DESTINATION_SQL),
    "mean_seats_by_destination_and_date": (
        jobs.mean_seats_by_destination_and_date,
        sql.MEAN_SEATS_BY_DESTINATION_AND_DATE_SQL,
    ),
    "top_ranked_fares": (jobs.top_ranked_fares, sql.TOP_RANKED_FARES_SQL),
    "top_fraction_fares": (jobs.top_fraction_fares, sql.TOP_FRACTION_FARES_SQL),
    "mean_tax_from_origin": (jobs.mean_tax_from_origin, sql.MEAN_TAX_FROM_ORIGIN_SQL),
    "mean_tax_by_origin": (jobs.mean_tax_by_origin, sql.MEAN_TAX_BY_ORIGIN_SQL),
    "busiest_arrival_airport": (jobs.busiest_arrival_airport, sql.BUSIEST_ARRIVAL_AIRPORT_SQL),
    "arrival_airport_counts": (jobs.arrival_airport_counts, sql.ARRIVAL_AIRPORT_COUNTS_SQL),
    "night_departures": (jobs.night_departures, sql.NIGHT_DEPARTURES_SQL),
    "night_departures_before_four": (
        jobs.night_departures_before_four,
        sql.NIGHT_DEPARTURES_BEFORE_FOUR_SQL,
    ),
    "night_departures_local": (jobs.night_departures_local, sql.NIGHT_DEPARTURES_LOCAL_SQL),
    "departures_by_hour": (jobs.departures_by_hour, sql.DEPARTURES_BY_HOUR_SQL),
    "shortest_routes": (jobs.shortest_routes, sql.SHORTEST_ROUTES_SQL),
    "shortest_routes_inclusive": (jobs.shortest_routes_inclusive, sql.SHORTEST_ROUTES_INCLUSIVE_SQL),
    "undirected_route_counts": (jobs.undirected_route_counts, sql.UNDIRECTED_ROUTE_COUNTS_SQL),
    "fare_increases": (jobs.fare_increases, sql.FARE_INCREASES_SQL),
    "fare_changes_all": (jobs.fare_changes_all, sql.FARE_CHANGES_ALL_SQL),
    "overpayment_rows": (jobs.overpayment_rows, sql.OVERPAYMENT_ROWS_SQL),
    "overpayment_summary": (jobs.overpayment_summary, sql.OVERPAYMENT_SUMMARY_SQL),
    "overpayment_vs_prior_searches": (
        jobs.overpayment_vs_prior_searches,
        sql.OVERPAYMENT_VS_PRIOR_SEARCHES_SQL,
    ),
    "basic_economy_share": (jobs.basic_economy_share, sql.BASIC_ECONOMY_SHARE_SQL),
    "dearest_observations_by_origin": (
        jobs.dearest_observations_by_origin,
        sql.DEAREST_OBSERVATIONS_BY_ORIGIN_SQL,
    ),
    "mean_fare_by_route": (jobs.mean_fare_by_route, sql.MEAN_FARE_BY_ROUTE_SQL),
    "fare_summary": (jobs.fare_summary, sql.FARE_SUMMARY_SQL),
    "airline_segment_counts": (jobs.airline_segment_counts, sql.AIRLINE_SEGMENT_COUNTS_SQL),
    "route_fare_trend": (jobs.route_fare_trend, sql.ROUTE_FARE_TREND_SQL),
    "self_transfer_fares": (jobs.self_transfer_fares, trip_sql.SELF_TRANSFER_FARES_SQL),
    "buy_or_wait": (jobs.buy_or_wait, trip_sql.BUY_OR_WAIT_SQL),
    "round_trip_fares": (jobs.round_trip_fares, trip_sql.ROUND_TRIP_FARES_SQL),
    "missed_connections": (jobs.missed_connections, trip_sql.MISSED_CONNECTIONS_SQL),
    "fare_change_summary": (jobs.fare_change_summary, sql.FARE_CHANGE_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, name, folder):
    job, query = CASES[name]
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), tables, query)


@pytest.mark.parametrize(
    "name", ["fare_increases", "fare_changes_all", "overpayment_rows", "overpayment_vs_prior_searches"]
)
def test_history_reports_with_many_copies(spark, data_dir, name, tmp_path):
    """Every observation seven times, more often than the reports look back."""
    job, query = CASES[name]
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "itinerary_rows.parquet"))
    copies = source.crossJoin(spark.range(7)).drop("id").coalesce(1)
    copies.write.parquet(str(tmp_path / "copies"))
    (part,) = (tmp_path / "copies").glob("*.parquet")
    part.rename(tmp_path / "itinerary_rows.parquet")
    assert_same(job(spark, str(tmp_path)), str(tmp_path), query)
