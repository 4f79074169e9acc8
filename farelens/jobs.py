"""Runnable jobs over a folder of tables.

Each function takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame; stream jobs run their stream to completion over the folder's
message archive and return what their sink holds.  The session is given UTC
as its time zone and adaptive execution (see :mod:`farelens.config`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.config import apply_job_settings, new_run_dir, results_dir, save_and_reload, settings_under, stream_dir
from farelens.operators.windows import value_histogram
from farelens.plans import fare_model, trips
from farelens.plans import fares as fare_plans
from farelens.plans import itineraries as itin
from farelens.plans import messages as message_plans
from farelens.plans import reports
from farelens.sources.sinks import publish_messages, publish_result, published_documents, write_csv_table, write_table
from farelens.sources.streams import read_csv_stream, read_table_as_stream
from farelens.schemas import MESSAGE_SCHEMA, RAW_ITINERARY_SCHEMA, SCRAPED_FARE_COLUMNS
from farelens.sources.tables import (
    balanced,
    file_version,
    path_exists,
    read_airport_coords,
    read_exact_csv,
    read_fare_log,
    read_fare_messages,
    read_itinerary_rows,
    read_scraped_fares,
    table_path,
)
from farelens.streaming import jobs as stream_jobs
from farelens.streaming import live
from farelens.streaming.alerts import low_fare_alerts, lowest_fares
from farelens.streaming.lateness import late_messages, live_route_counts, repaired, route_count_repairs
from farelens.streaming.sinks import read_written, write_file_stream


def _itineraries(spark: SparkSession, folder: str, require_both: bool = False) -> DataFrame:
    apply_job_settings(spark)
    raw = read_itinerary_rows(spark, table_path(folder, "itinerary_rows"))
    return itin.normalize_itineraries(raw, require_both=require_both)


def _published(df: DataFrame, name: str) -> DataFrame:
    """Replace the named result in the results folder.

    The returned rows come from this run's own copy, which stays readable when
    a later run replaces the published one.
    """
    kept = save_and_reload(df, name)
    publish_result(kept, name, "parquet", results_dir(df.sparkSession))
    return kept


def _coords(spark: SparkSession, folder: str) -> DataFrame:
    return itin.airport_coordinates(read_airport_coords(spark, table_path(folder, "airport_coords")))


def _written_itineraries(spark: SparkSession, folder: str, require_both: bool, path: str | None = None) -> DataFrame:
    """Write the typed itinerary table and read it back.

    ``farelens.itineraries.path`` names the table, which must not exist yet;
    without it each run writes to a folder of its own.
    """
    typed = _itineraries(spark, folder, require_both=require_both)
    path = path or spark.conf.get("farelens.itineraries.path", None) or new_run_dir(spark, "itineraries") + "/typed"
    write_table(typed, path, mode="error")
    return spark.read.parquet(path)


def normalize_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw itinerary text and write the typed table (failing if it exists)."""
    return _written_itineraries(spark, folder, require_both=False)


def normalize_itineraries_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As normalize_itineraries, accepting only durations of the form PT<h>H<m>M."""
    return _written_itineraries(spark, folder, require_both=True)


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """When the next flight leaves if a traveller misses a booked connection, for every connection on sale."""
    return itin.missed_connections(_itineraries(spark, folder))


def import_itinerary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Add itinerary files newly delivered below ``<folder>/itinerary_csv`` to the typed table; returns all of it.

    Every ``.csv`` file is imported once, however often the import runs and
    wherever it is interrupted: the stream's checkpoint knows the files, and
    only complete batches count as part of the table, which is JSON lines.
    """
    apply_job_settings(spark)
    source = f"{folder.rstrip('/')}/itinerary_csv"
    typed = itin.normalize_itineraries(read_csv_stream(spark, source, RAW_ITINERARY_SCHEMA))
    run = stream_dir(spark, "import_itinerary_csv", source)
    write_file_stream(typed, f"{run}/table", f"{run}/checkpoint", available_now=True).awaitTermination()
    return read_written(spark, f"{run}/table", typed.schema)


def itinerary_cell_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw itinerary column: NULL cells and present cells that fail typing."""
    apply_job_settings(spark)
    return itin.itinerary_cell_rejects(read_itinerary_rows(spark, table_path(folder, "itinerary_rows")))


def itinerary_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flight segment of every observation, the twelve lists aligned."""
    return itin.itinerary_segments(_itineraries(spark, folder))


def airport_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """The airport coordinate dimension with numeric latitude and longitude."""
    apply_job_settings(spark)
    return _coords(spark, folder)


def max_fare_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Highest total fare per origin with its coordinates; published under its name."""
    it = _itineraries(spark, folder)
    return _published(reports.max_fare_by_origin(it, _coords(spark, folder)), "max_fare_by_origin")


def mean_seats_to_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seats left per origin for flights to BOS on 2022-04-17; published."""
    report = reports.mean_seats_to_destination(_itineraries(spark, folder))
    return _published(report, "mean_seats_to_destination")


def mean_seats_by_destination_and_date(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seats left per flight date, destination and origin."""
    return reports.mean_seats_by_destination_and_date(_itineraries(spark, folder))


def top_ranked_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The ten dearest distinct route and fare triples, ranked with gaps; published."""
    return _published(reports.top_ranked_fares(_itineraries(spark, folder)), "top_ranked_fares")


def top_fraction_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The dearest tenth of observations by cumulative distribution; published."""
    return _published(reports.top_fraction_fares(_itineraries(spark, folder)), "top_fraction_fares")


def top_fraction_fares_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The dearest tenth of observations with a one-pass approximate cut."""
    return reports.top_fraction_fares_approx(_itineraries(spark, folder))


def mean_tax_from_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of total minus base fare for observations leaving LAX; published."""
    return _published(reports.mean_tax_from_origin(_itineraries(spark, folder)), "mean_tax_from_origin")


def mean_tax_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of total minus base fare for every origin."""
    return reports.mean_tax_by_origin(_itineraries(spark, folder))


def busiest_arrival_airport(spark: SparkSession, folder: str) -> DataFrame:
    """The airport with the most segment arrivals, layovers included; published."""
    return _published(reports.busiest_arrival_airport(_itineraries(spark, folder)), "busiest_arrival_airport")


def arrival_airport_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Segment arrivals per airport, layovers included."""
    return reports.arrival_airport_counts(_itineraries(spark, folder))


def night_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, observations leaving between 00:00 and 04:59 UTC; published."""
    return _published(reports.night_departures(_itineraries(spark, folder)), "night_departures")


def night_departures_before_four(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, observations leaving between 00:00 and 03:59 UTC."""
    return reports.night_departures(_itineraries(spark, folder), hours=(0, 3))


def night_departures_local(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, observations leaving between 00:00 and 04:59 local time."""
    return reports.night_departures(_itineraries(spark, folder), clock="local")


def departures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """First-departure hours per origin, in UTC and local time."""
    return reports.departures_by_hour(_itineraries(spark, folder))


def shortest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected airport pairs within five minutes of the shortest duration; published."""
    return _published(reports.shortest_routes(_itineraries(spark, folder)), "shortest_routes")


def shortest_routes_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """As shortest_routes with the five-minute margin inclusive."""
    return reports.shortest_routes(_itineraries(spark, folder), inclusive=True)


def undirected_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and shortest duration per undirected airport pair."""
    return reports.undirected_route_counts(_itineraries(spark, folder))


def fare_increases(spark: SparkSession, folder: str) -> DataFrame:
    """Fare rises since each itinerary's previous search, largest first; published."""
    rises = _published(reports.fare_increases(_itineraries(spark, folder)), "fare_increases")
    return rises.orderBy(F.desc("priceDiff"))


def fare_changes_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every fare change since each itinerary's previous search, largest first."""
    return reports.fare_increases(_itineraries(spark, folder), increases_only=False)


def overpayment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per observation, the itinerary's moving mean fare and the amount paid above it."""
    return reports.overpayment_rows(_itineraries(spark, folder))


def overpayment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total paid above the four-search moving mean; published."""
    return _published(reports.overpayment_summary(_itineraries(spark, folder)), "overpayment_summary")


def overpayment_vs_prior_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total paid above the mean of the three previous searches."""
    return reports.overpayment_summary(_itineraries(spark, folder), include_current=False)


def basic_economy_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each basic-economy flag value per origin; published."""
    return _published(reports.basic_economy_share(_itineraries(spark, folder)), "basic_economy_share")


def dearest_observations_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation carrying its origin's highest fare."""
    return reports.dearest_observations_by_origin(_itineraries(spark, folder))


def mean_fare_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and lowest, mean and highest fare per directed route."""
    return reports.mean_fare_by_route(_itineraries(spark, folder))


def fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table observation count, lowest fare, exact mean and sum."""
    return reports.fare_summary(_itineraries(spark, folder))


def airline_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Segments flown and distinct itineraries served per airline code."""
    return reports.airline_segment_counts(_itineraries(spark, folder))


def route_fare_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lowest, mean and highest fare per directed route."""
    return reports.route_fare_trend(_itineraries(spark, folder))


def fare_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin, fare rises, falls and unchanged searches and the mean change."""
    return reports.fare_change_summary(_itineraries(spark, folder))

def self_transfer_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest trips on two tickets through a third airport, against the cheapest single ticket."""
    return trips.self_transfer_fares(_itineraries(spark, folder))


def buy_or_wait(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how much waiting for a later search would have saved, per route and lead time."""
    return trips.buy_or_wait(_itineraries(spark, folder))


def round_trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest round trips of two one-way fares on offer the same day."""
    return trips.round_trip_fares(_itineraries(spark, folder))


def predict_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a fare model from the searches before July 2022, store it and predict the fares of later ones."""
    it = _itineraries(spark, folder)
    model = new_run_dir(spark, "fare_model")
    cutoff = F.lit("2022-07-01").cast("date")
    fare_model.learn_fare_model(it.where(F.col("searchDate") < cutoff), model)
    later = fare_model.predict_fares(it.where(F.col("searchDate") >= cutoff), model)
    return later.select("legId", "searchDate", "flightDate", "startingAirport", "destinationAirport", "totalFare", "predictedFare")


# The eleven itinerary reports published by ``run_batch_reports``, with defaults,
# over the itineraries, the histogram of their fares, and the airports.
BATCH_REPORTS = {
    "max_fare_by_origin": lambda it, fares, coords: reports.max_fare_by_origin(it, coords),
    "mean_seats_to_destination": lambda it, fares, coords: reports.mean_seats_to_destination(it),
    "top_ranked_fares": lambda it, fares, coords: reports.top_ranked_fares(it, histogram=fares),
    "top_fraction_fares": lambda it, fares, coords: reports.top_fraction_fares(it, histogram=fares),
    "mean_tax_from_origin": lambda it, fares, coords: reports.mean_tax_from_origin(it),
    "busiest_arrival_airport": lambda it, fares, coords: reports.busiest_arrival_airport(it),
    "night_departures": lambda it, fares, coords: reports.night_departures(it),
    "shortest_routes": lambda it, fares, coords: reports.shortest_routes(it),
    "fare_increases": lambda it, fares, coords: reports.fare_increases(it),
    "overpayment_summary": lambda it, fares, coords: reports.overpayment_summary(it),
    "basic_economy_share": lambda it, fares, coords: reports.basic_economy_share(it),
}


def _batch_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eleven reports over one typed table, which is written once, so the text is parsed a single time.

    The two rankings of fares share one histogram.
    """
    it = _written_itineraries(spark, folder, require_both=False, path=new_run_dir(spark, "itineraries") + "/typed")
    coords = _coords(spark, folder)
    fares = save_and_reload(value_histogram(it, "totalFare"), "histogram")
    return {name: build(it, fares, coords) for name, build in BATCH_REPORTS.items()}


def run_batch_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the itineraries once, then publish all eleven reports.

    Each report is published under its name, replacing earlier output, and
    counted from what was published; a report with no rows is still published.
    """
    base = results_dir(spark)
    counts = []
    for name, report in _batch_reports(spark, folder).items():
        publish_result(report, name, "parquet", base)
        counts.append((name, spark.read.parquet(f"{base}/{name}").count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def publish_report_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every batch report as a collection of documents; returns all documents as the store holds them.

    Settings that start with ``farelens.reports.`` name the store: ``format``,
    ``path`` for file formats, and the format's own options.  Without any it is
    a folder of JSON files among the published results.
    """
    store = settings_under(spark, "farelens.reports.")
    fmt = store.pop("format", "json")
    path = store.pop("path", f"{results_dir(spark)}/collections" if fmt == "json" else None)
    found = None
    for name, report in _batch_reports(spark, folder).items():
        publish_result(report, name, fmt, path, store)
        documents = published_documents(spark, name, fmt, path, store).select(F.lit(name).alias("report"), "document")
        found = documents if found is None else found.union(documents)
    return found


# --- scraped fares -----------------------------------------------------------


def _raw_fares(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_settings(spark)
    return read_scraped_fares(spark, table_path(folder, "scraped_fares"))


def clean_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the scraped fares and write them as a headed CSV, replacing earlier output.

    Keys follow the order of scrape dates, so rows are returned and written by key.
    """
    clean = fare_plans.clean_fares(_raw_fares(spark, folder)).orderBy("key")
    write_csv_table(clean, f"{results_dir(spark)}/clean_fares_csv")
    return clean


def fare_row_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside the rows cleaning drops, with their reason, in their own folder."""
    rejects = fare_plans.fare_row_rejects(_raw_fares(spark, folder))
    return _published(rejects, "fare_row_rejects")


def fare_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per raw fare column, by the cleaning rule."""
    return fare_plans.fare_null_profile(_raw_fares(spark, folder))


def airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the German airport list and write it as a headed CSV, replacing earlier output."""
    airports = save_and_reload(fare_plans.airport_dimension(_raw_fares(spark, folder)), "airports")
    write_csv_table(airports, f"{results_dir(spark)}/airports_csv")
    return airports


def encode_fare_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the scraped fares, encode them as messages and publish them.

    Settings that start with ``farelens.topic.`` name the target: ``format``,
    ``topic``, ``path`` for file formats, and the format's own options.
    Without any, the messages stay in the run's own folder.
    """
    clean = fare_plans.clean_fares(_raw_fares(spark, folder))
    messages = save_and_reload(fare_plans.encode_fare_messages(clean).select("key", "value"), "fare_topic")
    target = settings_under(spark, "farelens.topic.")
    if target:
        fmt, topic, path = target.pop("format", "parquet"), target.pop("topic", "fare-offers"), target.pop("path", None)
        publish_messages(messages, fmt=fmt, topic=topic, path=path, options=target)
    return messages


def scraped_csv_to_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fare feed from the CSV files below ``<folder>/scraped_csv`` to the archive of decoded offers.

    Clean offers become keyed messages of a topic, which a stream reads back
    and archives.  Dropped rows with their reasons and the airport list are
    published beside it.  Each run handles all files in a folder of its own.
    """
    apply_job_settings(spark)
    raw = balanced(read_exact_csv(spark, f"{folder.rstrip('/')}/scraped_csv").select(*SCRAPED_FARE_COLUMNS))
    _published(fare_plans.fare_row_rejects(raw), "fare_row_rejects")
    write_csv_table(fare_plans.airport_dimension(raw), f"{results_dir(spark)}/airports_csv")
    run = new_run_dir(spark, "fare_feed")
    publish_messages(fare_plans.encode_fare_messages(fare_plans.clean_fares(raw)), fmt="parquet", topic="fare-offers", path=f"{run}/topic")
    return archive_topic(spark, f"{run}/topic", run)


def archive_topic(spark: SparkSession, topic: str, run: str) -> DataFrame:
    """Archive a topic's messages below ``run``, each once however often this is called; returns the archive."""
    messages = read_table_as_stream(spark, topic, MESSAGE_SCHEMA)
    offers = message_plans.decode_fare_messages(messages, with_receipt_time=False)
    write_file_stream(offers, f"{run}/archive", f"{run}/checkpoint", available_now=True).awaitTermination()
    return read_written(spark, f"{run}/archive", offers.schema)


# --- fare messages ---------------------------------------------------------------


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_settings(spark)
    return read_fare_messages(spark, table_path(folder, "fare_messages"))


def decode_fare_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed offers with their receipt time from the message log."""
    return message_plans.decode_fare_messages(_messages(spark, folder))


def quarantine_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Copy undecodable messages, unchanged, into their own folder."""
    bad = message_plans.quarantine_malformed_messages(_messages(spark, folder))
    return _published(bad, "quarantined_messages")


def _decoded_archive(spark: SparkSession, folder: str) -> DataFrame:
    return message_plans.decode_fare_messages(_messages(spark, folder))


def route_counts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Route counts over sliding windows for the whole archive, every window."""
    return stream_jobs.route_counts(_decoded_archive(spark, folder))


def direct_flights_by_airline_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Direct offers per airline over sliding windows for the whole archive."""
    return stream_jobs.direct_flights_by_airline(_decoded_archive(spark, folder))


def max_price_by_origin_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Highest price per departure airport and 30 s window for the whole archive."""
    return stream_jobs.max_price_by_origin(_decoded_archive(spark, folder))


def mean_price_by_airline_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per airline and 30 s window for the whole archive."""
    return stream_jobs.mean_price_by_airline(_decoded_archive(spark, folder))


# --- stream jobs ---------------------------------------------------------------------
#
# A job reads the folder's message archive or another configured source.  Output
# and checkpoint stay where they are, so a later call takes only what is new; see
# :mod:`farelens.streaming.live` for the settings.


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: offers per route over 30 s windows sliding by 5 s, to JSON and the console."""
    return live.finish(live.LIVE_JOBS["route_counts"](spark, folder))


def direct_flights_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: direct offers per airline over 30 s windows sliding by 10 s."""
    return live.finish(live.LIVE_JOBS["direct_flights_by_airline"](spark, folder))


def max_price_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: highest price per departure airport over 30 s tumbling windows."""
    return live.finish(live.LIVE_JOBS["max_price_by_origin"](spark, folder))


def mean_price_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: mean price per airline over 30 s tumbling windows."""
    return live.finish(live.LIVE_JOBS["mean_price_by_airline"](spark, folder))


def top_route_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: the busiest route of each sliding window."""
    return live.finish(live.start_windowed(spark, folder, "top_route_per_window", stream_jobs.top_route_per_window, console=False))


def top_direct_airline_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: the airline with the most direct offers in each window."""
    job = live.start_windowed(spark, folder, "top_direct_airline_per_window", stream_jobs.top_direct_airline_per_window, console=False)
    return live.finish(job)


def archive_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message of the stream and append it to a JSON archive."""
    return live.finish(live.start_archive(spark, folder))


def shortest_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the five shortest distinct offers of the stream, refreshed every trigger."""
    return live.finish(live.start_shortest(spark, folder))


def run_stream_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run all six live jobs side by side; one row per job with the number of rows in its output."""
    return live.run_side_by_side(spark, folder)


def new_low_fare_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: offers cheaper than every scraped fare of the same route and lead time, with airport names."""
    known = save_and_reload(lowest_fares(_raw_fares(spark, folder)), "lowest_fares")
    alerts = low_fare_alerts(live.message_stream(spark, folder), known)
    return live.finish(live.start_appending(spark, folder, "new_low_fare_alerts", alerts))


def live_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Stream: a board of the latest and the previous price per route, airline and lead time."""
    return live.finish(live.start_board(spark, folder)).drop("previous_timestamp")


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the route-count windows would drop as late, replaying the log in order."""
    return late_messages(_messages(spark, folder))


def repair_live_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the published live route counts for late messages; returns the corrected windows and routes.

    The counts are published beside the job's other lasting outputs, at first
    as the live job left them.  Repairs hold whole counts, so running this
    again changes nothing.
    """
    apply_job_settings(spark)
    source = table_path(folder, "fare_log")
    messages = read_fare_log(spark, source)
    repairs = save_and_reload(route_count_repairs(messages), "repairs")
    store = stream_dir(spark, "repaired_route_counts", f"{source}|{file_version(spark, source)}")
    published = f"{store}/route_counts"
    counts = spark.read.parquet(published) if path_exists(spark, published) else live_route_counts(messages)
    publish_result(save_and_reload(repaired(counts, repairs), "repaired"), "route_counts", "parquet", store)
    return repairs
