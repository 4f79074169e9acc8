"""Live jobs over the fare topic: where they read and write, how they start, stop and resume.

A live job has a lasting output and a checkpoint, so a later start takes only
what is new.  Session settings say where from and where to:

``farelens.messages.format`` and ``.<option>``
    The source, for example ``kafka`` and its options; else the folder's own messages.
``farelens.streams.dir``
    The folder of outputs and checkpoints; else the shared folder.
``farelens.streams.<job>.format``, ``.path`` and ``.<option>``
    One job's target, a file format and a folder; else JSON in its own folder.
``farelens.streams.keep.running``
    ``true``: run until stopped; else end once caught up.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.config import apply_job_settings, settings_under, stream_dir
from farelens.plans.messages import decode_fare_messages
from farelens.schemas import FARE_LOG_SCHEMA
from farelens.sources.streams import read_message_stream, read_table_as_stream
from farelens.sources.tables import file_version, table_path
from farelens.streaming import jobs
from farelens.streaming.board import price_board
from farelens.streaming.sinks import fan_out_stream, latest_table, read_written, running_table, running_top_k, write_file_stream
from farelens.streaming.windows import RECEIPT_TIME

log = logging.getLogger(__name__)


class Running(NamedTuple):
    """A started job: its query, and a function that reads all that it has written."""

    query: StreamingQuery
    output: Callable[[], DataFrame]


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The configured source of fare messages, or the folder's own."""
    apply_job_settings(spark)
    source = settings_under(spark, "farelens.messages.")
    return read_message_stream(spark, fmt=source.pop("format", "parquet"), path=table_path(folder, "fare_messages"), options=source)


def catches_up(spark: SparkSession) -> bool:
    """Whether jobs end once caught up."""
    return spark.conf.get("farelens.streams.keep.running", "false").lower() != "true"


class Target(NamedTuple):
    """Format, folder and options of a job's output, and the folder of its checkpoint."""

    fmt: str
    path: str
    options: dict[str, str]
    checkpoint: str


def target_of(spark: SparkSession, job: str, source: str) -> Target:
    """Where ``job`` writes what it makes of ``source``.

    A single file that was replaced counts as another source, so its rows are
    never mixed with those of the file before it.
    """
    options = settings_under(spark, f"farelens.streams.{job}.")
    fmt, path = options.pop("format", "json"), options.pop("path", None)
    run = stream_dir(spark, job, "|".join([source, file_version(spark, source), path or ""]))
    return Target(fmt, path or f"{run}/out", options, f"{run}/checkpoint")


def start_windowed(spark: SparkSession, folder: str, name: str, build: Callable[[DataFrame], DataFrame],
                   console: bool = True) -> Running:
    """Start a windowed job: each window is written once, when it closes."""
    result = build(decode_fare_messages(message_stream(spark, folder)))
    to = target_of(spark, name, table_path(folder, "fare_messages"))
    query = fan_out_stream(result, to.path, to.checkpoint, console=console, available_now=catches_up(spark), fmt=to.fmt, options=to.options)
    return Running(query, lambda: read_written(spark, to.path, result.schema, to.fmt, to.options))


def start_appending(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> Running:
    """Start a job that appends rows as they come."""
    to = target_of(spark, name, table_path(folder, "fare_messages"))
    query = write_file_stream(rows, to.path, to.checkpoint, fmt=to.fmt, available_now=catches_up(spark), options=to.options)
    return Running(query, lambda: read_written(spark, to.path, rows.schema, to.fmt, to.options))


def start_archive(spark: SparkSession, folder: str) -> Running:
    """Start the archive of all decoded messages."""
    return start_appending(spark, folder, "archive_fares", decode_fare_messages(message_stream(spark, folder), with_receipt_time=False))


def start_shortest(spark: SparkSession, folder: str) -> Running:
    """Start the running top five of the shortest offers; each trigger stores them anew, as Parquet."""
    fares = decode_fare_messages(message_stream(spark, folder)).drop(RECEIPT_TIME)
    to = target_of(spark, "shortest_flights", table_path(folder, "fare_messages"))
    query = running_top_k(fares, lambda batch: jobs.shortest_flights(batch, 5), to.path, to.checkpoint, available_now=catches_up(spark))
    columns = [*jobs.SHORTEST_ORDER[1:], "min_flight_duration"]

    def output() -> DataFrame:
        best = latest_table(spark, to.path)
        if best is None:
            return spark.createDataFrame([], jobs.shortest_flights(spark.createDataFrame([], fares.schema)).select(*columns).schema)
        return best.select(*columns)

    return Running(query, output)


def start_board(spark: SparkSession, folder: str) -> Running:
    """Start the board of current prices over the folder's log of several partitions."""
    apply_job_settings(spark)
    source = table_path(folder, "fare_log")
    offers = decode_fare_messages(read_table_as_stream(spark, source, FARE_LOG_SCHEMA))
    to = target_of(spark, "live_price_board", source)
    query = running_table(offers, price_board, to.path, to.checkpoint, available_now=catches_up(spark))

    def output() -> DataFrame:
        board = latest_table(spark, to.path)
        return price_board(spark.createDataFrame([], offers.schema)) if board is None else board

    return Running(query, output)


LIVE_JOBS: dict[str, Callable[[SparkSession, str], Running]] = {
    "archive_fares": start_archive,
    "route_counts": lambda spark, folder: start_windowed(spark, folder, "route_counts", jobs.route_counts),
    "direct_flights_by_airline": lambda spark, folder: start_windowed(spark, folder, "direct_flights_by_airline", jobs.direct_flights_by_airline),
    "max_price_by_origin": lambda spark, folder: start_windowed(spark, folder, "max_price_by_origin", jobs.max_price_by_origin),
    "mean_price_by_airline": lambda spark, folder: start_windowed(spark, folder, "mean_price_by_airline", jobs.mean_price_by_airline),
    "shortest_flights": start_shortest,
}
"""The jobs that run side by side on the fare topic."""


def finish(job: Running) -> DataFrame:
    """Wait until a job has ended, by itself or stopped, and return its whole output; raises what made it fail."""
    job.query.awaitTermination()
    return job.output()


def run_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Run all live jobs at once and return ``job, rows``: the rows that each one's output holds at the end.

    A job that fails, at its start or later, is logged and leaves the others
    running; what it wrote before counts.  The next run resumes it.
    """
    started: dict[str, Running] = {}
    for name, start in LIVE_JOBS.items():
        try:
            started[name] = start(spark, folder)
        except Exception:  # one job's settings or target must not keep the others from running
            log.exception("live job %s did not start", name)
    counts = []
    for name in LIVE_JOBS:
        rows = 0
        if name in started:
            try:
                started[name].query.awaitTermination()
            except StreamingQueryException:
                log.exception("live job %s failed", name)
            try:
                rows = started[name].output().count()
            except Exception:
                log.exception("the output of live job %s can't be read", name)
        counts.append((name, rows))
    return spark.createDataFrame(counts, "job string, rows bigint")
