"""The fare stream jobs: windowed counts and prices, window leaders, a running top five.

Every job takes decoded fares (``decode_fare_messages``) as a streaming or a
batch frame.  On a stream, windows follow receipt time with one second of
allowed lateness and are emitted once, in append mode, when they close; on a
batch frame (a backfill over the archive) no row is late and every window is
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.numbers import exact_mean
from farelens.functions.time import seconds_between
from farelens.schemas import FARE_PAYLOAD_COLUMNS
from farelens.streaming.windows import (
    bound_lateness,
    flatten_window,
    sliding_aggregate,
    tumbling_aggregate,
    window_leader,
)

ALLOWED_LATENESS = "1 second"


def route_counts_windows(fares: DataFrame, size: int = 30, slide: int = 5,
                         delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Offers per directed route and sliding window, with the ``window`` struct kept."""
    return sliding_aggregate(
        bound_lateness(fares, delay),
        ["departure_code", "arrival_code"],
        [F.count("departure_code").alias("count")],
        size,
        slide,
    )


def route_counts(fares: DataFrame, size: int = 30, slide: int = 5,
                 delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Offers per directed route over sliding windows.

    The count is of non-NULL ``departure_code``, so undecodable messages form
    a NULL route with count 0.
    """
    return flatten_window(route_counts_windows(fares, size, slide, delay))


def direct_flights_windows(fares: DataFrame, size: int = 30, slide: int = 10,
                           delay: str = ALLOWED_LATENESS) -> DataFrame:
    direct = fares.where(F.col("stops") == 0)
    return sliding_aggregate(
        bound_lateness(direct, delay),
        ["airline"],
        [F.count(F.lit(1)).alias("direct_flights")],
        size,
        slide,
    )


def direct_flights_by_airline(fares: DataFrame, size: int = 30, slide: int = 10,
                              delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Offers with zero stops per airline over sliding windows.

    Only direct offers reach the watermark, so windows close on the event
    time of direct offers.
    """
    return flatten_window(direct_flights_windows(fares, size, slide, delay))


def max_price_by_origin(fares: DataFrame, size: int = 30, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Highest offered price per departure airport over tumbling windows."""
    return flatten_window(
        tumbling_aggregate(
            bound_lateness(fares, delay), ["departure_code"], [F.max("price").alias("max_price")], size
        )
    )


def mean_price_by_airline(fares: DataFrame, size: int = 30, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Mean offered price per airline over tumbling windows, rounded half up to cents."""
    return flatten_window(
        tumbling_aggregate(
            bound_lateness(fares, delay),
            ["airline"],
            [exact_mean("price", 2).cast("double").alias("avg_price")],
            size,
        )
    )


def top_route_per_window(fares: DataFrame, size: int = 30, slide: int = 5,
                         delay: str = ALLOWED_LATENESS) -> DataFrame:
    """The busiest directed route of each sliding window (ties: smaller codes, NULL first)."""
    counts = route_counts_windows(fares, size, slide, delay)
    return flatten_window(window_leader(counts, ["departure_code", "arrival_code"], "count"))


def top_direct_airline_per_window(fares: DataFrame, size: int = 30, slide: int = 10,
                                  delay: str = ALLOWED_LATENESS) -> DataFrame:
    """The airline with the most direct offers in each sliding window (ties: smaller name)."""
    counts = direct_flights_windows(fares, size, slide, delay)
    return flatten_window(window_leader(counts, ["airline"], "direct_flights"))


# Tie-break order of the running top five: duration, then all nine fields.
SHORTEST_ORDER = ["min_flight_duration"] + FARE_PAYLOAD_COLUMNS


def shortest_flights(fares: DataFrame, k: int = 5) -> DataFrame:
    """The k shortest distinct offers of a batch of fares, ties broken by the nine fields.

    The k-th smallest distinct duration bounds every answer row, so only
    offers at or below it are deduplicated and sorted; copies of one offer
    collapse in a partial aggregate before any shuffle.
    """
    offers = fares.select(
        *FARE_PAYLOAD_COLUMNS,
        seconds_between("departure", "arrival").alias("min_flight_duration"),
    ).where(F.col("min_flight_duration").isNotNull())
    kth = (
        offers.select("min_flight_duration")
        .distinct()
        .orderBy("min_flight_duration")
        .limit(k)
        .select(F.max("min_flight_duration"))
        .scalar()
    )
    candidates = offers.where(F.col("min_flight_duration") <= kth).distinct()
    order = [F.col(c).asc_nulls_first() for c in SHORTEST_ORDER]
    return candidates.orderBy(*order).limit(k)
