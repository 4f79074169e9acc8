"""Preparation of the itinerary feed: typing, validation and flattening.

``normalize_itineraries`` is one projection over the raw text, with no
shuffle, so it streams at scan speed and Catalyst prunes every column a
report does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.durations import duration_minutes
from farelens.functions.lists import split_integers, split_items, split_strings, split_timestamps
from farelens.functions.numbers import parse_decimal, parse_double, parse_integer
from farelens.functions.text import parse_flag, parse_iso_date
from farelens.functions.time import local_wall_clock
from farelens.schemas import (
    EPOCH_LIST_COLUMNS,
    INT_LIST_COLUMNS,
    ITINERARY_COLUMNS,
    MONEY,
    STRING_LIST_COLUMNS,
    TIMESTAMP_LIST_COLUMNS,
)

_DATE_COLUMNS = ["searchDate", "flightDate"]
_FLAG_COLUMNS = ["isBasicEconomy", "isRefundable", "isNonStop"]
_INT_COLUMNS = ["elapsedDays", "seatsRemaining", "totalTravelDistance"]
_MONEY_COLUMNS = ["baseFare", "totalFare"]
_TEXT_COLUMNS = ["legId", "startingAirport", "destinationAirport", "fareBasisCode"]


def typed_cell(name: str, require_both: bool = False) -> Column:
    """The typed value of one raw itinerary column (before renaming)."""
    c = F.col(name)
    if name in _DATE_COLUMNS:
        return parse_iso_date(c)
    if name in _FLAG_COLUMNS:
        return parse_flag(c)
    if name in _INT_COLUMNS:
        return parse_integer(c, "int")
    if name in _MONEY_COLUMNS:
        return parse_decimal(c, MONEY.simpleString())
    if name == "travelDuration":
        return duration_minutes(c, require_both=require_both)
    if name in EPOCH_LIST_COLUMNS:
        return split_integers(c, "bigint")
    if name in INT_LIST_COLUMNS:
        return split_integers(c, "int")
    if name in TIMESTAMP_LIST_COLUMNS:
        return split_timestamps(c)
    if name in STRING_LIST_COLUMNS:
        return split_strings(c)
    return c


def normalize_itineraries(raw: DataFrame, require_both: bool = False) -> DataFrame:
    """Type the 27 raw text columns of itinerary observations.

    Scalars become dates, booleans, ints and decimal(12,2) money; the twelve
    ``||`` lists become parallel arrays; ``travelDuration`` is replaced by
    ``travelDurationMinutes``; ``departureLocal`` is the first departure's
    local wall clock with the offset dropped.  Invalid cells become NULL and
    no row is dropped.  ``require_both=True`` accepts only durations stating
    both hours and minutes (``PT<h>H<m>M``).
    """
    out = []
    for name in ITINERARY_COLUMNS:
        alias = "travelDurationMinutes" if name == "travelDuration" else name
        out.append(typed_cell(name, require_both).alias(alias))
    first_departure = F.get(split_items("segmentsDepartureTimeRaw"), 0)
    out.append(local_wall_clock(first_departure).alias("departureLocal"))
    return raw.select(*out)


def _invalid(name: str) -> Column:
    """True when a present cell fails its typing."""
    typed = typed_cell(name)
    c = F.col(name)
    if name in _TEXT_COLUMNS or name in STRING_LIST_COLUMNS:
        return F.lit(False)
    if name in EPOCH_LIST_COLUMNS + INT_LIST_COLUMNS + TIMESTAMP_LIST_COLUMNS:
        return c.isNotNull() & F.exists(typed, lambda x: x.isNull())
    return c.isNotNull() & typed.isNull()


def itinerary_cell_rejects(raw: DataFrame) -> DataFrame:
    """Per raw column: NULL cells, and present cells that fail typing, in one pass.

    A list column is invalid when any item fails (string lists never do).  The
    27 pairs of counters are one aggregate with partial aggregation; the
    result is unrolled into 27 rows.
    """
    aggs = []
    for i, name in enumerate(ITINERARY_COLUMNS):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(_invalid(name)).alias(f"v{i}"))
    counts = raw.agg(*aggs)
    stack = ", ".join(f"'{name}', n{i}, v{i}" for i, name in enumerate(ITINERARY_COLUMNS))
    return counts.selectExpr(
        f"stack({len(ITINERARY_COLUMNS)}, {stack}) as (column_name, null_cells, invalid_cells)"
    )


# Segment arrays and the names of their per-segment columns.
SEGMENT_FIELDS = [
    ("segmentsDepartureTimeEpochSeconds", "departure_epoch"),
    ("segmentsArrivalTimeEpochSeconds", "arrival_epoch"),
    ("segmentsDepartureTimeRaw", "departure_time"),
    ("segmentsArrivalTimeRaw", "arrival_time"),
    ("segmentsDepartureAirportCode", "departure_airport"),
    ("segmentsArrivalAirportCode", "arrival_airport"),
    ("segmentsAirlineName", "airline_name"),
    ("segmentsAirlineCode", "airline_code"),
    ("segmentsEquipmentDescription", "equipment"),
    ("segmentsCabinCode", "cabin_code"),
    ("segmentsDurationInSeconds", "duration_seconds"),
    ("segmentsDistance", "distance"),
]


def itinerary_segments(it: DataFrame) -> DataFrame:
    """One row per flight segment, aligning the twelve parallel segment arrays.

    An observation yields as many rows as its longest array (a NULL array
    counts 0); shorter or NULL arrays give NULL in the extra rows.
    """
    longest = F.greatest(*[F.coalesce(F.size(a), F.lit(0)) for a, _ in SEGMENT_FIELDS])
    indexed = it.select(
        "legId",
        "searchDate",
        *[a for a, _ in SEGMENT_FIELDS],
        F.explode(F.when(longest > 0, F.sequence(F.lit(0), longest - 1))).alias("segment_index"),
    )
    return indexed.select(
        "legId",
        "searchDate",
        "segment_index",
        *[F.get(F.col(a), F.col("segment_index")).alias(n) for a, n in SEGMENT_FIELDS],
    )


def missed_connections(it: DataFrame) -> DataFrame:
    """When the next flight to the same airport leaves, for every connection on sale.

    One row per distinct connection.  ``next_departure`` is the first departure
    after the booked one among all observed segments between the two airports,
    NULL when there is none; ``extra_wait_minutes`` is the time until then.

    Consecutive segments are read from one observation's lists, without a join.
    The next departure comes from each airport pair's distinct departure
    times, so a busy pair has a row per time, however often it is observed.
    """
    segments = itinerary_segments(it).select("departure_airport", "arrival_airport", "departure_time")
    flown = segments.where("departure_airport is not null and arrival_airport is not null and departure_time is not null")
    onward = Window.partitionBy("departure_airport", "arrival_airport").orderBy("departure_time")
    times = flown.distinct().select(
        F.col("departure_airport").alias("airport"), F.col("arrival_airport").alias("next_airport"), "departure_time",
        F.lead("departure_time").over(onward).alias("next_departure"),
    )
    changes = F.sequence(F.lit(1), F.size("segmentsDepartureTimeRaw") - 1)
    second = it.select("*", F.explode(F.when(F.size("segmentsDepartureTimeRaw") > 1, changes)).alias("n"))
    connections = second.select(
        "legId",
        F.get("segmentsArrivalAirportCode", F.col("n") - 1).alias("airport"),
        F.get("segmentsArrivalAirportCode", F.col("n")).alias("next_airport"),
        F.get("segmentsArrivalTimeRaw", F.col("n") - 1).alias("arrival_time"),
        F.get("segmentsDepartureTimeRaw", F.col("n")).alias("departure_time"),
        F.get("segmentsDepartureAirportCode", F.col("n")).alias("leaves_from"),
    ).where("airport = leaves_from and arrival_time is not null")
    wait = F.floor((F.unix_micros("next_departure") - F.unix_micros("departure_time")) / 60_000_000)
    return connections.drop("leaves_from").distinct().join(times, ["airport", "next_airport", "departure_time"]).select(
        "legId", "airport", "next_airport", "arrival_time", "departure_time", "next_departure", wait.alias("extra_wait_minutes")
    )


def airport_coordinates(raw: DataFrame) -> DataFrame:
    """Airport coordinate dimension: code as given, lat and long as doubles (NULL if not a number)."""
    return raw.select(
        F.col("code"), parse_double("lat").alias("lat"), parse_double("long").alias("long")
    )
