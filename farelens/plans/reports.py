"""Itinerary reports: fares, seats, taxes, routes, departures and fare history.

Each report takes the typed itinerary table (``normalize_itineraries``) and
returns a lazy DataFrame.  Every count and mean weighs observations, not
distinct flights: an itinerary searched on 30 days counts 30 times.
Money stays decimal(12,2) and means are rounded half up from the exact mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.lists import first_item
from farelens.functions.numbers import exact_mean
from farelens.functions.time import undirected_pair, utc_hour
from farelens.operators.aggregates import group_mean
from farelens.operators.filters import near_minimum
from farelens.operators.joins import lookup_dimension, sized
from farelens.operators.windows import (
    mean_of_present,
    previous_values,
    rows_at_group_max,
    share_within_group,
    top_fraction,
    top_ranked,
    value_histogram,
)
from farelens.schemas import MONEY

# Smallest decimal(12,2); stands for a missing fare below every real one.
_LOWEST_MONEY = "-9999999999.99"


def max_fare_by_origin(it: DataFrame, coords: DataFrame) -> DataFrame:
    """Highest total fare per origin, with the origin's coordinates for mapping.

    Origins whose fares are all NULL are absent.  ``coords`` is the typed
    coordinate dimension (``airport_coordinates``); an origin without a
    coordinate row keeps NULL lat and long.
    """
    maxima = (
        it.groupBy("startingAirport")
        .agg(F.max("totalFare").alias("totalFare"))
        .where(F.col("totalFare").isNotNull())
    )
    joined = lookup_dimension(maxima, coords, "startingAirport", "code")
    return joined.select("startingAirport", "totalFare", "lat", "long")


def mean_seats_to_destination(it: DataFrame, date: str | dt.date = "2022-04-17",
                              destination: str = "BOS") -> DataFrame:
    """Mean seats left per origin for one flight date and destination, 2 places."""
    day = dt.date.fromisoformat(date) if isinstance(date, str) else date
    rows = it.where((F.col("destinationAirport") == destination) & (F.col("flightDate") == F.lit(day)))
    return group_mean(rows, ["startingAirport"], "seatsRemaining", 2, "avgSeatsRemaining")


def mean_seats_by_destination_and_date(it: DataFrame) -> DataFrame:
    """Mean seats left per flight date, destination and origin, for every combination."""
    return group_mean(
        it, ["flightDate", "destinationAirport", "startingAirport"], "seatsRemaining", 2,
        "avgSeatsRemaining",
    )


def top_ranked_fares(it: DataFrame, k: int = 10, histogram: DataFrame | None = None) -> DataFrame:
    """The k dearest distinct (origin, destination, fare) triples, ranked with gaps.

    Only triples with one of the k highest fares can be among them, so no
    others are compared.  ``histogram`` is the stored value histogram of
    ``totalFare``, if there is one.
    """
    rows = it.select("startingAirport", "destinationAirport", "totalFare")
    fares = histogram if histogram is not None else value_histogram(rows, "totalFare")
    highest = fares.orderBy(F.col("totalFare").desc_nulls_last()).limit(k).select(F.col("totalFare").alias("__fare"))
    triples = rows.join(sized(highest), F.col("totalFare").eqNullSafe(F.col("__fare"))).drop("__fare").distinct()
    return top_ranked(sized(triples), "totalFare", k, "rank")


def top_fraction_fares(it: DataFrame, fraction: float = 0.1, histogram: DataFrame | None = None) -> DataFrame:
    """Observations in the dearest ``fraction`` by cumulative distribution, copies kept.

    ``histogram`` is the stored value histogram of ``totalFare``, if there is one.
    """
    rows = it.select("startingAirport", "destinationAirport", "totalFare")
    return top_fraction(rows, "totalFare", fraction, "cume_dist", histogram=histogram)


def top_fraction_fares_approx(it: DataFrame, fraction: float = 0.1, eps: float = 0.001) -> DataFrame:
    """The dearest ``fraction`` of observations with an approximate cut, in one pass.

    A quantile sketch finds the fare at rank ``1 - fraction`` with rank error
    below ``eps`` (NULL fares count as the lowest, as they sort last in the
    descending order); rows dearer than it are kept.  Every row with exact
    cume_dist <= fraction - eps is returned, none above fraction + eps, and
    equal fares are kept or dropped together.
    """
    rows = it.select("startingAirport", "destinationAirport", "totalFare")
    if fraction >= 1:
        return rows
    accuracy = int(2 / eps) + 1
    filled = F.coalesce(F.col("totalFare"), F.lit(_LOWEST_MONEY).cast(MONEY))
    cut = rows.select(F.percentile_approx(filled, 1.0 - fraction, accuracy)).scalar()
    return rows.where(F.col("totalFare") > cut)


def _tax(it: DataFrame) -> DataFrame:
    return it.withColumn("__tax", F.col("totalFare") - F.col("baseFare"))


def mean_tax_from_origin(it: DataFrame, origin: str = "LAX") -> DataFrame:
    """Mean of total minus base fare over one origin's observations, 2 places."""
    rows = _tax(it.where(F.col("startingAirport") == origin))
    return group_mean(rows, ["startingAirport"], "__tax", 2, "avgTax")


def mean_tax_by_origin(it: DataFrame) -> DataFrame:
    """Mean of total minus base fare for every origin at once, 2 places."""
    return group_mean(_tax(it), ["startingAirport"], "__tax", 2, "avgTax")


def arrival_airport_counts(it: DataFrame) -> DataFrame:
    """Segment arrivals per airport code, layovers included."""
    arrivals = it.select(F.explode("segmentsArrivalAirportCode").alias("arrivalAirport"))
    return arrivals.groupBy("arrivalAirport").agg(F.count(F.lit(1)).alias("count"))


def busiest_arrival_airport(it: DataFrame, k: int = 1) -> DataFrame:
    """The k airports with the most segment arrivals; ties go to the smaller code."""
    counts = arrival_airport_counts(it)
    return counts.orderBy(F.col("count").desc(), F.col("arrivalAirport").asc()).limit(k)


def _departure_hour(it: DataFrame, clock: str) -> Column:
    if clock == "utc":
        return utc_hour(first_item("segmentsDepartureTimeRaw"))
    if clock == "local":
        return F.hour("departureLocal")
    raise ValueError("clock must be 'utc' or 'local'")


def night_departures(it: DataFrame, hours: tuple[int, int] = (0, 4), clock: str = "utc") -> DataFrame:
    """Per origin, observations whose first segment leaves within ``hours`` (inclusive).

    ``clock="utc"`` reads the first departure as a UTC instant; ``"local"``
    uses the departure airport's wall clock (``departureLocal``).
    """
    hour = _departure_hour(it, clock)
    rows = it.where(hour.between(hours[0], hours[1]))
    return rows.groupBy("startingAirport").agg(F.count(F.lit(1)).alias("count"))


def departures_by_hour(it: DataFrame) -> DataFrame:
    """Histogram of first-departure hours per origin, in UTC and local time."""
    return (
        it.select(
            "startingAirport",
            _departure_hour(it, "utc").alias("utc_hour"),
            _departure_hour(it, "local").alias("local_hour"),
        )
        .groupBy("startingAirport", "utc_hour", "local_hour")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def shortest_routes(it: DataFrame, tolerance: int = 5, inclusive: bool = False) -> DataFrame:
    """Distinct undirected airport pairs within ``tolerance`` minutes of the shortest duration.

    Each pair's shortest duration decides, so observations are read once.
    """
    return near_minimum(undirected_route_counts(it), "minTravelDurationMinutes", tolerance, inclusive).select("flight")


def undirected_route_counts(it: DataFrame) -> DataFrame:
    """Observations and shortest duration per undirected airport pair."""
    return (
        it.select(
            undirected_pair("startingAirport", "destinationAirport").alias("flight"),
            "travelDurationMinutes",
        )
        .groupBy("flight")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("travelDurationMinutes").alias("minTravelDurationMinutes"),
        )
    )


# Order of one itinerary's observations in its fare history.
HISTORY_ORDER = [
    "searchDate",
    "totalFare",
    "startingAirport",
    "destinationAirport",
    "flightDate",
    "flightDateRaw",
]


def fare_increases(it: DataFrame, increases_only: bool = True, ordered: bool = True) -> DataFrame:
    """Fare change of each observation since its itinerary's previous search.

    Within a ``legId`` (NULL is a group), observations are ordered by search
    date, fare, route, flight date and first departure, NULLs first.  The
    change is NULL on the first observation or next to a NULL fare and such
    rows are left out; ``increases_only`` keeps rises only.  Largest first.
    Repeated observations are counted before anything is ordered, so the
    history of a hot itinerary is as long as its distinct fares.
    """
    rows = it.select(
        "legId",
        "searchDate",
        "totalFare",
        "startingAirport",
        "destinationAirport",
        "flightDate",
        first_item("segmentsDepartureTimeRaw").alias("flightDateRaw"),
    )
    order = [F.col(c).asc_nulls_first() for c in HISTORY_ORDER]
    with_prev = previous_values(rows, ["legId"], order, "totalFare", 1, "__prev", changes_only=increases_only)
    changes = with_prev.withColumn(
        "priceDiff", (F.col("totalFare") - F.col("__prev1")).cast(MONEY)
    ).drop("__prev1")
    kept = changes.where(F.col("priceDiff") > 0) if increases_only else changes.where(
        F.col("priceDiff").isNotNull()
    )
    return kept.orderBy(F.col("priceDiff").desc()) if ordered else kept


def overpayment_rows(it: DataFrame, preceding: int = 3, include_current: bool = True, changes_only: bool = False) -> DataFrame:
    """Per observation: the itinerary's moving mean fare and the amount paid above it.

    Within a ``legId`` (NULL is a group) observations are ordered by search
    date then fare, NULLs first.  ``movingAvg`` is the mean of the non-NULL
    fares of the ``preceding`` earlier observations and, by default, the
    current one, rounded half up to cents.  ``changes_only`` leaves out
    repeated observations that equal all those in their mean, so nothing is
    paid above it.
    """
    rows = it.select("legId", "searchDate", "totalFare")
    order = [F.col("searchDate").asc_nulls_first(), F.col("totalFare").asc_nulls_first()]
    with_prev = previous_values(rows, ["legId"], order, "totalFare", preceding, "__p", changes_only)
    window = [F.col(f"__p{k}") for k in range(1, preceding + 1)]
    if include_current:
        window = [F.col("totalFare")] + window
    moving = mean_of_present(window, 2).cast(MONEY)
    return with_prev.select(
        "legId",
        "searchDate",
        "totalFare",
        moving.alias("movingAvg"),
        (F.col("totalFare") - moving).cast(MONEY).alias("overpayment"),
    )


def overpayment_summary(it: DataFrame, preceding: int = 3, include_current: bool = True) -> DataFrame:
    """Mean and total of the positive amounts paid above the moving mean; always one row."""
    over = overpayment_rows(it, preceding, include_current, changes_only=True).where(F.col("overpayment") > 0)
    return over.agg(
        exact_mean("overpayment", 2).cast("double").alias("avgOverpayed"),
        F.sum("overpayment").cast("double").alias("sumOverpayed"),
    )


def basic_economy_share(it: DataFrame) -> DataFrame:
    """Share of each basic-economy flag value per origin, 4 places, sorted by both.

    A NULL flag gets 0 but counts in the origin's total, so shares can sum
    below 1.
    """
    shares = share_within_group(it, ["startingAirport"], "isBasicEconomy", 4, "ratio")
    return shares.orderBy(
        F.col("startingAirport").asc_nulls_first(), F.col("isBasicEconomy").asc_nulls_first()
    )


def dearest_observations_by_origin(it: DataFrame) -> DataFrame:
    """Every observation carrying its origin's highest total fare, ties and copies kept."""
    rows = it.select(
        "legId", "searchDate", "startingAirport", "destinationAirport", "flightDate", "totalFare"
    )
    return rows_at_group_max(rows, ["startingAirport"], "totalFare")


def mean_fare_by_route(it: DataFrame) -> DataFrame:
    """Observations and lowest, mean and highest total fare per directed route."""
    return it.groupBy("startingAirport", "destinationAirport").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("totalFare").alias("minTotalFare"),
        exact_mean("totalFare", 2).cast("double").alias("avgTotalFare"),
        F.max("totalFare").alias("maxTotalFare"),
    )


def fare_summary(it: DataFrame) -> DataFrame:
    """Whole-table row count, lowest fare, exact mean and exact sum; one row always."""
    return it.agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("totalFare").alias("minTotalFare"),
        exact_mean("totalFare", 2).cast("double").alias("avgTotalFare"),
        F.sum("totalFare").cast("decimal(22,2)").alias("sumTotalFare"),
    )


def airline_segment_counts(it: DataFrame) -> DataFrame:
    """Segments flown and distinct itineraries served per airline code.

    The distinct count runs as two aggregations, (code, leg) pairs first, so
    copies collapse map-side before any shuffle.
    """
    segments = it.select("legId", F.explode("segmentsAirlineCode").alias("airlineCode"))
    pairs = segments.groupBy("airlineCode", "legId").agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy("airlineCode").agg(
        F.sum("__n").alias("segments"), F.count("legId").alias("legs")
    )


def route_fare_trend(it: DataFrame) -> DataFrame:
    """Daily fare trend per directed route: observations and lowest, mean and highest fare per search day."""
    return it.groupBy("startingAirport", "destinationAirport", "searchDate").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("totalFare").alias("minTotalFare"),
        exact_mean("totalFare", 2).cast("double").alias("avgTotalFare"),
        F.max("totalFare").alias("maxTotalFare"),
    )


def fare_change_summary(it: DataFrame) -> DataFrame:
    """Per origin: how often an itinerary's fare rose, fell or stayed between searches, and the mean change.

    Built on the same history as :func:`fare_increases` (every non-NULL change).
    """
    changes = fare_increases(it, increases_only=False, ordered=False)
    diff = F.col("priceDiff")
    return changes.groupBy("startingAirport").agg(
        F.count_if(diff > 0).alias("rises"),
        F.count_if(diff < 0).alias("falls"),
        F.count_if(diff == 0).alias("unchanged"),
        exact_mean("priceDiff", 2).cast("double").alias("avgChange"),
    )
