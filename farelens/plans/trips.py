"""Trips made of several tickets or bought later: what other choices would have cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.config import save_and_reload
from farelens.functions.numbers import exact_mean

_HOUR = 3_600_000_000
"""Microseconds."""


def _present(*columns: str) -> Column:
    test = F.lit(True)
    for name in columns:
        test = test & F.col(name).isNotNull()
    return test


def self_transfer_fares(it: DataFrame, shortest: int = 2, longest: int = 24) -> DataFrame:
    """The cheapest trip on two tickets through a third airport, against the cheapest single ticket.

    Both tickets are on offer on the same search day; the second leaves
    ``shortest`` to ``longest`` hours (inclusive) after the first arrives.  One
    row per search day, flight day of the first ticket, start and end.  Ties
    go to the smallest airport code.  ``ticketFare`` is the lowest fare with
    the same four values, NULL without one, as is ``saving`` then.

    Tickets are first reduced to the cheapest per route and time and stored, so
    observations are read once and those of one itinerary become one row.  Every wait allowed for is
    equally long, so time is cut into blocks of that length: the departures
    that suit an arrival are the end of one block and the start of the next.
    Within a block each second ticket knows the span of arrivals for which it
    is the cheapest, and most have none.  An arrival so meets at most two
    tickets per end, and no list of arrivals for every end is shuffled.

    These pairs are the largest step.  The lowest fare through each airport is
    taken first, as that needs no sorting: a task holds one row per trip and
    airport between, not one per pair.
    """
    route = ["searchDate", "flightDate", "startingAirport", "destinationAirport"]
    times = [
        F.unix_micros(F.get("segmentsDepartureTimeRaw", F.lit(0))).alias("leaves"),
        F.unix_micros(F.try_element_at("segmentsArrivalTimeRaw", F.lit(-1))).alias("arrives"),
    ]
    priced = it.where(_present(*route, "totalFare")).groupBy(*route, *times).agg(F.min("totalFare").alias("totalFare"))
    cheapest = save_and_reload(priced, "tickets")
    single = cheapest.groupBy(*route).agg(F.min("totalFare").alias("ticketFare"))
    tickets = cheapest.where(_present("leaves", "arrives") & (F.col("startingAirport") != F.col("destinationAirport")))

    first = tickets.groupBy(
        "searchDate", "flightDate", F.col("startingAirport").alias("start"), F.col("destinationAirport").alias("via"), "arrives"
    ).agg(F.min("totalFare").alias("firstFare"))
    second = tickets.groupBy(
        "searchDate", F.col("startingAirport").alias("via"), F.col("destinationAirport").alias("end"), F.col("leaves").alias("at")
    ).agg(F.min("totalFare").alias("fare"))

    span = (longest - shortest) * _HOUR
    block = lambda at: F.floor(at / F.lit(span))
    second = second.withColumn("block", block(F.col("at")))
    flights = Window.partitionBy("searchDate", "via", "end", "block")
    before, after = (flights.orderBy(x).rowsBetween(Window.unboundedPreceding, -1) for x in ("at", F.desc("at")))
    cheaper = lambda others: F.coalesce(F.col("fare") < F.min("fare").over(others), F.lit(True))
    second = second.withColumn("last", cheaper(after)).withColumn("first", cheaper(before)).where("last or first")
    previous = F.last(F.when(F.col("last"), F.col("at")), ignorenulls=True).over(before)
    following = F.last(F.when(F.col("first"), F.col("at")), ignorenulls=True).over(after)
    start = F.col("block") * span
    # "opens" is the earliest departure that suits an arrival; the latest one is a span later, in the next block
    suits = F.array(
        F.when(F.col("last"), F.struct("block", F.coalesce(F.col("previous") + 1, start).alias("low"), F.col("at").alias("high"))),
        F.when(
            F.col("first"),
            F.struct((F.col("block") - 1).alias("block"), (F.col("at") - span).alias("low"), (F.coalesce("following", start + span) - span - 1).alias("high")),
        ),
    )
    second = second.withColumn("previous", previous).withColumn("following", following)
    second = second.select("searchDate", "via", "end", "fare", F.explode(F.array_compact(suits)).alias("suits"))
    second = second.select("searchDate", "via", "end", F.col("fare").alias("secondFare"), "suits.*")

    first = first.withColumn("opens", F.col("arrives") + shortest * _HOUR).withColumn("block", block(F.col("opens")))
    pairs = first.join(second, ["searchDate", "via", "block"]).where("opens between low and high and start <> end")
    total = (F.col("firstFare") + F.col("secondFare")).cast("decimal(12,2)")
    per_airport = pairs.groupBy(
        "searchDate", "flightDate", F.col("start").alias("startingAirport"), F.col("end").alias("destinationAirport"), "via"
    ).agg(F.min(total).alias("fare"))
    best = per_airport.groupBy(*route).agg(F.min(F.struct("fare", "via")).alias("best"))
    return best.join(single, route, "left").select(
        *route,
        F.col("best.via").alias("viaAirport"),
        F.col("best.fare").alias("transferFare"),
        "ticketFare",
        (F.col("ticketFare") - F.col("best.fare")).cast("decimal(12,2)").alias("saving"),
    )


def buy_or_wait(it: DataFrame) -> DataFrame:
    """Per route and days before the flight: how often, and how much, waiting would have saved.

    An offer is one itinerary on one search day at its lowest fare there.  It
    is compared with the lowest fare of the same itinerary, route and flight
    day on any later search day; an offer without one doesn't count.
    ``mean_saving`` is negative where waiting cost more.

    Observations are reduced to offers before anything is ordered, so the most
    watched itinerary has a row per search day and no more.
    """
    trip = ["legId", "startingAirport", "destinationAirport", "flightDate"]
    usable = it.where(_present(*trip[1:], "searchDate", "totalFare") & (F.col("searchDate") <= F.col("flightDate")))
    offers = usable.groupBy(*trip, "searchDate").agg(F.min("totalFare").alias("fare"))
    after = Window.partitionBy(*trip).orderBy(F.desc("searchDate")).rowsBetween(Window.unboundedPreceding, -1)
    compared = offers.withColumn("later", F.min("fare").over(after)).where("later is not null")
    days = F.date_diff("flightDate", "searchDate").alias("days_ahead")
    return compared.withColumn("saving", F.col("fare") - F.col("later")).groupBy("startingAirport", "destinationAirport", days).agg(
        F.count("*").alias("offers"),
        F.count_if(F.col("later") < F.col("fare")).alias("cheaper_later"),
        exact_mean("saving", 2).cast("double").alias("mean_saving"),
    )


def round_trip_fares(it: DataFrame, shortest: int = 2, longest: int = 14) -> DataFrame:
    """The cheapest round trip of two one-way fares on offer the same day, ``shortest`` to ``longest`` days long.

    One row per search day, route and outward date with a way back; of equally
    cheap returns the earliest.  Offers are reduced to the lowest fare per
    route and day before they meet, so the join is bounded by the calendar.
    """
    route = ["searchDate", "startingAirport", "destinationAirport", "flightDate"]
    priced = it.where(_present(*route, "totalFare") & (F.col("startingAirport") != F.col("destinationAirport")))
    lowest = priced.groupBy(*route).agg(F.min("totalFare").alias("fare"))
    stay = F.explode(F.sequence(F.lit(shortest), F.lit(longest)))
    back = lowest.select(
        "searchDate", F.col("destinationAirport").alias("startingAirport"), F.col("startingAirport").alias("destinationAirport"),
        F.col("flightDate").alias("returnDate"), F.col("fare").alias("returnFare"), stay.alias("stay"),
    ).withColumn("flightDate", F.date_sub("returnDate", F.col("stay")))
    best = F.min(F.struct("returnFare", "returnDate")).alias("back")
    cheapest = back.groupBy(*route).agg(best)
    return lowest.join(cheapest, route).select(
        *route, "back.returnDate", F.col("fare").alias("outwardFare"), "back.returnFare",
        (F.col("fare") + F.col("back.returnFare")).cast("decimal(13,2)").alias("roundTripFare"),
    )
