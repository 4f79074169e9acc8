"""Alerts on live offers that beat every known fare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.plans.fares import airport_dimension, typed_fares
from farelens.plans.messages import decode_fare_messages

_ROUTE = ["departure_code", "arrival_code", "departure_date_distance"]


def lowest_fares(raw: DataFrame) -> DataFrame:
    """The lowest clean fare per route and lead time, with the names of both airports.

    One row per route and lead time, whatever the number of names of an
    airport: the smallest one counts, and an airport without one gets NULL.
    """
    lowest = typed_fares(raw).groupBy(*_ROUTE).agg(F.min("price").alias("lowest_price"))
    names = airport_dimension(raw).groupBy("short").agg(F.min("long").alias("name"))
    for side in ("departure", "arrival"):
        own = names.select(F.col("short").alias(f"{side}_code"), F.col("name").alias(f"{side}_airport"))
        lowest = lowest.join(own, f"{side}_code", "left")
    return lowest


def low_fare_alerts(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Messages whose price is below the lowest known fare of their route and lead time.

    ``messages`` may be a stream; ``known`` comes from :func:`lowest_fares`.  A
    message without a price, route or lead time, or without a known fare,
    raises no alert.
    """
    offers = decode_fare_messages(messages, keep=("topic", "partition", "offset"))
    return offers.join(known, _ROUTE).where(F.col("price") < F.col("lowest_price")).select(
        "topic", "partition", "offset", "timestamp_received", "departure_code", "departure_airport",
        "arrival_code", "arrival_airport", "departure_date_distance", "airline", "price", "lowest_price",
    )
