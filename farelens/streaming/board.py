"""A board of current prices that follows the fare stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.streaming.windows import RECEIPT_TIME

OFFER = ["departure_code", "arrival_code", "airline", "departure_date_distance"]


def price_board(offers: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The latest and the previous price per route, airline and lead time.

    ``offers`` are decoded messages and ``before`` the board so far.  A price is
    the lowest at its time; the previous one is that of the latest earlier
    time, NULL without one.  Only a missing airline forms a group; offers
    without a route, lead time or price take no part.  The two latest times of
    a row decide, so the board depends neither on the order of the offers nor on
    how they are cut into batches, and repeated ones don't change it.
    """
    known = F.col("departure_code").isNotNull() & F.col("arrival_code").isNotNull() & F.col("departure_date_distance").isNotNull()
    seen = offers.where(known & F.col("price").isNotNull()).select(*OFFER, RECEIPT_TIME, "price")
    if before is not None:
        seen = seen.union(before.select(*OFFER, RECEIPT_TIME, "price"))
        earlier = before.where("previous_timestamp is not null")
        seen = seen.union(earlier.select(*OFFER, "previous_timestamp", "previous_price"))
    prices = seen.groupBy(*OFFER, RECEIPT_TIME).agg(F.min("price").alias("price"))
    newest = Window.partitionBy(*OFFER).orderBy(F.desc(RECEIPT_TIME))
    two = prices.select("*", F.lead(RECEIPT_TIME).over(newest).alias("previous_timestamp"),
                        F.lead("price").over(newest).alias("previous_price"), F.row_number().over(newest).alias("place"))
    return two.where("place = 1").drop("place")
