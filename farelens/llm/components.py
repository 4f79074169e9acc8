"""Distributed union-find: connected components of a link table by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import stored

ROWS_PER_TASK = 200_000


def _to_minimum(links: DataFrame) -> DataFrame:
    """Hang every neighbour ``b`` of ``a``, and ``a`` itself, under the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    below = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.union(smallest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (smallest reachable id) of every id in ``links`` (a, b).

    Each pass hangs all neighbours of an id under the smallest one, first over
    links in both directions to larger ids, then from each id to smaller ones,
    so paths shrink quickly.  Groups are only ever reduced to their minimum; no
    task holds a component.  Self-links and repeated links do no harm; ids
    without links to others are not returned.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    links = links.coalesce(links.count() // ROWS_PER_TASK + 1)
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state or seen[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = tuple(seen)
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # few links need few tasks; a pass never makes more links than it was given
        links = stored(_to_minimum(larger).coalesce(seen[0] // ROWS_PER_TASK + 1))
