"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.ordering import running_total
from farelens.llm.storage import stored

MAX_REPEATS = 3
"""A source gives at most this many times its words."""


def word_count(text) -> F.Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, budget: float, repeats: int = MAX_REPEATS) -> dict:
    """Share ``budget`` by weight; what a source can't give at ``repeats`` times its size goes to the others."""
    shares: dict = {}
    while len(shares) < len(sizes):
        free = [x for x in sizes if x not in shares]
        left, weight = budget - sum(shares.values()), sum(weights[x] for x in free)
        full = [x for x in free if left * weights[x] > repeats * sizes[x] * weight]
        shares |= {x: float(repeats * sizes[x]) for x in full} or {x: left * weights[x] / weight for x in free}
    return shares


def cycling_weights(sources: list) -> dict:
    """Weights 1, 2, 3, repeating, over the sources by code point, null last."""
    ordered = sorted((x for x in sources if x is not None), key=lambda x: x.encode()) + [x for x in sources if x is None]
    return {x: 1 + k % 3 for k, x in enumerate(ordered)}


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights=cycling_weights, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix sources by weight; the total stays that of all documents' words.

    Returns the schedule and the documents.  The schedule has a row ``doc_id,
    source, copy, size, finish, position`` for every document taken, in the
    order of ``finish``: the source's words so far, divided by its target.
    ``position`` counts the words of the mix.  The documents are ``doc_id,
    source, size, source_size, target, copies`` for every row of ``docs``,
    those left out with 0 copies.

    A seeded hash of the id shuffles each source.  Texts without words are
    taken once, as they cost nothing.  Null is a source of its own.  Rows that
    repeat an id count as so many documents.  ``weights`` maps the list of sources
    to their weights; the number of sources, not of documents, must fit the
    driver.  Other columns are ignored; an empty table gives empty results.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"),
    )
    shuffled = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")]
    queued = stored(running_total(rows, shuffled, "size", "queued"))
    sizes = {x.source: x.words for x in queued.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    ordered = cycling_weights(list(sizes))  # also the order of the running total
    goals = targets(sizes, weights(list(sizes)), float(sum(sizes.values())))
    table, before = [], 0
    for source in ordered:
        table.append((source, before, sizes[source], goals[source]))
        before += sizes[source]
    table = spark.createDataFrame(table, "name string, start long, source_size long, target double")
    known = queued.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    copies = F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))
    finish = (F.col("queued") - F.col("start") + F.col("copy") * F.col("source_size")) / F.greatest("target", F.lit(1.0))
    # a source's last document may end just beyond its target
    offered = known.withColumn("copy", copies).withColumn("finish", finish)
    offered = offered.where((F.col("finish") <= 1.5) & ((F.col("size") > 0) | (F.col("copy") == 0)))
    order = [F.col("finish"), F.col("source").asc_nulls_last(), F.col("doc_id"), F.col("copy"), F.col("size"), F.col("queued")]
    offered = offered.select("doc_id", "source", "copy", "size", "finish", "queued")
    schedule = stored(running_total(offered, order, "size", "position").where(F.col("position") <= before))
    taken = schedule.groupBy("queued", "doc_id").agg(F.count("*").alias("copies"))
    same = known["queued"].eqNullSafe(taken["queued"]) & known["doc_id"].eqNullSafe(taken["doc_id"])
    documents = known.join(taken, same, "left").select(
        known["doc_id"], "source", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies")
    )
    return schedule.drop("queued"), documents
