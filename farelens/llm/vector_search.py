"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments.  Of each segment, the mean and the deviation
from it bound what the segment can add to an inner product, and so how near two
vectors can be.  Few wide segments rule out some candidates cheaply, more
narrow ones rule out others, and only what is left is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.storage import stored
from farelens.llm.vectors import numbers, packed

RESOLUTIONS = (4, 16)
"""Segments of a vector, coarse to fine."""

QUERIES, CANDIDATES = 1024, 4096
"""Rows of a block; bounds a task's memory whatever the size of the table."""

_FOUND = "query_id long, vec_id long, score long"


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of segments, scaled so that the product of two vectors' rows bounds their inner product."""
    starts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
    widths = np.diff([*starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / widths
    spread = np.add.reduceat((vectors - np.repeat(means, widths, axis=1)) ** 2, starts, axis=1)
    return np.hstack([means * np.sqrt(widths), np.sqrt(spread)])


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums fit its 53 bits, else in 64-bit integers."""
    if left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2.0**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


class _Best:
    """The k best candidates so far of every query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors.astype(np.float64), k
        self.statistics = [_statistics(self.vectors, x) for x in RESOLUTIONS]
        self.least = np.full(len(ids), -np.inf)
        self.found = np.empty((0, 3), dtype=np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with more candidates."""
        vectors = vectors.astype(np.float64)
        for own, segments in zip(self.statistics, RESOLUTIONS, strict=True):
            if np.isneginf(self.least).any():
                break  # a query still takes whatever comes
            theirs = _statistics(vectors, segments)
            slack = 1e-9 * np.linalg.norm(own, axis=1).max(initial=0) * np.linalg.norm(theirs, axis=1).max(initial=0) + 1e-3
            alive = (own @ theirs.T >= self.least[:, None] - slack).any(axis=0)
            ids, vectors = ids[alive], vectors[alive]
        scores, own = _products(self.vectors, vectors), self.ids[:, None] == ids
        enough = self.least
        if scores.shape[1] > self.k:
            scores[own] = np.iinfo(np.int64).min
            enough = np.maximum(enough, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, candidate = np.nonzero((scores >= enough[:, None]) & ~own)
        self._merge(np.stack([query, ids[candidate], scores[query, candidate]], axis=1))

    def _merge(self, more: np.ndarray) -> None:
        found = np.concatenate([self.found, more])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        first = np.searchsorted(found[:, 0], np.arange(len(self.ids) + 1))
        self.found = found[np.arange(len(found)) - first[found[:, 0]] < self.k]
        first = np.searchsorted(self.found[:, 0], np.arange(len(self.ids) + 1))
        full = np.diff(first) == self.k
        self.least[full] = self.found[first[1:][full] - 1, 2]

    def rows(self) -> pa.RecordBatch:
        """What was found, as query_id, vec_id and score."""
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[self.found[:, 0]]), pa.array(self.found[:, 1]), pa.array(self.found[:, 2])],
            names=["query_id", "vec_id", "score"],
        )


def nearest(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` candidates with the largest inner product for each query.

    Both frames hold ``vec_id`` and ``embedding`` as ``whole_vectors`` returns
    them, all of one length; other columns are ignored.  Ranks start at 1, ties
    go to the smaller id, and a query with fewer candidates gets all of them.
    A row with the query's own id is no candidate.  Of queries that share an id
    the one with the least vector asks; candidates that share an id all count.
    Without queries or candidates the result is empty.

    Queries are dealt into groups of about ``QUERIES``, candidates packed into
    blocks.  Several tasks share the candidates of a group and read them one
    block after the other, so neither side is ever held whole.
    """
    asked = stored(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    groups = asked.count() // QUERIES + 1
    shares = 4 * candidates.sparkSession.sparkContext.defaultParallelism // groups + 1
    blocks = stored(packed(candidates.select("vec_id", "embedding"), CANDIDATES))
    left = asked.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.lit(True).alias("asks"), F.array("vec_id").alias("ids"), "embedding",
    )
    right = blocks.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
        F.pmod(F.monotonically_increasing_id(), F.lit(shares)).cast("int").alias("share"),
        F.lit(False).alias("asks"), F.col("vec_id").alias("ids"), "embedding",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, asking, best = None, [], None
        for batch in batches:
            group, share, asks, ids, vectors = batch.columns
            for row in range(batch.num_rows):
                if (group[row], share[row]) != key:
                    if best:
                        yield best.rows()
                    key, asking, best = (group[row], share[row]), [], None
                found = numbers(ids, row)
                block = found, numbers(vectors, row).reshape(len(found), -1)
                if asks[row].as_py():
                    asking.append(block)
                elif asking:
                    best = best or _Best(*(np.concatenate(x) for x in zip(*asking, strict=True)), k)
                    best.add(*block)
        if best:
            yield best.rows()

    both = left.union(right).repartition("group", "share").sortWithinPartitions("group", "share", F.desc("asks"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = both.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
