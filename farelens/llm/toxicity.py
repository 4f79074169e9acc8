"""Toxic texts by non-negative positive-unlabelled learning.

Only confirmed toxic texts are labelled; the rest is a mixture.  The share of
toxic texts in it is known, so the risk on clean texts can be estimated as the
risk on all texts less that share of the risk on toxic ones, and kept from
falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.words import mix, pieces, text_bytes

BITS = 20
FEATURES = 512
SPAN = 6
"""A feature is the presence of six neighbouring bytes, with one space between words."""


class Model(NamedTuple):
    slots: np.ndarray
    """For each hashed run of bytes, its feature, or -1."""
    weights: np.ndarray
    bias: float


_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[[k for k in range(128) if not chr(k).isalpha()]] = 0x20


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of bytes, and the number of the text that holds each."""
    data, offsets = text_bytes(texts)
    # two spaces around each text, so that runs do not join two texts
    lengths = np.diff(offsets)
    own = np.repeat(np.arange(len(lengths)), lengths + 2)
    codes = np.full(len(own), 0x20, dtype=np.uint8)
    inside = np.arange(len(data)) + 2 * np.repeat(np.arange(len(lengths)), lengths) + 1
    codes[inside] = _FOLDED[data]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0x20) | (codes[:-1] != 0x20) | (own[1:] != own[:-1])
    codes, own = codes[keep].astype(np.uint64), own[keep]
    count = max(len(codes) - SPAN + 1, 0)
    keys = np.zeros(count, dtype=np.uint64)
    for k in range(SPAN):
        keys = (keys << np.uint64(8)) | codes[k : k + count]
    whole = own[:count] == own[SPAN - 1 :][:count]
    return (mix(keys[whole]) >> np.uint64(64 - BITS)).astype(np.int64), own[:count][whole]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]]


def _presence(texts: pa.Array, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and feature."""
    keys, own = grams(texts)
    feature = slots[keys]
    used = feature >= 0
    pairs = _distinct(own[used] * FEATURES + feature[used])
    return pairs // FEATURES, pairs % FEATURES


def _slices(texts: pa.Array, size: int = 256) -> Iterator[pa.Array]:
    for at in range(0, len(texts), size):
        yield texts.slice(at, size)


def fit(toxic: pa.Array, mixed: pa.Array, prior: float, steps: int = 400) -> Model:
    """Learn from confirmed toxic texts and from texts of which a share ``prior`` is toxic."""
    counts = np.zeros((2, 1 << BITS))
    for side, texts in enumerate((toxic, mixed)):
        for part in _slices(texts):
            keys, own = grams(part)
            counts[side] += np.bincount(_distinct(own << BITS | keys) & ((1 << BITS) - 1), minlength=1 << BITS)
    rate = (counts + 0.5) / (np.array([[len(toxic)], [len(mixed)]]) + 1)
    gain = rate[0] * np.log(rate[0] / rate[1])
    chosen = np.argsort(-gain, kind="stable")[:FEATURES]
    slots = np.full(1 << BITS, -1, dtype=np.int16)
    slots[chosen] = np.arange(FEATURES)

    def matrix(texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), FEATURES), dtype=np.float32)
        for k, part in enumerate(_slices(texts)):
            row, feature = _presence(part, slots)
            out[row + 256 * k, feature] = 1
        return out

    positive, unlabelled = matrix(toxic), matrix(mixed)
    weights, first, second = (np.zeros(FEATURES + 1, dtype=np.float32) for _ in range(3))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) for x in (positive, unlabelled))
        slope = lambda x, error: np.append(error @ x, error.sum()) / len(x)
        clean_risk = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - p + 1e-9).mean()
        clean = slope(unlabelled, u) - prior * slope(positive, p)
        # below zero, the estimate has fitted the toxic texts in the mixture: step back from there
        gradient = prior * slope(positive, p - 1) + clean if clean_risk >= 0 else -clean
        gradient[:-1] += 1e-4 * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(slots, weights[:-1], float(weights[-1]))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = 3000) -> Model | None:
    """Fit a model on at most about ``most`` toxic and three times as many mixed documents.

    Labels name documents by ``id_col``; null labels and null ids teach
    nothing.  The share of toxic texts is taken from the labels.  Without any
    toxic text there is no model.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic is not null")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("id is not null")
    stats = known.join(texts.select("id"), "id").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("labelled")).first()
    if not stats.toxic:
        return None
    total = texts.count()

    def sample(rows: DataFrame, size: int, share: float, seed: int) -> pa.Array:
        few = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < min(1.0, share) * (1 << 30))
        return few.select("id", "text").toArrow().sort_by("id").column("text").combine_chunks().slice(0, 2 * size)

    wanted = known.where("toxic = 1").where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < min(1.0, most / stats.toxic) * (1 << 30))
    toxic = texts.join(F.broadcast(wanted.select("id")), "id")
    return fit(sample(toxic, most, 1.0, 1), sample(texts, 3 * most, 3 * most / total, 2), min(0.99, stats.toxic / stats.labelled))


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``; higher is likelier toxic.

    Null and empty texts are scored as texts without any feature; without a
    model every score is 0.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            row, feature = _presence(batch.column(1), model.slots)
            sums = np.bincount(row, model.weights[feature], minlength=batch.num_rows) + model.bias
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-sums)))], names=["doc_id", "score"])

    return rows.mapInArrow(scores, "doc_id long, score double")
