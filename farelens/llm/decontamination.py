"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

The patterns are all runs of ``window`` consecutive words of the benchmark
items.  A table of shifts, indexed by a hash of three words, says how far the
search may jump; where it may not, patterns with the same last three words are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import stored
from farelens.llm.words import ALPHANUMERIC, Words, mix, pieces, split_words

TABLE_BITS = 18
BLOCK_WORDS = 1 << 20
"""Benchmark words searched for in one pass over the documents; more take more passes."""
LANE = 512
"""Words that one search pointer covers; a column's pointers advance together."""


class Patterns(NamedTuple):
    """Patterns of one length, in the order of their last words."""

    words: np.ndarray
    items: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray
    block: int


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, at the place of its last word."""
    out = np.zeros(len(words), dtype=np.uint64)
    if len(words) >= size:
        for k in range(size):
            out[size - 1 :] = out[size - 1 :] * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k]
    return mix(out)


def compile_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """Search tables for each pattern length; items are numbered as in ``texts``."""
    words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item in range(len(texts)):
        own = words.hashes[words.first[item] : words.first[item + 1]]
        length = min(window, len(own))
        if length:
            runs = np.lib.stride_tricks.sliding_window_view(own, length)
            by_length.setdefault(length, []).append((runs, item))
    tables = []
    for length, found in by_length.items():
        block = min(3, length)
        runs = np.concatenate([x for x, _ in found])
        items = np.repeat([item for _, item in found], [len(x) for x, _ in found])
        shifts = np.full(1 << TABLE_BITS, length - block + 1, dtype=np.int64)
        for last in range(block - 1, length):
            hashes = _blocks(np.ascontiguousarray(runs[:, last - block + 1 : last + 1]).ravel(), block)[block - 1 :: block]
            np.minimum.at(shifts, (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), length - 1 - last)
        order = np.argsort(hashes, kind="stable")
        tables.append(Patterns(runs[order], items[order], hashes[order], shifts, block))
    return tables


def search(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Start of each occurrence in ``words.hashes``, and the number of its item."""
    length = patterns.words.shape[1]
    hashes = _blocks(words.hashes, patterns.block)
    at = np.arange(length - 1, len(hashes), LANE)
    end = np.minimum(at + LANE, len(hashes))
    stops = []
    while len(at):
        shift = patterns.shifts[(hashes[at] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        stops.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < end
        if not going.all():
            at, end = at[going], end[going]
    last = np.sort(np.concatenate(stops)) if stops else np.empty(0, dtype=np.int64)
    text = np.searchsorted(words.first, last, side="right")
    last = last[words.first[text - 1] <= last - length + 1]  # not across two texts
    low = np.searchsorted(patterns.suffixes, hashes[last], side="left")
    count = np.searchsorted(patterns.suffixes, hashes[last], side="right") - low
    starts, found = [], []
    for k in range(int(count.max(initial=0))):
        open_ = count > k
        start, pattern = last[open_] - length + 1, low[open_] + k
        for word in range(length):
            same = words.hashes[start + word] == patterns.words[pattern, word]
            start, pattern = start[same], pattern[same]
        starts.append(start)
        found.append(patterns.items[pattern])
    empty = [np.empty(0, dtype=np.int64)]
    return np.concatenate(starts or empty), np.concatenate(found or empty)


def _scan(names: list[str | None], texts: list[str | None], window: int):
    """A step that adds the hits of one block of items to ``spans`` and ``items``."""
    tables = compile_patterns(texts, window)
    labels = pa.array(names, pa.string())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column(1), ALPHANUMERIC)
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for spans, first in [(batch.column(3), words.first)]:
                known = spans.flatten().to_numpy() + np.repeat(first[:-1], np.diff(spans.offsets.to_numpy()))
                np.add.at(edges, known[0::2], 1)
                np.add.at(edges, known[1::2], -1)
            pairs = []
            for table in tables:
                start, item = search(words, table)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + table.words.shape[1], -1)
                pairs.append((np.searchsorted(words.first, start, side="right") - 1) * len(names) + item)
            covered = np.concatenate(([0], np.cumsum(edges[:-1]) > 0, [0])).astype(np.int8)
            # a span ends where its text does
            turns = np.diff(covered)
            inner = words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] < len(words.hashes))]
            cut = np.unique(inner[(covered[inner] == 1) & (covered[inner + 1] == 1)])
            opens = np.sort(np.concatenate((np.flatnonzero(turns == 1), cut)))
            closes = np.sort(np.concatenate((np.flatnonzero(turns == -1), cut)))
            text = np.searchsorted(words.first, opens, side="right") - 1
            limits = np.stack((opens - words.first[text], closes - words.first[text]), 1).ravel()
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)) * 2
            pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, dtype=np.int64)
            found = np.searchsorted(pairs // max(len(names), 1), np.arange(batch.num_rows + 1))
            own = pa.ListArray.from_arrays(pa.array(found, pa.int32()), labels.take(pa.array(pairs % max(len(names), 1))))
            before = batch.column(4)
            if len(before.flatten()):
                own = pa.array([a + b for a, b in zip(before.to_pylist(), own.to_pylist(), strict=True)], own.type)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(words.first), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(limits, pa.int64())), own],
                names=["id", "text", "n_words", "spans", "items"],
            )

    return rows


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, items, contaminated`` for every row of ``docs``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z is lower-cased.  An item shorter than ``window`` words is one
    pattern; one without words or text is none.  ``spans`` lists, in pairs, the
    first word and the word after the last one of every passage that patterns
    cover, ``n_hit`` counts the covered words, and ``items`` holds the distinct
    ids of the items found, as sorted strings.  An item without an id covers
    words but isn't listed.  Null and empty documents have no words.  Other
    columns are ignored.

    Items are searched in blocks of about a million words, which bounds what
    each task holds of the benchmark; any further block is one more pass.
    """
    state = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = "id long, text string, n_words long, spans array<long>, items array<string>"
    names, texts, size, passes = [], [], 0, 0
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    for row in rows.toLocalIterator():
        names.append(row.item)
        texts.append(row.text)
        size += len(row.text or "") // 4
        if size >= BLOCK_WORDS:
            state = stored(state.mapInArrow(_scan(names, texts, window), schema))
            names, texts, size, passes = [], [], 0, passes + 1
    if names or not passes:
        state = state.mapInArrow(_scan(names, texts, window), schema)
    ends = F.filter("spans", lambda x, k: k % 2 == 1)
    starts = F.filter("spans", lambda x, k: k % 2 == 0)
    total = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b)
    hit = total(ends) - total(starts)
    return state.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), "spans",
        F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull()))).alias("items"), (hit > 0).alias("contaminated"),
    )
