"""Product codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds in whole numbers, so every run agrees.
Vectors are kept in blocks of neighbours along a Hilbert curve, with the box
and the sum of each block.  Distances between box and entries leave a short
list of entries that can be nearest in it; a block with one such entry is
counted by its sum alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from farelens.llm.storage import stored
from farelens.llm.vectors import numbers, packed

BLOCK = 16
"""Neighbours that share a box."""

CHUNK = 1 << 14
"""Vectors sorted and stored together; bounds a task's memory."""

_SORTED = {"points": T.IntegerType(), "places": T.IntegerType(), "low": T.IntegerType(), "high": T.IntegerType(), "sums": T.LongType()}
"""Columns of a chunk: for each part in turn, what ``_boxes`` returns, row by row."""


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points (rows of whole numbers) along a Hilbert curve through their bounding box."""
    count, axes = points.shape
    bits = max(1, min(16, 62 // axes))
    low, high = points.min(axis=0), points.max(axis=0)
    cells = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:  # undo the turns and mirrorings of each level, from the whole box down
        for axis in range(axes):
            mirrored = (cells[axis] & bit) > 0
            swapped = np.where(mirrored, 0, (cells[0] ^ cells[axis]) & (bit - 1))
            cells[0] = np.where(mirrored, cells[0] ^ (bit - 1), cells[0] ^ swapped)
            cells[axis] ^= swapped
        bit >>= 1
    for axis in range(1, axes):
        cells[axis] ^= cells[axis - 1]
    turned = np.zeros(count, dtype=np.int64)
    bit = top
    while bit > 1:
        turned ^= np.where(cells[-1] & bit, bit - 1, 0)
        bit >>= 1
    cells ^= turned
    key = np.zeros(count, dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(min(axes, 62)):
            key = key << 1 | cells[axis] >> level & 1
    return np.argsort(key, kind="stable")


def _boxes(part: np.ndarray) -> list[np.ndarray]:
    """Sort one part of all vectors into blocks: points, their places (-1 fills the last block), boxes and sums."""
    order = hilbert_order(part)
    fill = -len(order) % BLOCK
    places = np.concatenate([order, np.full(fill, -1)])
    points = part[np.concatenate([order, np.repeat(order[-1:], fill)])].reshape(-1, BLOCK, part.shape[1])
    sums = (points * (places >= 0).reshape(-1, BLOCK, 1)).sum(axis=1)
    return [points, places, points.min(axis=1), points.max(axis=1), sums]


def nearest_entries(points: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per block, the entries that can be nearest to a point in its box, and per point the nearest of these.

    Ties go to the lower entry.
    """
    near = (np.maximum(np.maximum(low[:, None] - entries, entries - high[:, None]), 0) ** 2).sum(axis=2)
    far = (np.maximum(np.abs(entries - low[:, None]), np.abs(entries - high[:, None])) ** 2).sum(axis=2)
    listed = near <= far.min(axis=1, keepdims=True)
    nearest = np.repeat(listed.argmax(axis=1)[:, None], points.shape[1], axis=1)
    open_blocks = np.flatnonzero(listed.sum(axis=1) > 1)
    least = np.full((len(open_blocks), points.shape[1]), np.iinfo(np.int64).max)
    for entry in range(len(entries)):
        rows = np.flatnonzero(listed[open_blocks, entry])
        distance = ((points[open_blocks[rows]] - entries[entry]) ** 2).sum(axis=2)
        closer = distance < least[rows]
        least[rows] = np.where(closer, distance, least[rows])
        nearest[open_blocks[rows]] = np.where(closer, entry, nearest[open_blocks[rows]])
    return listed, nearest


def product_codes(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return ``vec_id, code, error`` and the columns in ``keep`` for every vector, and the codebooks.

    ``vectors`` holds ``vec_id`` and ``embedding`` as ``whole_vectors`` returns
    them, all of one length, cut into ``parts`` consecutive parts of equal
    length, as far as that goes.  Each codebook starts with the parts of the
    vectors with the smallest ids; equal ids are told apart by their vectors.
    A round assigns every part to the nearest entry, ties to the lower one, and
    moves each entry to the floor of its parts' mean; an entry without parts
    stays.  ``code`` has two hex digits per part, ``error`` is the sum of
    squared distances.  An empty table gives an empty result and empty
    codebooks.

    Vectors are sorted and stored once.  A round sends the codebooks out and
    gets a sum and a count for each entry back, whatever the number of vectors.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    width = len(first[0]["embedding"]) if first else parts
    cuts = [k * width // parts for k in range(parts + 1)]
    start = np.array([x["embedding"] for x in first], dtype=np.int64).reshape(len(first), width)
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    rows = packed(vectors.select("vec_id", *keep, "embedding"), CHUNK)
    names = ["vec_id", *keep]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = numbers(batch.column(len(names)), row).reshape(-1, width)
                boxes = zip(*(_boxes(values[:, a:b]) for a, b in zip(cuts, cuts[1:], strict=False)), strict=True)
                lists = [np.concatenate([x.ravel() for x in column]) for column in boxes]
                held = [pa.array([x], to_arrow_type(T.ArrayType(kind))) for x, kind in zip(lists, _SORTED.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(x.slice(row, 1) for x in batch.columns[:-1]), *held], names=[*names, *_SORTED])

    fields = [x for x in rows.schema if x.name in names]
    sorted_fields = [T.StructField(name, T.ArrayType(kind)) for name, kind in _SORTED.items()]
    chunks = stored(rows.mapInArrow(sort, T.StructType([*fields, *sorted_fields])))

    def assigned(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[tuple]:
        """Per chunk: its row, and per part the points, places, sums, short lists and nearest entries of its blocks."""
        for batch in batches:
            for row in range(batch.num_rows):
                points, places, low, high, sums = (numbers(batch.column(batch.schema.get_field_index(x)), row) for x in _SORTED)
                places = places.reshape(parts, -1, BLOCK)
                count = places.shape[1]
                found = []
                for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    own = points[a * count * BLOCK : b * count * BLOCK].reshape(count, BLOCK, b - a)
                    box = [x[a * count : b * count].reshape(count, b - a) for x in (low, high, sums)]
                    found.append((own, places[part], box[2], *nearest_entries(own, box[0], box[1], books[part])))
                yield batch.slice(row, 1), found

    def moved(books: list[np.ndarray]) -> list[np.ndarray]:
        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            added = np.zeros((entries, width + parts), dtype=np.int64)  # sums by component, then counts by part
            for _, found in assigned(batches, books):
                for part, (points, places, sums, listed, nearest) in enumerate(found):
                    alone, to = listed.sum(axis=1) == 1, slice(cuts[part], cuts[part + 1])
                    np.add.at(added[:, to], nearest[alone, 0], sums[alone])
                    nearest = np.where(places >= 0, nearest, -1)
                    added[:, width + part] += np.bincount(nearest[places >= 0], minlength=entries)
                    for entry in range(len(books[part])):
                        added[entry, to] += points[~alone][nearest[~alone] == entry].sum(axis=0)
            entry, position = np.indices(added.shape, dtype=np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(position), pa.array(added.ravel())], names=["entry", "position", "total"])

        parts_added = chunks.select(*_SORTED).mapInArrow(total, "entry int, position int, total long")
        added = np.zeros((entries, width + parts), dtype=np.int64)
        for entry, position, value in parts_added.groupBy("entry", "position").agg(F.sum("total")).collect():
            added[entry, position] = value
        new = []
        for part, book in enumerate(books):
            count = added[: len(book), width + part, None]
            new.append(np.where(count > 0, added[: len(book), cuts[part] : cuts[part + 1]] // np.maximum(count, 1), book))
        return new

    for _ in range(rounds if first else 0):
        books = moved(books)
    final = books

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in assigned(batches, final):
            kept = [x.flatten() for x in row.columns[: len(names)]]
            codes, error = np.zeros((len(kept[0]), parts), dtype=np.uint8), np.zeros(len(kept[0]), dtype=np.int64)
            for part, (points, places, _, _, nearest) in enumerate(found):
                real = places >= 0
                codes[places[real], part] = nearest[real]
                error[places[real]] += ((points - final[part][nearest]) ** 2).sum(axis=2)[real]
            digits = codes.tobytes().hex()
            text = pa.array([digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)])
            yield pa.RecordBatch.from_arrays([*kept, text, pa.array(error)], names=[*names, "code", "error"])

    plain = [T.StructField(x.name, x.dataType.elementType) for x in fields]
    schema = T.StructType([*plain, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return chunks.mapInArrow(encode, schema), books
