"""Vector search and vector codes against plain numpy, odd vectors included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import vector_codes
from farelens.llm.vector_search import nearest
from farelens.llm.vectors import LARGEST, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
WIDTH, COUNT = 16, 700


def _vectors() -> np.ndarray:
    """Invented vectors; a third of them are alike, as are all scores with them."""
    values = np.random.default_rng(5).normal(size=(COUNT, WIDTH)).astype(np.float32)
    values[::3] = values[0]
    return values


@pytest.fixture(scope="module")
def table(spark):
    odd = [None, [], [None] * WIDTH, [float("nan")] * WIDTH, [float("inf")] * WIDTH, [1.0] * (WIDTH + 1)]
    rows = [(k, x.tolist(), k % 3 or None, "clash") for k, x in enumerate(_vectors())]
    rows += [(COUNT + k, x, 1, None) for k, x in enumerate(odd)] + [(None, [1.0] * WIDTH, 1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _plain_nearest(values: np.ndarray, asks: range, k: int) -> set[tuple]:
    found = set()
    for query in asks:
        scores = values @ values[query]
        order = [x for x in np.lexsort((np.arange(len(values)), -scores)) if x != query][:k]
        found |= {(query, rank + 1, int(x), int(scores[x])) for rank, x in enumerate(order)}
    return found


def test_whole_vectors_leave_out_unusable_ones(table, spark):
    whole = whole_vectors(table, scale=64)
    assert {x.vec_id: x.embedding for x in whole.collect()} == dict(enumerate(np.floor(_vectors().astype(float) * 64).astype(int).tolist()))
    far = spark.createDataFrame([(1, [3e38, -3e38])], "vec_id long, embedding array<float>")
    assert whole_vectors(far, scale=64).first().embedding == [LARGEST, -LARGEST]


@pytest.mark.parametrize("k", [1, 20, COUNT + 5])
def test_nearest_equals_comparing_all(table, monkeypatch, k):
    monkeypatch.setattr("farelens.llm.vector_search.CANDIDATES", 64)
    monkeypatch.setattr("farelens.llm.vector_search.QUERIES", 4)
    whole = whole_vectors(table, scale=64)
    found = nearest(whole, whole.where(F.col("vec_id") % 50 == 0), k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    values = np.floor(_vectors().astype(float) * 64).astype(np.int64)
    rows = [tuple(x) for x in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain_nearest(values, range(0, COUNT, 50), k)


def test_nearest_is_exact_beyond_floating_point(spark):
    big = [(k, [LARGEST - k, LARGEST, 1 - k]) for k in range(40)]
    whole = spark.createDataFrame(big, "vec_id long, embedding array<int>")
    values = np.array([x for _, x in big], dtype=np.int64)
    assert {tuple(x) for x in nearest(whole, whole.where("vec_id < 3"), 5).collect()} == _plain_nearest(values, range(3), 5)


def test_nearest_with_repeated_rows_and_nothing(table):
    whole = whole_vectors(table, scale=64)
    twice = whole.union(whole)
    best = nearest(twice, twice.where("vec_id = 7"), 3).collect()
    values = np.floor(_vectors().astype(float) * 64).astype(np.int64)
    scores = np.repeat(np.delete(values @ values[7], 7), 2)
    assert [x.rank for x in best] == [1, 2, 3] and [x.score for x in best] == sorted(scores.tolist(), reverse=True)[:3]
    assert nearest(whole, whole.limit(0), 3).count() == 0
    assert nearest(whole.limit(0), whole.where("vec_id = 7"), 3).count() == 0


def test_hilbert_order_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    walk = grid[vector_codes.hilbert_order(grid)]
    assert np.abs(np.diff(walk, axis=0)).sum(axis=1).max() == 1


def test_short_lists_hold_the_nearest_entry():
    random = np.random.default_rng(3)
    points = np.sort(random.integers(-60, 60, size=(200, 16, 2)), axis=0)
    entries = random.integers(-60, 60, size=(9, 2))
    entries[4] = entries[2]
    listed, found = vector_codes.nearest_entries(points, points.min(axis=1), points.max(axis=1), entries)
    plain = ((points[:, :, None] - entries) ** 2).sum(axis=3).argmin(axis=2)
    assert (found == plain).all() and listed.sum() < listed.size


def _plain_codes(values: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[str], list[int], list]:
    codes, error, books = [], np.zeros(len(values), dtype=np.int64), []
    for part in np.split(values, parts, axis=1):
        book = part[:entries].copy()
        distances = lambda: ((part[:, None] - book) ** 2).sum(axis=2)
        for _ in range(rounds):
            nearest_entry = distances().argmin(axis=1)
            for entry in set(nearest_entry):
                mine = part[nearest_entry == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
        codes.append(distances().argmin(axis=1))
        error += distances().min(axis=1)
        books.append(book.tolist())
    return ["".join(f"{x:02x}" for x in row) for row in np.array(codes).T], error.tolist(), books


@pytest.mark.parametrize("count", [COUNT, 10])
def test_codes_equal_plain_rounds(table, monkeypatch, count):
    monkeypatch.setattr(vector_codes, "CHUNK", 100)
    whole = whole_vectors(table, scale=4096).where(F.col("vec_id") < count)
    found, books = vector_codes.product_codes(whole, keep=("label",))
    codes, error, plain = _plain_codes(np.floor(_vectors()[:count].astype(float) * 4096).astype(np.int64), 8, 16, 6)
    assert [x.tolist() for x in books] == plain
    rows = sorted(found.collect())
    assert [(x.vec_id, x.label, x.code, x.error) for x in rows] == [(k, k % 3 or None, codes[k], error[k]) for k in range(count)]


def test_codes_of_nothing(table):
    found, books = vector_codes.product_codes(whole_vectors(table.limit(0), scale=4096))
    assert found.count() == 0 and found.columns == ["vec_id", "code", "error"] and len(books) == 8
