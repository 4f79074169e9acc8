"""Jobs over whole tables of made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from farelens.llm import queries

SPACE = " \t\n\v\f\r"


def _documents() -> list[tuple]:
    """Invented texts of uneven sources: repeated ones, empty ones, a very long one and passages of the benchmark."""
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("ba", "Ke", "lo", "mi", "tü") for b in ("ran", "sil", "tom", "ved")]
    prose = lambda count: " ".join(draw.choices(words, k=count))
    texts = [prose(draw.choice([3, 12, 40, 90])) for _ in range(400)] + [None, "", " \n\t", "one", prose(20_000)]
    texts += [texts[7]] * 30 + [texts[9].upper()] * 3
    passages = [x for _, x in _benchmark() if x and "q" in x]
    texts += [f"{prose(20)} {draw.choice(passages)} {prose(5)}" for _ in range(40)]
    sources = ["web", "web", "web", "web", "web", "web", "books", "Zeit", None]
    return [(3 * k + 1, text, draw.choice(sources), "en") for k, text in enumerate(texts)]


def _benchmark() -> list[tuple]:
    draw = random.Random(9)
    item = lambda count: " ".join(f"q{draw.randint(0, 60)}" for _ in range(count))
    return [(f"i{k}", item(draw.choice([4, 10, 11, 25]))) for k in range(12)] + [("none", None), ("blank", " ?! "), ("again", item(10)), ("i1", "Q1, q2")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(_documents(), "doc_id long, text string, source string, lang string")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(_benchmark(), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_benchmark_passages(spark, tables):
    def words(text):
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item, text in _benchmark():
        found = words(text)
        for at in range(max(len(found) - 9, 1 if found else 0)):
            windows[tuple(found[at : at + 10])].add(item)
    sizes = {len(x) for x in windows}
    hits = 0
    rows = {x.doc_id: x for x in queries.benchmark_contamination(spark, tables).collect()}
    for key, text, *_ in _documents():
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(found) - size + 1):
                if named := windows.get(tuple(found[at : at + size])):
                    hit |= set(range(at, at + size))
                    items |= named
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        row = rows[key]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(found), len(hit), len(items), digest, bool(hit))
        hits += bool(hit)
    assert hits >= 40 and len(rows) == len(_documents())


def test_shards_are_near_equal_and_keep_equal_texts_together(spark, tables):
    rows = {x.doc_id: x for x in queries.balanced_shards(spark, tables).collect()}
    sizes, slots, shard_of = defaultdict(int), defaultdict(list), {}
    for key, text, *_ in _documents():
        row, data = rows[key], (text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        assert shard_of.setdefault(text, row.shard) == row.shard
    assert len(rows) == len(_documents()) and set(sizes) == set(range(24))
    longest = max((text or "" for _, text, *_ in _documents()), key=len)  # more than a shard's share by itself
    others = [size for number, size in sizes.items() if number != shard_of[longest]]
    assert max(others) <= 1.05 * min(others)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_sources_come_near_their_targets(spark, tables):
    """Targets found by sharing out what exceeds three times a source's size until nothing does."""
    counts = {key: len([x for x in re.split(f"[{SPACE}]+", text or "") if x]) for key, text, *_ in _documents()}
    source = {key: x for key, _, x, _ in _documents()}
    own = defaultdict(int)
    for key, count in counts.items():
        own[source[key]] += count
    order = sorted((x for x in own if x is not None), key=lambda x: x.encode()) + [None]
    weight = {x: k % 3 + 1 for k, x in enumerate(order)}
    target, free, left = {}, set(own), float(sum(own.values()))
    while free:
        shares = {x: left * weight[x] / sum(weight[y] for y in free) for x in free}
        above = {x for x in free if shares[x] > 3 * own[x]}
        target |= {x: 3.0 * own[x] for x in above} or shares
        left -= sum(target[x] for x in above)
        free = free - above if above else set()
    taken = defaultdict(int)
    rows = queries.source_mix(spark, tables).collect()
    for row in rows:
        name = source[row.doc_id]
        assert (row.size, row.source_size) == (counts[row.doc_id], own[name]) and row.taken <= 3 * row.size
        assert row.target == pytest.approx(target[name])
        taken[name] += row.taken
    # a source may miss its target by a document, and take up a little of what another's longest one leaves
    longest = {x: max(counts[k] for k in counts if source[k] == x) for x in own}
    assert len(rows) == len(counts) and all(abs(taken[x] - target[x]) <= longest[x] + 0.05 * target[x] for x in own)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.source_mix(spark, tables).collect()))
