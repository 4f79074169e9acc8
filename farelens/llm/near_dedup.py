"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles.  Texts with equal sets are one class, and
one member of each class takes part in the join.  In each of several
independent trees a document follows the path of its minwise tokens: the
documents of a node that is too large branch by their token of the next level.
Small nodes are compared exhaustively on short sketches.  Two documents of
similarity J stay together for d levels with a chance of J^d, so a few trees
find nearly every pair.  Nodes that are still too large after the last level are
compared as pairs of blocks, so that any two of their documents meet.  Whatever
a sketch suggests is confirmed on the full sets before it links two documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.marks import with_mark
from farelens.llm.storage import stored
from farelens.llm.words import Sets, pieces, shingle_sets, split_words

SLOTS = 128
"""Minwise values per document; a sketch keeps 16 bits of each."""
TREES = 8
LEVELS = 5
NODE = 1024
"""Most documents of a node that is compared exhaustively."""
PIVOTS = 8
"""Documents of an oversized last node that are compared with all the others first, to find large components early."""


def _multipliers() -> np.ndarray:
    return np.random.default_rng(20).integers(1 << 20, 1 << 32, SLOTS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def minwise(sets: Sets) -> np.ndarray:
    """One row of ``SLOTS`` minwise values per set; no set may be empty."""
    short = (sets.values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets.first) - 1, SLOTS), dtype=np.uint32)
    at, last = 0, len(sets.first) - 1
    while at < last:  # blocks that stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(sets.first, sets.first[at] + (1 << 16), side="right")) - 1)
        block, first = short[sets.first[at] : sets.first[to]], sets.first[at:to] - sets.first[at]
        for slot, factor in enumerate(_MULTIPLIERS):
            out[at:to, slot] = np.minimum.reduceat(block * factor, first)
        at = to
    return out


_MULTIPLIERS = _multipliers()


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _spread(used: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` at the rows that are ``used``, null elsewhere."""
    return values.take(pa.array(np.cumsum(used) - 1, mask=~used))


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Per document (id, text): set size, 128-bit print of the set, path tokens and sketch (null for empty sets)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(split_words(batch.column(1)), width)
            sizes = np.diff(sets.first)
            used = sizes > 0
            full = Sets(sets.values, np.concatenate((sets.first[:-1][used], sets.first[-1:])))
            if used.any():
                low = minwise(full)
                sums = np.stack(
                    [np.add.reduceat(full.values, full.first[:-1]), np.bitwise_xor.reduceat(full.values, full.first[:-1])], 1
                )
            else:
                low, sums = np.empty((0, SLOTS), dtype=np.uint32), np.empty((0, 2), dtype=np.uint64)
            columns = [_binary(sums), _binary(low[:, : TREES * LEVELS]), _binary(low.astype(np.uint16))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(_spread(used, c) for c in columns)],
                names=["id", "size", "print", "tokens", "sketch"],
            )

    return docs.mapInArrow(rows, "id long, size long, print binary, tokens binary, sketch binary")


def shingle_arrays(docs: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each document (id, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(split_words(batch.column(1)), width)
            lists = pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(sets.values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "shingles"])

    return docs.mapInArrow(rows, "id long, shingles array<long>")


def _nodes(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Place documents (id, tokens) in the small nodes of every tree: node, id.

    Also return the documents of nodes that are too large after the last level
    (node, id, members), if there are any.
    """
    steps = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    token = lambda level: F.expr("substring(tokens, 4 * (tree * {0} + {1}) + 1, 4)".format(LEVELS, level))
    path, paths = F.col("tree").cast("long"), []
    for level in range(LEVELS):
        path = F.xxhash64(path, token(level))
        paths.append(path)
    open_rows = members.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "id", F.array(*paths).alias("paths")
    )
    placed = None
    for level in range(LEVELS):
        rows = open_rows.withColumn("node", F.col("paths")[level])
        counts = rows.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        rows = stored(rows.join(counts, "node"))
        small = rows.where(F.col("members") <= NODE).select("node", "id")
        placed = small if placed is None else placed.union(small)
        large = rows.where(F.col("members") > NODE)
        if large.isEmpty():
            return placed, None
        open_rows = large.drop("node", "members")
    return placed, large.select("node", "id", "members")


def _blocks(rows: DataFrame) -> DataFrame:
    """Cut oversized nodes of very similar documents into blocks that share some documents."""
    count = F.ceil(F.col("members") * 2 / NODE).cast("int")
    inside = rows.select(F.xxhash64("node", F.pmod(F.xxhash64("id"), count)).alias("node"), "id")
    chosen = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id")).getField("id") for k in range(PIVOTS)]
    pivots = rows.groupBy("node", "members").agg(F.array_distinct(F.array(*chosen)).alias("ids"))
    blocks = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("members") * 2 / NODE) - 1)
    shared = pivots.select("node", F.explode(blocks).alias("block"), "ids")
    return inside.union(shared.select(F.xxhash64("node", "block"), F.explode("ids"))).distinct()


def _groups(large: DataFrame) -> DataFrame:
    """Unite oversized nodes that share documents, which saves comparing them once per tree: group, id."""
    lowest = large.groupBy("id").agg(F.min("node").alias("b"))
    links = large.join(lowest, "id").select(F.col("node").alias("a"), "b").distinct()
    united = connected_components(links).select(F.col("id").alias("node"), "component")
    return large.join(united, "node", "left").select(F.coalesce("component", "node").alias("group"), "id").distinct()


def _block_pairs(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Nodes (node, id, component) in which any two documents of a group meet unless one component holds both.

    A component of more than half a node has blocks of its own, which need not
    meet each other; the other documents of a group share blocks.
    """
    rows = groups.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = rows.groupBy("group", "component").agg(F.count("*").alias("size"))
    bundle = F.when(F.col("size") * 2 > NODE, F.xxhash64("group", "component")).otherwise(F.col("group"))
    rows = stored(rows.join(sizes, ["group", "component"]).select("group", "id", "component", bundle.alias("bundle")))
    bundles = rows.groupBy("group", "bundle").agg(F.ceil(F.count("*") * 2 / NODE).alias("parts"))
    blocks = bundles.select("group", "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    blocks = stored(blocks.select("group", "bundle", F.xxhash64("bundle", "part").alias("block")))
    other = blocks.select("group", F.col("bundle").alias("bundle_b"), F.col("block").alias("block_b"))
    meet = (F.col("block") <= F.col("block_b")) & ((F.col("bundle") != F.col("bundle_b")) | (F.col("bundle") == F.col("group")))
    pairs = blocks.join(other, "group").where(meet)
    pairs = pairs.select(F.xxhash64("block", "block_b").alias("node"), F.explode(F.array_distinct(F.array("block", "block_b"))).alias("block"))
    placed = rows.join(bundles.select("bundle", "parts"), "bundle")
    placed = placed.select("id", "component", F.xxhash64("bundle", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("block"))
    return placed.join(pairs, "block").select("node", "id", "component")


def _forest(alike: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest over the pairs of at least ``least`` equal slots, most alike first."""
    edges, count = [], len(alike)
    best, parent, waiting = np.full(count, -1, dtype=np.int32), np.zeros(count, dtype=np.int64), np.ones(count, dtype=bool)
    for _ in range(count):
        at = int(np.argmax(np.where(waiting, best, -2)))
        if best[at] >= least:
            edges.append((int(parent[at]), at))
        waiting[at] = False
        closer = alike[at] > best
        best[closer], parent[closer] = alike[at][closer], at
    return edges


def _equal_slots(sketches: np.ndarray) -> np.ndarray:
    if len(sketches) <= 32:
        return (sketches[:, None] == sketches[None]).sum(2, dtype=np.int16)
    alike = np.zeros((len(sketches), len(sketches)), dtype=np.uint8)
    for slot in np.ascontiguousarray(sketches.T):
        alike += slot[:, None] == slot[None]
    return alike.astype(np.int16)


def _by_node(batches: Iterator[pa.RecordBatch], convert) -> Iterator[list[np.ndarray]]:
    """Join sorted batches so that no node (first column) is split; ``convert`` gives a batch's arrays."""
    held: list[np.ndarray] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        new = convert(batch)
        held = [np.concatenate(x) for x in zip(held, new, strict=True)] if held else new
        whole = int(np.searchsorted(held[0], held[0][-1]))  # the last node may go on
        if whole:
            yield [x[:whole] for x in held]
            held = [x[whole:] for x in held]
    if held:
        yield held


def _limits(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(node)) + 1, [len(node)]))
    return cuts[:-1], np.diff(cuts)


def _compare(nodes: DataFrame, least: int, rest: bool) -> DataFrame:
    """Likely links (a, b) inside each node (node, id, component, sketch), by sketches.

    Unless ``rest``, a spanning forest of the likely links.  Else all likely
    links between different components; where a node has more than two for each
    of its documents, the documents (a) and the node instead.
    """

    def pairs(node, ids, comps, sketches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        starts, sizes = _limits(node)
        two = starts[sizes == 2]
        two = two[(sketches[two] == sketches[two + 1]).sum(1) >= least]
        two = two[comps[two] != comps[two + 1]]
        yield ids[two], ids[two + 1], np.zeros(len(two), dtype=np.int64)
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            own, comp = ids[start : start + size], comps[start : start + size]
            if rest and (comp == comp[0]).all():
                continue
            alike = _equal_slots(sketches[start : start + size])
            if rest:
                a, b = np.nonzero(np.triu(alike >= least, 1) & (comp[:, None] != comp[None]))
                if len(a) > 2 * size:
                    yield own, own, np.full(size, node[start])
                    continue
            else:
                a, b = np.array(_forest(alike, least), dtype=np.int64).reshape(-1, 2).T
            yield own[a], own[b], np.zeros(len(a), dtype=np.int64)

    def convert(batch: pa.RecordBatch) -> list[np.ndarray]:
        flat = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint16).reshape(-1, SLOTS)
        return [*(batch.column(k).to_numpy() for k in range(3)), flat]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _by_node(batches, convert):
            a, b, node = (np.concatenate(x) for x in zip(*pairs(*held), strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(node)], names=["a", "b", "node"])

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(rows, "a long, b long, node long").distinct()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int((times > 1).sum()), 4096):
        part = slice(*np.searchsorted(column, (first, first + 4096)))
        block = np.zeros((len(sets), 4096), dtype=np.float32)
        block[owner[part], column[part] - first] = 1
        out += block @ block.T
    return out


def _confirmed_inside(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components of each node (node, id, component, shingles), by full sets."""

    def convert(batch: pa.RecordBatch) -> list[np.ndarray]:
        sets = np.empty(batch.num_rows, dtype=object)
        for k, x in enumerate(batch.column(3)):
            sets[k] = x.values.to_numpy()
        return [*(batch.column(k).to_numpy() for k in range(3)), sets]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, ids, comps, sets in _by_node(batches, convert):
            for start, size in zip(*_limits(node), strict=True):
                own, comp = ids[start : start + size], comps[start : start + size]
                common, sizes = _common(list(sets[start : start + size])), np.array([len(x) for x in sets[start : start + size]])
                linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
                linked |= comp[:, None] == comp[None]
                a, b = np.array(_forest(linked.astype(np.int16), 1), dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(rows, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets are at least ``percent`` % similar."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
        .where(F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, A-Z lower-cased.
    Documents whose sets of ``width``-word shingles are at least ``percent`` %
    similar (intersection to union) are linked; ``component_id`` is the smallest
    id reachable over links and ``kept`` marks the row that has it.  A text
    shorter than ``width`` words is one shingle.  Empty and null texts have no
    shingles and no links.  Rows without an id get the component of an equal
    text, else null.  Other columns are ignored; an empty table gives none.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stored(fingerprints(docs, width))
    share = percent / 100
    least = math.floor(SLOTS * (share - 4 * math.sqrt(share * (1 - share) / SLOTS)))
    classes = prints.where("size > 0").groupBy("print").agg(F.min("id").alias("id"))
    members = prints.join(classes, ["id", "print"], "left_semi").dropDuplicates(["id"])

    sketches = members.select("id", "sketch")
    nodes, large = _nodes(members.select("id", "tokens"))
    first = (nodes if large is None else nodes.union(_blocks(large))).join(sketches, "id")
    likely = stored(_compare(first.select("node", "id", F.col("id").alias("component"), "sketch"), least, rest=False).drop("node"))
    ids = likely.select(F.col("a").alias("id")).union(likely.select("b"))
    if large is not None:
        groups = stored(_groups(large))
        ids = ids.union(groups.select("id"))
    ids = stored(ids.distinct())
    linked = with_mark(docs, ids, "id", "linked").where("linked").select("id", "text")
    sets = stored(shingle_arrays(linked.join(ids, "id", "left_semi"), width).dropDuplicates(["id"]))
    links = stored(_confirmed(likely, sets, percent))
    found = stored(connected_components(links))

    inside = nodes.join(ids, "id", "left_semi").join(found, "id", "left")
    inside = inside.select("node", "id", F.coalesce("component", "id").alias("component"))
    if large is not None:
        inside = inside.union(_block_pairs(groups, found))
    others = stored(_compare(inside.join(sketches, "id").select("node", "id", "component", "sketch"), least, rest=True))
    dense = others.where("a = b").select("node", F.col("a").alias("id")).join(sets, "id").join(found, "id", "left")
    dense = dense.select("node", "id", F.coalesce("component", "id").alias("component"), "shingles")
    single = others.where("a <> b").select("a", "b").join(likely, ["a", "b"], "left_anti")
    more = links.union(_confirmed(single, sets, percent)).union(_confirmed_inside(dense, percent))
    found = connected_components(more)

    groups = classes.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    joined = prints.select("id", "size", "print").join(groups, "print", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )
