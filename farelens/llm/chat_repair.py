"""Mend the structure of conversations with the fewest, cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn, or nothing.  Edits and their costs: Keep 0, Rerole to
user or assistant 2, Delete 3, Insert an empty user or assistant turn 2; a
truncated turn that stays costs 1 more.  Blank and repeated turns have to go.
The initials of a conversation's edits, in order, are its audit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
RESTORED, DELETED, INSERTED, LEFT_TRUNCATED = 2, 3, 2, 1

EDITS = np.frombuffer(b"DIKR", dtype=np.uint8)
"""Initials of the edits in ASCII order; arcs of a node stand in this order."""

NEXT = np.array([2, 2, 3, 2])
"""What a user or assistant turn makes of a state: 0 at the start, else the last turn's role (1 system, 2 user, 3 assistant)."""

KEPT = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])
"""The state after keeping a turn, by state and role (0 any other); -1 where it can't stay."""

FAR = 1 << 40
"""Cost of what isn't possible."""

TOGETHER = 1 << 14
"""Turns whose conversations are worked on at once; a longer conversation comes alone."""

_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _ordered(turns: DataFrame, *more: Column) -> DataFrame:
    """Bring each conversation's turns together, in the order of turn (nulls first), role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *more, F.col("turn").asc_nulls_first(), "role", "text")


def _turns(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """The least cost from each state if up to two turns may be inserted first; more never pay."""
    once = np.minimum(cost, INSERTED + cost[:, NEXT])
    return np.minimum(cost, INSERTED + once[:, NEXT])


def _least_costs(last: np.ndarray, counts: np.ndarray, role: np.ndarray, truncated: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """Cost of mending what follows, for every place (one before each turn and one at the end) and state.

    Conversations are worked through together, from their ends.
    """
    costs = np.full((len(role), 4), FAR)
    longest_first = np.argsort(-counts, kind="stable")
    sizes = -counts[longest_first]
    for back in range(counts.max(initial=0) + 1):
        at = last[longest_first[: np.searchsorted(sizes, -back, side="right")]] - back
        if back == 0:
            costs[at] = _with_inserts(np.array([[0, FAR, FAR, 0]]))
            continue
        after, to = costs[at + 1], KEPT[:, role[at]].T
        kept = np.where(to < 0, FAR, np.take_along_axis(after, np.maximum(to, 0), axis=1))
        stays = np.minimum(kept, RESTORED + after[:, NEXT]) + LEFT_TRUNCATED * truncated[at, None]
        stays[lost[at]] = FAR
        costs[at] = _with_inserts(np.minimum(DELETED + after, stays))
    return costs


def _audits(first: np.ndarray, last: np.ndarray, costs: np.ndarray, role: np.ndarray, truncated: np.ndarray, lost: np.ndarray) -> list[str]:
    """The ASCII-least cheapest audit of every conversation, whose places run from ``first`` to ``last``.

    Nodes are pairs of place and state, numbered 4 * place + state; arcs are
    edits that lie on a cheapest way.  Edits of one node differ in their
    initials, so the least initial ranks audits of length one and gives each
    node a pointer.  Ranks and pointers for twice the length follow from those
    of a node and of the node that it points to.  Conversations that start with
    equal ranks have the same audit; one path is read for all of them.
    """
    place, state = np.divmod(np.arange(costs.size), 4)
    after = np.minimum(place + 1, len(role) - 1)
    kept = KEPT[state, role[place]]
    to = np.stack([4 * after + state, 4 * place + NEXT[state], 4 * after + np.maximum(kept, 0), 4 * after + NEXT[state]], axis=1)
    left = LEFT_TRUNCATED * truncated[place]
    weight = np.stack([np.full(len(place), DELETED), np.full(len(place), INSERTED), left, left + RESTORED], axis=1)
    weight[kept < 0, 2] = FAR
    weight[lost[place], 2:] = FAR
    ends = np.zeros(len(role), dtype=bool)
    ends[last] = True
    weight[np.ix_(ends[place], [0, 2, 3])] = FAR
    cheapest = weight + costs.ravel()[to] == costs.ravel()[:, None]
    over = ends[place] & (costs.ravel() == 0)
    edit = cheapest.argmax(axis=1)
    pointer = np.where(over, np.arange(len(place)), to[np.arange(len(place)), edit]).astype(np.int32)
    rank = np.where(over, 0, edit + 1)
    pointers = [pointer]
    while not over[pointer].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]

    _, sample, same = np.unique(rank[4 * first], return_index=True, return_inverse=True)
    nodes = 4 * first[sample]
    which = np.flatnonzero(~over[nodes])
    nodes, step = nodes[which], np.zeros(len(which), dtype=np.int64)
    for level in range(len(pointers) - 1, -1, -1):
        ahead = pointers[level][nodes]
        more = ~over[ahead]
        nodes, which, step = (np.concatenate(x) for x in ((nodes, ahead[more]), (which, which[more]), (step, (step + (1 << level))[more])))
    letters = EDITS[edit[nodes[np.lexsort((step, which))]]].tobytes().decode()
    ends_at = np.cumsum(np.bincount(which, minlength=len(sample)))
    texts = [letters[a:b] for a, b in zip([0, *ends_at], ends_at, strict=False)]
    return [texts[x] for x in same]


def _examine(turns: pa.Table) -> pa.RecordBatch:
    """Count the faults of whole conversations and find their audits."""
    number = lambda name: turns[name].cast(pa.int64()).fill_null(0).to_numpy()
    conversation, turn, role, one, two = (number(x) for x in ("conv_id", "turn", "initial", "one", "two"))
    blank, cut, dated, named = (number(x).astype(bool) for x in ("blank", "cut", "dated", "named"))
    rows = len(conversation)
    new = np.ones(rows, dtype=bool)
    new[1:] = (conversation[1:] != conversation[:-1]) | (named[1:] != named[:-1])
    start, group = np.flatnonzero(new), np.cumsum(new) - 1
    counts = np.diff([*start, rows])
    total = lambda marked: np.bincount(group[marked], minlength=len(start))

    order = np.lexsort((np.arange(rows), two, one, group))
    again = np.zeros(rows, dtype=bool)
    again[order[1:]] = (group[order[1:]] == group[order[:-1]]) & (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
    duplicate = again & ~blank
    truncated = cut & ~blank & ~duplicate
    pair = np.flatnonzero(~new)
    sound = np.isin(4 * role[pair - 1] + role[pair], (4 * 1 + 2, 4 * 2 + 3, 4 * 3 + 2))
    fresh = dated & np.concatenate([[True], new[1:] | ~dated[:-1] | (turn[1:] != turn[:-1])])
    known = total(dated) > 0
    low = np.where(known, turn[np.minimum(start + counts - total(dated), rows - 1)], 0)
    gaps = np.where(known, turn[start + counts - 1] - low + 1 - total(fresh), 0)

    # one more place at the end of each conversation
    first = start + np.arange(len(start))
    last = first + counts
    place = np.arange(rows) + group
    roles, flags = np.zeros(rows + len(start), dtype=np.int64), np.zeros((2, rows + len(start)), dtype=bool)
    roles[place], flags[0, place], flags[1, place] = role, truncated, blank | duplicate
    costs = _least_costs(last, counts, roles, *flags)
    columns = {
        "gaps": gaps, "blank": total(blank), "duplicate": total(duplicate), "truncated": total(truncated),
        "illegal": total(pair[~sound]), "cost": costs[first, 0],
    }
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].take(pa.array(start)).combine_chunks(), *(pa.array(x.astype(np.int64)) for x in columns.values()),
         pa.array(_audits(first, last, costs, roles, *flags), pa.string())],
        names=["conv_id", *columns, "audit"],
    )


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no conversation is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids = batch.column(0)
        if sum(x.num_rows for x in held) >= TOGETHER:
            open_id = held[-1].column(0)[-1].as_py()
            same = ids.is_null() if open_id is None else pc.fill_null(pc.equal(ids, open_id), False)
            more = int(np.argmin(np.append(same.to_numpy(zero_copy_only=False), False)))
            held.append(batch.slice(0, more))
            if more == batch.num_rows:
                continue
            yield pa.Table.from_batches(held)
            held, batch = [], batch.slice(more)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def chat_audits(turns: DataFrame) -> DataFrame:
    """Return the faults and the cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps`` is the number of turn numbers missing between the first and last.
    A turn counts for its first fault only: ``blank`` (white space at most),
    ``duplicate`` (same role and text earlier) or ``truncated`` (doesn't end in
    a full stop, question or exclamation mark).  ``illegal`` counts neighbours
    whose roles don't follow one another.  Roles are told by their initials.
    Of equally cheap audits the ASCII-least is taken.

    Turns are ordered by number, nulls first, then role and text.  A null role
    or text counts as empty; turns without a conv_id form one conversation.
    Other columns are ignored; an empty table gives an empty result.

    An audit has a letter for every turn, so one task handles a conversation;
    it holds numbers for each turn, never the texts.
    """
    initial = F.left("role", F.lit(1))
    solid = F.rtrim("text", F.lit(SPACE))
    narrow = _ordered(_turns(turns)).select(
        "conv_id", "turn", F.col("turn").isNotNull().alias("dated"), F.col("conv_id").isNotNull().alias("named"),
        F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0).alias("initial"),
        (solid == "").alias("blank"), (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit("again"), "text", "role").alias("two"),
    )
    return narrow.mapInArrow(lambda batches: map(_examine, _whole(batches)), _AUDIT)


def repaired_chats(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the ``audit`` of every conversation: conv_id, place (from 0), role, text.

    A conversation's turns are returned in order by one task, one after the
    other, so its texts are never held together.
    """
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    told = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    sides = _ordered(told.union(rows), F.col("audit").isNull())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place = "", 0, 0, 0
        for batch in batches:
            done: list[tuple] = []

            def add(conversation: int | None, role: str, text: str) -> None:
                nonlocal state, place
                done.append((conversation, place, role, text))
                state, place = {"s": 1, "u": 2, "a": 3}[role[0]], place + 1

            def insert(conversation: int | None) -> None:
                nonlocal at
                while edits[at : at + 1] == "I":
                    add(conversation, ("user", "assistant")[NEXT[state] - 2], "")
                    at += 1

            for conversation, _, role, text, audit in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if audit is not None:
                    edits, at, state, place = audit, 0, 0, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        add(conversation, role if edit == "K" else ("user", "assistant")[NEXT[state] - 2], text)
                insert(conversation)
            if done:
                columns = zip(*done, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=["conv_id", "place", "role", "text"])

    return sides.select("conv_id", "turn", "role", "text", "audit").mapInArrow(apply, "conv_id long, place long, role string, text string")
