"""Mending of conversations against a plain search for the cheapest edits.  All chat turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from farelens.llm import chat_repair
from farelens.llm.queries import repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
FULL = {"u": "user", "a": "assistant"}


def _cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Search all edits of (role, text, fault) by cost, then audit."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, said = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(said)
        then = follows[last]
        heapq.heappush(waiting, (cost + 2, audit + "I", at, then, (*said, f"{FULL[then]}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, last, said))
            if fault in (None, "truncated"):
                cost += fault is not None
                heapq.heappush(waiting, (cost + 2, audit + "R", at + 1, then, (*said, f"{FULL[then]}:{text}")))
                if role[:1] == then or (role[:1] == "s" and last == ""):
                    heapq.heappush(waiting, (cost, audit + "K", at + 1, role[:1], (*said, f"{role}:{text}")))


def _faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        solid = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _conversations() -> dict[int | None, list[tuple]]:
    """Invented conversations of up to 40 turns, among them long, empty and odd ones."""
    draw = random.Random(11)
    said = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Yes. \t", "é漢😀.", "Go on.", "Well", "Right."]
    roles = ["user", "assistant"] * 6 + ["system", "tool", ""]
    found = {k: [(n, draw.choice(roles), draw.choice(said) + str(draw.choice(["", "", n])) * draw.randint(0, 1)) for n in range(draw.choice([1, 2, 3, 5, 8, 40]))] for k in range(300)}
    found[None] = [(0, "user", "Hi."), (1, "assistant", "Hi."), (1, "assistant", "Hi."), (9, "user", "x" * 200_000)]
    found[-5] = [(None, None, None), (None, "user", "A."), (4, "user", None), (7, "assistant", "B.")]
    return found


def _sorted(turns: list[tuple]) -> list[tuple]:
    plain = [(turn, role or "", text or "") for turn, role, text in turns]
    return sorted(plain, key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))


@pytest.fixture(scope="module")
def table(spark):
    rows = [(k, *turn, "clash") for k, turns in _conversations().items() for turn in turns]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("together", [1, 64, 1 << 14])
def test_repairs_equal_plain_search(table, monkeypatch, together):
    monkeypatch.setattr(chat_repair, "TOGETHER", together)
    found = {x.conv_id: x for x in repair_digests(table).collect()}
    assert found.keys() == _conversations().keys()
    for key, turns in _conversations().items():
        turns = _sorted(turns)
        faults = _faults([x[1:] for x in turns])
        cost, audit, said = _cheapest([(role, text, fault) for (_, role, text), fault in zip(turns, faults, strict=True)])
        numbers = [x[0] for x in turns if x[0] is not None]
        row = found[key]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(said).encode()).hexdigest()
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))


def test_one_long_conversation(spark):
    """Twenty thousand turns, each third one missing."""
    turns = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(30_000) if k % 3 != 2]
    row = chat_repair.chat_audits(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    inserted, reroled, deleted = (row.audit.count(x) for x in "IRD")
    assert len(row.audit) - inserted == len(turns) and row.gaps == 9_999
    assert row.cost == 2 * inserted + 2 * reroled + 3 * deleted


def test_repaired_turns_and_nothing(spark, table):
    turns = spark.createDataFrame(
        [(1, 1, "user", "Hi."), (1, 2, "user", "Bye."), (2, 1, "assistant", "Well.")], "conv_id long, turn long, role string, text string"
    )
    audits = chat_repair.chat_audits(turns)
    assert dict(audits.select("conv_id", "audit").collect()) == {1: "KR", 2: "IK"}
    said = sorted(tuple(x) for x in chat_repair.repaired_chats(turns, audits).collect())
    assert said == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Bye."), (2, 0, "user", ""), (2, 1, "assistant", "Well.")]
    assert repair_digests(table.limit(0)).count() == 0
