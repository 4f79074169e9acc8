"""Conversations as training windows of limited length.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Every window starts with the conversation's system turn and a few turns of the
window before it; these repeated turns, like all that the assistant did not
say, are outside the loss mask, so every answer is learned once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.ordering import running_total
from farelens.llm.storage import stored
from farelens.llm.token_count import with_tokens

TURN, SAID, END = "<|turn|>", "<|said|>", "<|end|>"
_CONTROL = re.compile(r"([<\[])(\\*)(\|turn\|>|\|said\|>|\|end\|>|/?s>|/?INST\])")
"""The template's own marks and those of other common templates, with any number of backslashes after the first character."""
SEAM = 2
"""Tokens that ``|><|`` between two turns may take beyond those of its halves."""
SPAN = 8
"""A task formats turns of about this many windows at a time."""


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none is left whole."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda x: x[1] + x[2][1:] + x[3], text)


def render(turns: list[Turn], repeated: int) -> tuple[str, list[int]]:
    """Format turns; also the limits, in characters, of what is learned: assistant texts after the first ``repeated`` turns."""
    parts, mask, size = [], [], 0
    for k, turn in enumerate(turns):
        head, text = f"{TURN}{escape(turn.role)}{SAID}", escape(turn.text)
        if k >= repeated and turn.role == "assistant":
            mask += [size + len(head), size + len(head) + len(text)]
        parts += [head, text, END]
        size += len(head) + len(text) + len(END)
    return "".join(parts), mask


def parse(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    turns = (x.partition(SAID) for x in text.replace(TURN, "").split(END)[:-1])
    return [(unescape(role), unescape(said)) for role, _, said in turns]


def windows(turns: list[Turn], system: Turn | None, before: list[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Cut turns into windows; yield the turns of each and how many of them are repeated.

    ``before`` are turns that went before.  ``system`` is repeated in every
    window after the one that has it as its own turn.
    """

    def context(last: list[Turn]) -> list[Turn]:
        kept, room = [], history
        for turn in reversed(last):
            room -= turn.tokens
            if room < 0:
                break
            if turn is not system:
                kept.append(turn)
        return ([system] if known else []) + kept[::-1]

    known = system is not None and not any(x is system for x in turns)
    lead, own = context(before), []
    room = budget - sum(x.tokens for x in lead)
    for turn in turns:
        if own and turn.tokens > room:
            yield lead + own, len(lead)
            known = known or any(x is system for x in own)
            lead, own = context(own), []
            room = budget - sum(x.tokens for x in lead)
        own.append(turn)
        room -= turn.tokens
    if own:
        yield lead + own, len(lead)


def chat_windows(turns: DataFrame, vocabulary: str, budget: int = 1024, history: int = 128) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) into windows of at most ``budget`` tokens.

    Returns ``conv_id, place, text, repeated, mask``: ``place`` orders the
    windows of a conversation, the first ``repeated`` turns are context, and
    ``mask`` lists start and end of each learned passage in characters.  Tokens
    are those of ``vocabulary``, the content of a vocabulary file, over each
    formatted turn, and ``SEAM`` more for what may change where turns meet.
    Only a turn that exceeds the budget with what is repeated before it makes a
    longer window, of which it is the only new turn.

    Turns are ordered by number, null last, equal numbers by role and text;
    repeated rows are turns of their own.  Null roles and texts count as empty.
    Rows without a conversation form one together.  Other columns are ignored.

    Long conversations are dealt out in spans of several windows, so no task
    needs all turns of one.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    safe = lambda column: F.regexp_replace(column, _CONTROL.pattern, r"$1\\$2$3")
    formatted = F.concat(F.lit(TURN), safe("role"), F.lit(SAID), safe("text"), F.lit(END))
    counted = stored(with_tokens(rows, formatted, vocabulary, "tokens"))  # ordering reads the rows twice
    rows = counted.withColumn("tokens", F.col("tokens") + SEAM)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.xxhash64("text"), F.col("tokens")]
    summed = running_total(rows, order, "tokens", "total")
    same = F.col("conv_id").eqNullSafe(F.col("whole"))
    starts = summed.groupBy(F.col("conv_id").alias("whole")).agg(F.min(F.col("total") - F.col("tokens")).alias("zero"))
    placed = summed.join(starts, same).select("conv_id", "role", "text", "tokens", (F.col("total") - F.col("zero")).alias("end"))
    size = budget * SPAN
    span, following = F.floor((F.col("end") - F.col("tokens")) / size), F.floor(F.col("end") / size)
    placed = placed.withColumn("span", span)
    own = placed.withColumn("kind", F.lit(2))
    nearby = F.when(following > F.col("span"), following).when((F.col("end") + history) / size >= F.col("span") + 1, F.col("span") + 1)
    earlier = placed.withColumn("span", nearby).where("span is not null").withColumn("kind", F.lit(1))
    system = placed.where("role = 'system'").groupBy(F.col("conv_id").alias("whole")).agg(F.min(F.struct("end", "role", "text", "tokens")).alias("x"))
    spans = placed.where("span > 0").select("conv_id", "span").distinct()
    lead = spans.join(system, same).select(
        "conv_id", "x.role", "x.text", "x.tokens", "x.end", "span", F.lit(0).alias("kind")
    )
    names = ["conv_id", "span", "kind", "end", "role", "text", "tokens"]
    dealt = own.select(*names).union(earlier.select(*names)).union(lead.select(*names))
    schema = "conv_id long, place long, text string, repeated int, mask array<long>"

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            done = []
            for row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if row[:2] != key:
                    done += finish(key, group)
                    key, group = row[:2], []
                group.append(row[2:])
            if done:
                yield out(done)
        if done := list(finish(key, group)):
            yield out(done)

    def finish(key, group) -> Iterator[tuple]:
        kinds: list[list[Turn]] = [[], [], []]
        for kind, _, *turn in group:
            kinds[kind].append(Turn(*turn))
        if not kinds[2]:
            return
        system = next((x for x in kinds[0] + kinds[2] if x.role == "system"), None)
        before = [x for x in kinds[1] if x != system]
        place = min(end - tokens for kind, end, *_, tokens in group if kind == 2)
        for turns, repeated in windows(kinds[2], system, before, budget, history):
            text, mask = render(turns, repeated)
            yield key[0], place, text, repeated, mask
            place += sum(x.tokens for x in turns[repeated:])

    def out(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*done, strict=True), kinds, strict=True)], names=["conv_id", "place", "text", "repeated", "mask"])

    return dealt.repartition("conv_id", "span").sortWithinPartitions("conv_id", "span", "kind", "end").mapInArrow(form, schema)
