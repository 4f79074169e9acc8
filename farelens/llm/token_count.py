"""Token counts of a byte-level BPE vocabulary by a compiled finite-state machine.

The machine reads one byte at a time and says by how much each byte changes
the number of tokens.  Its states remember, for every place from which a longer
token may still grow, the last token before that place.  States and transitions
are compiled when a text first needs them.  Texts are cut where the split
pattern always starts a new token; each such chunk starts in the first state
whatever came before it, so all chunks of a column run side by side and the
counts of a text are differences of one running sum.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.words import pieces

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
"""Characters with the White_Space property."""
STATES = 1 << 19
"""States kept from one column to the next."""


@cache
def _classes() -> np.ndarray:
    """Letter, number, space or other, for each code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(k))[0], _OTHER) for k in range(0x110000)), np.uint8, 0x110000)
    table[_SPACES] = _SPACE
    return table


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [k for k in range(256) if k not in visible]
    return {chr(k): k for k in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


def chunks(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where chunks start in the code points of texts that start at ``first`` (one more closes the last).

    A chunk is a run of letters, of numbers or of other visible characters,
    with one space before it if there is any; an English contraction; or white
    space, of which the last character stands alone before visible ones.
    """
    kind = _classes()[codes]
    size = len(codes)
    starts = np.ones(size + 1, dtype=bool)
    starts[1:-1] = kind[1:] != kind[:-1]
    begins = np.zeros(size + 1, dtype=bool)
    begins[first] = True
    starts |= begins
    # white space before visible characters of the same text
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~begins[1:-1])
    starts[last] = True
    starts[last[codes[last] == 0x20] + 1] = False
    # an apostrophe that starts a chunk, then letters
    mark = np.flatnonzero((codes == 0x27) & starts[:-1])
    mark = mark[(mark + 1 < size)]
    mark = mark[(kind[mark + 1] == _LETTER) & ~begins[mark + 1]]
    padded = np.concatenate((codes, [0]))
    one, two = padded[mark + 1], np.where(begins[mark + 2], 0, padded[np.minimum(mark + 2, size)])
    short = np.isin(one, [ord(x) for x in "stmd"])
    long = np.isin(one * 0x110000 + two, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])
    starts[mark[short | long] + 1] = False
    starts[mark[short] + 2] = True
    starts[mark[long] + 3] = True
    return np.flatnonzero(starts)


class Machine:
    """The transducer of one vocabulary file (JSON of the ``tokenizers`` library, byte-level BPE)."""

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[x] for x in token)
        merges = (x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): k for k, (a, b) in enumerate(merges)}
        self.special = [x["content"] for x in content["added_tokens"]]
        self.tokens = {a + b for a, b in self.ranks} | {bytes([k]) for k in range(256)}
        self.prefixes = {x[:k] for x in self.tokens for k in range(1, len(x) + 1)}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.forget()

    def forget(self) -> None:
        start = ((b"", b"", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves, self.table = 0, np.full(1 << 16, -1, dtype=np.int64)

    def _merged(self, text: bytes) -> list[bytes]:
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(x, 1 << 30), k) for k, x in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether the merges leave ``token`` whole right after the token ``before`` (empty at the start)."""
        key = (before, token)
        if key not in self.neighbours:
            self.neighbours[key] = self._merged(before + token) == ([before, token] if before else [token])
        return self.neighbours[key]

    def _compile(self, state: int, byte: int) -> int:
        """Next state and change of the count, in one number.

        A state lists the endings of what was read that may grow into a token,
        longest first: the ending, the last token before it, and the number of
        tokens up to there less the present one.
        """
        new = bytes([byte])
        entries = self.states[state]
        change, last = next(
            (count + 1, ending + new) for ending, before, count in entries
            if ending + new in self.tokens and self._follows(before, ending + new)
        )
        grown = tuple((ending + new, before, count - change) for ending, before, count in entries if ending + new in self.prefixes)
        target = (*grown, (b"", last, 0))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        return number << 7 | (change + 64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Where the search for a key (state and byte) starts in the table of moves."""
        return (keys * 0x9E3779B1 >> 11) & (len(self.table) - 1)

    def _insert(self, entries: np.ndarray) -> None:
        """Put moves (key, then 32 bits of result) into the first free places from where their search starts."""
        at = self._places(entries >> 32)
        while len(entries):
            free = self.table[at] < 0
            self.table[at[free]] = entries[free]
            left = self.table[at] != entries  # two new ones may have met in one place
            entries, at = entries[left], (at[left] + 1) & (len(self.table) - 1)

    def _move(self, keys: np.ndarray) -> np.ndarray:
        """The results for keys; moves not yet known are compiled."""
        at = self._places(keys)
        found = self.table[at]
        wrong = np.flatnonzero(found >> 32 != keys)
        while len(wrong):
            missing = found[wrong] < 0
            if missing.any():
                new = np.unique(keys[wrong[missing]])
                self.moves += len(new)
                entries = new << 32 | np.array([self._compile(int(k) >> 8, int(k) & 255) for k in new], dtype=np.int64)
                if 2 * self.moves > len(self.table):
                    known = self.table[self.table >= 0]
                    self.table = np.full(4 * len(self.table), -1, dtype=np.int64)
                    self._insert(known)
                self._insert(entries)
                at[wrong] = self._places(keys[wrong])
            else:
                at[wrong] = (at[wrong] + 1) & (len(self.table) - 1)
            found[wrong] = self.table[at[wrong]]
            wrong = wrong[found[wrong] >> 32 != keys[wrong]]
        return found & 0xFFFFFFFF

    def run(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each chunk of bytes, all chunks read in step."""
        if len(self.states) > STATES:
            self.forget()
        lengths = end - start
        order = np.argsort(-lengths, kind="stable")
        place, lengths = start[order], lengths[order]
        state = np.zeros(len(order), dtype=np.int64)
        count = np.zeros(len(order), dtype=np.int64)
        open_ = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for step, now in enumerate(open_):
            move = self._move(state[:now] << 8 | data[place[:now] + step])
            state[:now] = move >> 7
            count[:now] += (move & 127) - 64
        out = np.empty_like(count)
        out[order] = count
        return out

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; the vocabulary's special strings are one token each."""
        extra = np.zeros(len(texts), dtype=np.int64)
        owner = np.arange(len(texts))
        for special in self.special:
            if pc.any(pc.match_substring(texts, special)).as_py():
                parts = pc.split_pattern(texts, special)
                sizes = pc.list_value_length(parts).to_numpy()
                extra += np.bincount(owner, sizes - 1, minlength=len(extra)).astype(np.int64)
                owner, texts = np.repeat(owner, sizes), parts.flatten()
        sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        text = "".join(texts.to_pylist())
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        first = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        starts = chunks(codes, first)
        places = np.concatenate((np.flatnonzero((data & 0xC0) != 0x80), [len(data)]))[starts]
        total = np.concatenate(([0], np.cumsum(self.run(data, places[:-1], places[1:]))))
        own = np.diff(total[np.searchsorted(starts, first)])
        return extra + np.bincount(owner, own, minlength=len(extra)).astype(np.int64)


@cache
def _machine(vocabulary: str) -> Machine:
    return Machine(vocabulary)


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``vocabulary`` is the content of a vocabulary file.  Null counts as empty,
    which has no tokens.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(pc.binary_length(batch.column(1)).to_numpy(), pa.int64()), pa.array(_machine(shared.value).count(batch.column(1)))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return rows.mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")


def with_tokens(rows: DataFrame, text: Column, vocabulary: str, name: str) -> DataFrame:
    """Add ``name``, the number of tokens of ``text`` (a string, null counts as empty), to every row."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    counted = rows.withColumn(name, F.coalesce(text, F.lit("")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, name):
            tokens = pa.array(_machine(shared.value).count(batch.columns[-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], names=batch.schema.names)

    return counted.mapInArrow(count, T.StructType([*rows.schema.fields, T.StructField(name, T.LongType())]))
