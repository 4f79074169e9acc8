"""Words of whole Arrow text columns as 64-bit hashes, a few numpy passes per column.

A text column is one byte buffer with offsets.  Word limits are found on the
bytes, and every word's hash comes from one running sum over the buffer, so the
cost per byte is small and constant and no Python object is made per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
"""Bytes hashed at once; bounds the working memory of long columns and texts."""

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256, dtype=bool)
    for low, high in ranges:
        chosen[low : high + 1] = True
    return chosen


NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
"""Bytes of words told apart by ASCII white space."""

ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
"""ASCII letters and digits, and every byte of a character beyond ASCII."""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letters() -> np.ndarray:
    """A 64-bit value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_LETTERS = _letters()


def _powers(factor: np.uint64, count: int) -> np.ndarray:
    values = np.full(count, factor, dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


_UP, _DOWN = _powers(_FACTOR, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)


class Words(NamedTuple):
    """Words of a text column in reading order."""

    hashes: np.ndarray
    """64-bit hash per word, upper and lower case ASCII letters alike."""
    first: np.ndarray
    """Per text, the position of its first word in ``hashes``; one more closes the last text."""


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray = _LETTERS) -> np.ndarray:
    """64-bit hash of each byte span; spans are in order and do not overlap."""
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + BLOCK, side="right")))
        size = int(end[to - 1] - base)
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_FACTOR, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(letters[data[base : base + size]] * up[:size], out=sums[1:])
        left, right = start[at:to] - base, end[at:to] - base
        hashes[at:to] = (sums[right] - sums[left]) * down[left]
        at = to
    return mix(hashes)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Cut every text into its longest runs of ``word_bytes``."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:-1]
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_spans(data, start, end), np.searchsorted(start, offsets))


class Sets(NamedTuple):
    """Sets of 64-bit values, one after the other, each sorted."""

    values: np.ndarray
    first: np.ndarray
    """Per set, the position of its first value; one more closes the last set."""


def shingle_sets(words: Words, width: int) -> Sets:
    """Per text, the distinct hashes of all runs of ``width`` words.

    A text of fewer words is one shingle, a text without words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    values = np.empty(first[-1], dtype=np.uint64)
    span = max(len(words.hashes) - width + 1, 0)
    joined = np.full(span, width, dtype=np.uint64)
    for k in range(width):
        joined *= _FACTOR
        joined += words.hashes[k : k + span]
    joined = mix(joined)
    for text in np.flatnonzero(runs):
        start, end = words.first[text], words.first[text + 1]
        to = slice(first[text], first[text + 1])
        if end - start >= width:
            values[to] = joined[start : end - width + 1]
            values[to].sort()
        else:
            short = np.full(1, end - start, dtype=np.uint64)
            for word in words.hashes[start:end]:
                short = short * _FACTOR + word
            values[to] = mix(short)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][runs > 0]] = True
    return Sets(values[new], np.concatenate(([0], np.cumsum(new)))[first])


def pieces(batches, column: str, size: int = 8 << 20):
    """Cut Arrow batches so that each holds about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
