"""Language of a text by rank-order profiles of its most frequent character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.words import pieces

GRAMS = 300
"""Length of a profile."""
UNDETERMINED = "und"
_LETTER = np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of one to three characters inside words, with their counts.

    A word is a run of letters with a space on either side.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _LETTER[codes]
    codes = np.where(letters, codes, 32).astype(np.int64)
    keep = letters.copy()
    keep[0] = True
    keep[1:] |= letters[:-1]
    codes, letters = codes[keep], letters[keep]
    two = (codes[:-1] << 21) | codes[1:]
    three = (two[:-1] << 21) | codes[2:]
    keys = np.concatenate((codes[letters], two[letters[:-1] | letters[1:]], three[letters[1:-1]]))
    keys.sort()
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, dtype=np.int64)
    return keys[starts], np.diff(np.concatenate((starts, [len(keys)])))


def learn_profiles(docs: DataFrame, text_col: str = "text", label_col: str = "lang", most: int = 5000) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language, most frequent first.

    Rows without text or label teach nothing.  About ``most`` documents of each
    language are read, chosen by a hash of their text; languages, not
    documents, must fit the driver.
    """
    rows = docs.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("label is not null and text is not null")
    sizes = rows.groupBy("label").count().collect()
    if not sizes:
        return {}
    shares = docs.sparkSession.createDataFrame([(x.label, min(1.0, most / x["count"])) for x in sizes], "label string, share double")
    chosen = rows.join(F.broadcast(shares), "label").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            for label, text in zip(batch.column(0).to_pylist(), pc.utf8_lower(batch.column(1)).to_pylist(), strict=True):
                keys, counts = ngrams(text)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], names=["label", "gram", "n"])

    counts = chosen.select("label", "text").mapInArrow(count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list] = {x.label: [] for x in sizes}
    for row in counts.withColumn("place", rank).where(F.col("place") <= GRAMS).orderBy("label", "place").collect():
        profiles[row.label].append(row.gram)
    return {label: np.array(grams, dtype=np.int64) for label, grams in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row of ``docs``.

    The language is the one whose profile is nearest by out-of-place distance:
    the sum of differences in rank over the text's most frequent n-grams, with
    the length of a profile for those it lacks.  The score is 1 for equal
    profiles and 0 for none in common.  Null texts, texts without letters and
    all texts when no language was learned are ``und`` with score 0.  Ties go to
    the first language by name.  All columns stay; those named as the new ones are replaced.
    """
    names = [x for x in profiles if len(profiles[x])]
    vocabulary = np.unique(np.concatenate([profiles[x] for x in names])) if names else np.empty(0, dtype=np.int64)
    places = np.full((len(names), len(vocabulary)), -1, dtype=np.int64)
    for k, name in enumerate(names):
        places[k, np.searchsorted(vocabulary, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        keys, counts = ngrams(text) if text and names else ((), ())
        if len(keys) == 0:
            return UNDETERMINED, 0.0
        own = keys[np.argsort(-counts, kind="stable")[:GRAMS]]
        at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
        known = places[:, at]
        apart = np.where((known >= 0) & (vocabulary[at] == own), np.abs(known - np.arange(len(own))), GRAMS).sum(1)
        best = int(np.argmin(apart))
        return names[best], 1 - float(apart[best]) / (GRAMS * len(own))

    fields = [x for x in docs.schema.fields if x.name not in ("lang_pred", "lang_score")]
    columns = [x.name for x in fields]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            texts = pc.utf8_lower(batch.column(batch.schema.get_field_index(text_col)))
            found = [nearest(x.as_py()) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*columns, "lang_pred", "lang_score"],
            )

    schema = ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in fields), "lang_pred string, lang_score double"])
    return docs.select(*(F.col(f"`{x}`") for x in columns)).mapInArrow(rows, schema)
