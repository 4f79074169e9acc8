"""Exact duplicates by sorting contents: equal texts end up next to each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import stored
from farelens.llm.words import pieces

_ROWS = "id long, text_sha256 string, first_id long, members long, edge boolean, task int"


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted neighbours (id, text, text_sha256); give each row its run's smallest id and length.

    A run that may go on in another task is marked as ``edge``.  Of the open
    run, only ids and one text are held.
    """
    task = TaskContext.get().partitionId()
    ids: list[pa.Array] = []
    text = digest = None
    first_run = True

    def close(last: bool) -> pa.RecordBatch:
        own = pa.concat_arrays(ids)
        count = len(own)
        fill = lambda value, kind: pa.repeat(pa.scalar(value, kind), count)
        smallest = pc.min(own).as_py()
        return pa.RecordBatch.from_arrays(
            [own, fill(digest, pa.string()), fill(smallest, pa.int64()), fill(count, pa.int64()),
             fill(first_run or last, pa.bool_()), fill(task, pa.int32())],
            names=["id", "text_sha256", "first_id", "members", "edge", "task"],
        )

    for batch in pieces(batches, "text"):
        own, texts, digests = batch.columns
        same = pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(~same.astype(bool)) + 1
        done = []
        for start, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
            if start or text is None or texts[0].as_py() != text:
                if ids:
                    done.append(close(last=False))
                    first_run, ids = False, []
                digest = digests[int(start)].as_py()
            ids.append(own.slice(start, end - start))
        text = texts[len(texts) - 1].as_py()
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if ids:
        yield close(last=True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they agree after every run of ASCII white space
    became one space; null counts as empty.  ``keep_id`` is the smallest id of
    the group, null if no row of it has one.  Rows without an id count as
    members and are not kept beside one that has.  Rows that repeat an id are
    separate members, all of them kept if the id is.  Other columns are ignored.

    Rows are range-partitioned by the start of their text, a hash of all of it
    and the id, so the sampled splitters stay short and even one text that
    makes up much of the table is spread over many tasks.  Each task hands on
    two runs that a neighbour may continue; these few are merged by digest.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    near = [F.substring("text", 1, 16), F.xxhash64("text")]
    dealt = rows.repartitionByRange(*near, F.col("id").asc_nulls_last())
    ordered = dealt.sortWithinPartitions(*near, "text", F.col("id").asc_nulls_last())
    runs = stored(ordered.select("id", "text", F.sha2("text", 256).alias("text_sha256")).mapInArrow(_mark_runs, _ROWS))
    parts = runs.where("edge").groupBy("task", "text_sha256").agg(F.min("first_id").alias("low"), F.max("members").alias("count"))
    merged = parts.groupBy("text_sha256").agg(F.min("low").alias("low"), F.sum("count").alias("count"))
    keep, size = F.coalesce("low", "first_id"), F.coalesce("count", "members")
    return runs.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("id").alias("doc_id"), keep.alias("keep_id"), size.alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), "text_sha256",
    )
