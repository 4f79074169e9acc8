"""Stream sinks: JSON folders with checkpoints, the console, and a bounded running top-k."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.config import save_and_reload
from farelens.sources.sinks import JSON_TIMES
from farelens.sources.tables import path_exists, remove_folder


def write_file_stream(sdf: DataFrame, path: str, checkpoint: str, fmt: str = "json", mode: str = "append",
                      available_now: bool = False, options: dict[str, str] | None = None) -> StreamingQuery:
    """Append a stream to a folder of files, JSON lines by default.

    The file sink records committed batches next to the data and the
    checkpoint records offsets and state, so a restart resumes where it
    stopped and no row lands twice.
    """
    writer = sdf.writeStream.format(fmt).outputMode(mode).options(**JSON_TIMES | (options or {}))
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


PRINTED_TOGETHER = 100_000


def print_rows(batch: DataFrame) -> None:
    """Print every row as JSON; the driver holds about ``PRINTED_TOGETHER`` rows at a time.

    Few rows are gathered into few partitions first, as each one printed is a job of its own.
    """
    parts = batch.count() // PRINTED_TOGETHER + 1
    for row in batch.select(F.to_json(F.struct("*"))).coalesce(parts).toLocalIterator():
        print(row[0])


def fan_out_stream(sdf: DataFrame, path: str, checkpoint: str, mode: str = "append", console: bool = True,
                   available_now: bool = False, fmt: str = "json", options: dict[str, str] | None = None) -> StreamingQuery:
    """Send each micro-batch to a folder and, optionally, the console, computing it once.

    One query with one checkpoint feeds both sinks, so the stateful work runs
    once per trigger.  Batch ``n`` lands in ``<path>/batch_id=<n>``, written in
    overwrite mode: a batch replayed after a restart replaces its own output,
    so every row lands exactly once.
    """
    described = JSON_TIMES | (options or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").format(fmt).options(**described).save(f"{path}/batch_id={batch_id}")
            if console:
                print(f"Batch: {batch_id}")
                print_rows(batch)
        finally:
            batch.unpersist()

    writer = sdf.writeStream.foreachBatch(write).outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_written(spark: SparkSession, path: str, schema, fmt: str = "json",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Everything a stream has written below ``path``, without the batch id; nothing if it never wrote."""
    names = [f.name for f in schema.fields]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).options(**options or {}).load(path).select(*names)


def running_table(sdf: DataFrame, merge: Callable[[DataFrame, DataFrame | None], DataFrame], path: str,
                  checkpoint: str, available_now: bool = False, console: bool = False) -> StreamingQuery:
    """Keep a table up to date while a stream runs, storing all of it after every trigger.

    ``merge`` makes the new table from a micro-batch and the table before it
    (None at first).  The table of batch ``n`` is ``<path>/batch_id=<n>``, so a
    batch replayed after a restart starts from the same table and writes the
    same one again.  Tables that this run has written and replaced twice are
    removed; older ones stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        # a batch starts only after the one before it is done
        before = spark.read.parquet(f"{path}/batch_id={batch_id - 1}") if batch_id > 0 else None
        merge(batch, before).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if console:
            spark.read.parquet(f"{path}/batch_id={batch_id}").show(truncate=False)
        written.append(f"{path}/batch_id={batch_id}")
        while len(written) > 2:
            remove_folder(spark, written.pop(0))

    writer = sdf.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def running_top_k(sdf: DataFrame, top_k: Callable[[DataFrame], DataFrame], path: str,
                  checkpoint: str, available_now: bool = False, console: bool = True) -> StreamingQuery:
    """Keep the best k rows seen so far, storing the whole current top k after every trigger.

    ``top_k`` maps a batch frame to its best k rows under a total order.  The
    state is those k rows, not every row ever seen.
    """

    def merge(batch: DataFrame, before: DataFrame | None) -> DataFrame:
        # stored first, as finding the best rows reads the batch twice
        rows = save_and_reload(batch, "batch")
        return top_k(rows if before is None else rows.unionByName(before.select(*batch.columns)))

    return running_table(sdf, merge, path, checkpoint, available_now, console)


def _snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def latest_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The most recent complete snapshot written by :func:`running_table`."""
    ids = _snapshot_ids(spark, path)
    if not ids:
        return None
    return spark.read.parquet(f"{path}/batch_id={max(ids)}")
