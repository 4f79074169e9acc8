"""Batch writers: tables, files, result stores and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import EXACT_CSV

JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
"""Times in JSON with all their six decimals; the default keeps three."""


def write_table(df: DataFrame, path: str, mode: str = "error", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write a typed table; by default fail if the path already exists.

    Parquet keeps every declared type (dates, decimals, arrays, timestamps),
    which JSON text would lose.  ``partition_by`` enables partition pruning for
    later readers, e.g. by flight date.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_json_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write JSON lines; fails if the path exists unless ``mode`` says otherwise; NULL fields omitted."""
    df.write.mode(mode).options(**JSON_TIMES).json(path)


def write_exact_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write text columns as headed CSV that :func:`~farelens.sources.tables.read_exact_csv` reads back unchanged."""
    df.write.mode(mode).options(**EXACT_CSV).csv(path)


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder, replacing earlier output.

    Only flat columns fit in CSV; timestamps are written as ``yyyy-MM-dd HH:mm:ss``
    in the session zone.  Values keep their surrounding white space, and rows
    keep the frame's order (one file per partition, in partition order).
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def publish_result(df: DataFrame, name: str, fmt: str = "parquet", base_path: str | None = None,
                   options: dict[str, str] | None = None) -> None:
    """Replace the named result in a result store.

    With a file format the result lands at ``<base_path>/<name>``.  With a
    connector format (for example a document database) the options name the
    target, and ``name`` is passed as its ``collection`` unless one is given.
    """
    opts = JSON_TIMES | (options or {})
    writer = df.write.format(fmt).mode("overwrite")
    if base_path is not None:
        writer.options(**opts).save(f"{base_path.rstrip('/')}/{name}")
    else:
        opts.setdefault("collection", name)
        writer.options(**opts).save()


def published_documents(spark: SparkSession, name: str, fmt: str = "json", base_path: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Read a published collection back: one JSON object per ``document``."""
    if fmt == "json" and base_path is not None:
        return spark.read.text(f"{base_path.rstrip('/')}/{name}").withColumnRenamed("value", "document")
    reader = spark.read.format(fmt).options(**options or {})
    rows = reader.load(f"{base_path.rstrip('/')}/{name}") if base_path is not None else reader.option("collection", name).load()
    return rows.select(F.to_json(F.struct("*"), JSON_TIMES).alias("document"))


def publish_messages(messages: DataFrame, fmt: str = "kafka", topic: str | None = None,
                     path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Bulk-write keyed messages (``key``, ``value`` binary) to a topic or a folder.

    With ``fmt="kafka"`` the user's Kafka connector must be on the class path
    and ``options`` must name the brokers; ``topic`` is the target topic.  With
    a file format the messages are appended to ``path`` with a ``topic`` column.
    """
    opts = dict(options or {})
    out = messages.select("key", "value")
    if topic is not None:
        out = out.withColumn("topic", F.lit(topic))
    if fmt == "kafka":
        out.write.format("kafka").options(**opts).save()
    else:
        if path is None:
            raise ValueError("a file target needs a path")
        out.write.mode("append").format(fmt).options(**opts).save(path)
