"""Streaming sources: a message topic, or files that hold the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.schemas import MESSAGE_SCHEMA
from farelens.sources.tables import READ_EXACT_CSV

_GLOB_CHARS = set("*?[]{}")

KEEP_OLD_FILES = {"maxFileAge": "36500d"}
"""By default the file source skips files a week older than the newest one, without an error."""


def _single_file_glob(spark: SparkSession, path: str) -> str:
    """Let a file stream read one file by naming it through a one-file glob.

    Spark's file stream source treats a non-glob path as a folder; naming a
    single file that way fails.  Wrapping the last character in a character
    class keeps the match to exactly that file.
    """
    if any(ch in _GLOB_CHARS for ch in path) or path.endswith("/"):
        return path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_as_stream(spark: SparkSession, path: str, schema: StructType,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table folder (or one file); new files arrive as new rows."""
    reader = spark.readStream.format(fmt).schema(schema).options(**KEEP_OLD_FILES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_single_file_glob(spark, path))


def read_csv_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the ``.csv`` files that are delivered below a folder, columns bound by position.

    Cells are read as by :func:`~farelens.sources.tables.read_exact_csv`.
    Files must arrive complete (move them in) and keep their names: a file is
    known by its path.
    """
    files = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    return spark.readStream.schema(schema).options(**KEEP_OLD_FILES | READ_EXACT_CSV | files).csv(path)


def read_message_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to fare messages: ``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``.

    ``fmt="kafka"`` uses the Kafka source (its connector must be supplied;
    ``options`` carry ``kafka.bootstrap.servers`` and ``subscribe``).  Any file
    format reads a folder of files with the same columns, which is how an
    archived topic is replayed.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("a file source needs a path")
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**KEEP_OLD_FILES | opts)
    return reader.load(_single_file_glob(spark, path))
