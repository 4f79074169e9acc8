"""Batch readers.

Every reader declares its schema, so no job pays for schema inference, and
Parquet scans get column pruning and predicate pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.schemas import (
    AIRPORT_COORDS_RAW_SCHEMA,
    FARE_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_FARE_SCHEMA,
    RAW_ITINERARY_SCHEMA,
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


# Headed CSV that keeps every cell's text: quotes are doubled and spaces stay.
EXACT_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Cells may hold line breaks, and only a bare empty cell is NULL; ``""`` is empty text.
READ_EXACT_CSV = EXACT_CSV | {"multiLine": "true", "nullValue": "\u0001"}


def read_exact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files, every cell as text, bound by header name, with NULL apart from empty text.

    Quoted line breaks leave no safe place to cut a file, so one task reads
    each file: deliver much data as many files.
    """
    return spark.read.options(**READ_EXACT_CSV).option("recursiveFileLookup", "true").csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV whose columns bind to ``schema`` by position; bad cells become NULL."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV read by header name with every cell as text; an empty cell reads as NULL."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a CSV folder written by ``write_csv_table`` with its declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_json_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines, nested values allowed; inferred only when no schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_itinerary_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw itinerary observations: the feed's 27 text columns in header order.

    Typing these wide rows is the costliest per-row work of the reports, so a
    coarse input is spread over the cluster first (see :func:`balanced`).
    """
    return balanced(spark.read.schema(RAW_ITINERARY_SCHEMA).parquet(path))


def read_scraped_fares(spark: SparkSession, path: str) -> DataFrame:
    """Raw scraped German fares: ten text columns bound by name, spread like the itineraries."""
    return balanced(spark.read.schema(RAW_FARE_SCHEMA).parquet(path))


def read_fare_messages(spark: SparkSession, path: str) -> DataFrame:
    """A log of fare messages with the columns a topic delivers."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_fare_log(spark: SparkSession, path: str) -> DataFrame:
    """A log of fare messages from several partitions; ``received`` gives the order in which they were read."""
    return spark.read.schema(FARE_LOG_SCHEMA).parquet(path)


def read_airport_coords(spark: SparkSession, path: str) -> DataFrame:
    """Airport coordinates as text: code, lat, long."""
    return spark.read.schema(AIRPORT_COORDS_RAW_SCHEMA).parquet(path)


def balanced(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least the session's parallelism when its input splits are coarser.

    A small or unsplittable input (one Parquet row group, a gzip file) yields
    fewer splits than there are cores, and every narrow step after the scan,
    such as parsing text, then runs in those few tasks.  Only in that case are
    the rows dealt round-robin over ``min_partitions`` tasks; an input with
    enough splits, as any large table has, is returned unchanged.
    """
    spark = df.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def file_version(spark: SparkSession, path: str) -> str:
    """Size and time of a single file, so that a replaced one can be told from the old; empty for anything else."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hpath):
        return ""
    status = files.getFileStatus(hpath)
    return f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else ""


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
