"""Session-level settings the jobs rely on.

Jobs never create a session.  They read two settings from the one they are
given: the shared folder for checkpoints and written intermediate tables
(``spark.checkpoint.dir``), and adaptive execution, which they expect on so
that joins whose sides have no proven size bound can switch to a broadcast at
run time and skewed shuffle partitions get split.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def recommended_settings() -> dict[str, str]:
    """Settings a job launcher should give the session (all standard Spark keys)."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
    }


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the session zone to UTC and turn on adaptive execution.

    Timestamps in the sources are instants (explicit offsets or UTC text); the
    reports print hours and windows in UTC, so the session zone is pinned.
    """
    for key, value in recommended_settings().items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; the
    function refuses to guess one.  In local mode (tests, a laptop) a fresh
    folder is created under the system temp dir and set on the session, which
    is safe because driver and executors share one machine there.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage before running farelens jobs"
        )
    folder = tempfile.mkdtemp(prefix="farelens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named sub-folder of the shared folder for one run."""
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of a stream job over one source, where a later call resumes.

    It lies in ``farelens.streams.dir``, else in the shared folder.
    """
    base = (spark.conf.get("farelens.streams.dir", None) or f"{shared_dir(spark)}/streams").rstrip("/")
    return f"{base}/{job}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def settings_under(spark: SparkSession, prefix: str) -> dict[str, str]:
    """The session's settings that start with ``prefix``, without it."""
    return {key.removeprefix(prefix): value for key, value in spark.conf.getAll.items() if key.startswith(prefix)}


RESULTS_DIR_KEY = "farelens.results.dir"


def results_dir(spark: SparkSession) -> str:
    """Where published results go: ``farelens.results.dir``, else ``<shared folder>/results``."""
    configured = spark.conf.get(RESULTS_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/results"


def save_and_reload(df, label: str):
    """Write a frame as Parquet to a new folder in the shared folder and read it back.

    This cuts the lineage like a checkpoint, so later steps and retries read
    the stored rows instead of recomputing them, but computes the input only
    once (a reliable RDD checkpoint computes it a second time to write it).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label) + "/data"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
