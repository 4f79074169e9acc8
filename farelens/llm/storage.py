"""Intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelens.config import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the session's shared checkpoint folder.

    Lost executors then cost a read instead of a recomputation.  Spark removes
    the files when the frame is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
