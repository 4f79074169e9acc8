"""Joins that leave the choice of a broadcast to Spark, by size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized(df: DataFrame) -> DataFrame:
    """Store a presumably small result in the shared folder and read it back.

    Spark then knows its size before a join and broadcasts it only if it is
    below ``spark.sql.autoBroadcastJoinThreshold``; the other side needs no
    shuffle in that case.
    """
    from farelens.config import save_and_reload

    return save_and_reload(df, "small")


def lookup_dimension(df: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Left equi-join to a dimension; unmatched keys keep NULL attributes.

    Equality is exact, so a NULL key never matches.
    """
    renamed = dim.withColumnRenamed(dim_key, "__dim_key")
    return df.join(renamed, F.col(key) == F.col("__dim_key"), "left").drop("__dim_key")
