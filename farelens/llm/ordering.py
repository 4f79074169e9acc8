"""Running totals over a whole table in a global order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.storage import stored


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one.

    ``order`` must tell all rows apart, so that the result does not depend on
    how rows are dealt out.  Rows are range-partitioned and sorted; each task
    sums its own rows, and a table with one row per task supplies what came
    before.  ``value`` is a long without nulls.  The result is stored.
    """
    task = f"{name}__task"
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.LongType()), T.StructField(task, T.IntegerType())])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = 0, TaskContext.get().partitionId()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            sums = total + np.cumsum(batch.column(batch.schema.get_field_index(value)).to_numpy(zero_copy_only=False))
            total = int(sums[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums, pa.int64()), pa.array(np.full(len(sums), number), pa.int32())],
                names=[*batch.schema.names, name, task],
            )

    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(sums, schema))
    before = Window.orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(task)
        .agg(F.max(name).alias("own"))
        .select(task, F.coalesce(F.sum("own").over(before), F.lit(0)).alias("offset"))
    )
    return rows.join(F.broadcast(offsets), task).withColumn(name, F.col(name) + F.col("offset")).drop(task, "offset")
