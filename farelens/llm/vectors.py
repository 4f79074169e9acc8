"""Vectors as whole numbers, packed into blocks that numpy works on at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST = 1 << 27
"""Whole numbers are held between -LARGEST and LARGEST, so that sums of products fit 64 bits."""


def whole_vectors(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return the rows with a usable vector, their id as long and each component x as floor(scale * x).

    Rows without an id take no part, nor do vectors that are null, empty, hold
    a null or a component that is no finite number, or have another length than
    the usable vector with the smallest id.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(
        vector_col,
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"),
    )
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable)
    first = rows.agg(F.min(F.struct(id_col, F.size(vector_col).alias("width"))).alias("first")).first()["first"]
    same = F.size(vector_col) == (first["width"] if first else 0)
    return rows.where(same).withColumn(vector_col, whole).withColumn(id_col, F.col(id_col).cast("long"))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Put up to ``size`` rows of a partition into one; every column becomes an array, arrays are strung together."""
    fields = [
        T.StructField(x.name, x.dataType if isinstance(x.dataType, T.ArrayType) else T.ArrayType(x.dataType)) for x in rows.schema
    ]

    names = rows.columns

    def one(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = []
        for column in pa.Table.from_batches(batches).combine_chunks().columns:
            values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
            values = values.flatten() if pa.types.is_list(values.type) else values
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        return pa.RecordBatch.from_arrays(columns, names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, size - count))
                count += held[-1].num_rows
                batch = batch.slice(held[-1].num_rows)
                if count == size:
                    yield one(held)
                    held, count = [], 0
        if count:
            yield one(held)

    return rows.mapInArrow(pack, T.StructType(fields))


def numbers(column: pa.Array, row: int, kind: type = np.int64) -> np.ndarray:
    """The array in one row of a list column."""
    return column[row].values.to_numpy(zero_copy_only=False).astype(kind)
