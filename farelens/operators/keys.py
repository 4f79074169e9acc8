"""Dense, reproducible row keys without a single-partition step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.ordering import seeded_hash
from farelens.operators.sets import repeated

# Copies of one row that stay together when rows are dealt out.
COPIES_TOGETHER = 1 << 20
# monotonically_increasing_id puts the partition above and the row within it below this bit.
_PARTITION_BIT = 33


def number_in_shuffled_order(df: DataFrame, group_col: str, seed: int = 0,
                             key_col: str = "key") -> DataFrame:
    """Give every row a distinct key 0..N-1.

    Keys follow ``group_col`` (NULL first), then a hash of the whole row salted
    with ``seed``, then the row's values; so rows are grouped, and shuffled
    reproducibly inside each group.  Identical rows are interchangeable, so the
    (key, row) pairs depend only on the rows and the seed, not on how the input
    is split into files or partitions.

    Identical rows are counted first.  One range-partitioned sort then spreads
    the rows over all tasks, whatever the size of a group; many copies of one
    row are cut into pieces that may lie in different tasks.  The sorted rows
    are stored with their place in their task, and a table with one row per
    task says how many rows lie before it.
    """
    from farelens.config import save_and_reload

    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count("*").alias("__copies")).withColumn("__hash", seeded_hash(seed, *cols))
    pieces = F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1, F.lit(COPIES_TOGETHER).cast("long"))
    order = [F.col(x).asc_nulls_first() for x in (group_col, "__hash", *cols, "__from")]
    dealt = counted.withColumn("__from", F.explode(pieces)).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = repeated(dealt, F.least(F.lit(COPIES_TOGETHER), F.col("__copies") - F.col("__from"))).select(*cols)
    placed = save_and_reload(rows.withColumn("__place", F.monotonically_increasing_id()), "numbered")

    task = F.shiftright("__place", _PARTITION_BIT)
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(task.alias("__task")).agg(F.count("*").alias("__rows")).select(
        "__task", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")
    )
    within = F.col("__place").bitwiseAND((1 << _PARTITION_BIT) - 1)
    found = placed.withColumn("__task", task).join(F.broadcast(offsets), "__task")  # one row per task
    return found.select((F.col("__offset") + within).alias(key_col), *cols)
