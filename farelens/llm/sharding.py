"""Even shards of indivisible groups by best-fit-decreasing bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.ordering import running_total
from farelens.llm.storage import stored

PARTS_PER_SHARD = 512
"""Groups below 1/512 of a shard are packed in bundles, at most 512 bundles per shard."""


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Put sizes, largest first, each into the bin with the tightest room for it; return bin numbers.

    A bin is opened when none has room.  A size above the capacity gets a bin of its own.
    """
    rooms: list[tuple[int, int]] = []  # kept in order, searched by bisection
    bins, opened = [], 0
    for size in sizes:
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen, opened = max(capacity, size), opened, opened + 1
        insort(rooms, (room - size, chosen))
        bins.append(chosen)
    return bins


def pack(sizes: list[int], shards: int) -> list[int]:
    """Fill at most ``shards`` bins of the smallest capacity that suffices; sizes are in descending order.

    A size of more than a fair share of what is left gets a shard alone.
    """
    alone, left = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], shards - alone
    low = max(rest[0] if rest else 0, -(-left // free))
    high = 2 * low + 1  # best fit never needs more than twice the room
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(rest, middle), default=0) < free:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + chosen for chosen in best_fit(rest, high))]


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row; equal texts share a shard.

    Size is the text's UTF-8 bytes plus ``overhead``; a null text has none and
    is a group of its own kind, apart from empty ones.  Shards get nearly equal
    sizes as far as the largest groups allow.  Slots count from 0 in the order
    of ids; rows without an id come last.  Rows that repeat an id are all
    placed.  Other columns are ignored; an empty table gives no rows.

    Only large groups and bundles of small ones are packed in one place: at
    most 1024 of them per shard, whatever the table's size.
    """
    text = F.col(text_col).cast("string")
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("group"),
    ))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    limit = max(1, total // (shards * PARTS_PER_SHARD))
    bundle = F.pmod(F.xxhash64("group", F.lit(1)), F.lit(shards * PARTS_PER_SHARD))
    single = F.col("bytes") > limit
    items = (
        groups.select(F.when(single, F.col("group")).otherwise(bundle).alias("item"), single.alias("single"), "bytes")
        .groupBy("item", "single").agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    items.sort(key=lambda x: (-x.bytes, x.single, x.item is None, x.item or 0))
    placed = [(x.item, x.single, to) for x, to in zip(items, pack([x.bytes for x in items], shards), strict=True)]
    spark = docs.sparkSession
    places = spark.createDataFrame(placed, "item long, single boolean, shard int")
    large = places.where("single").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    small = places.where("not single").select(F.col("item").alias("bundle"), F.col("shard").alias("shared"))
    dealt = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(large), rows["group"].eqNullSafe(large["group"]), "left").drop("group")
        .join(F.broadcast(small), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), F.lit(1).cast("long").alias("one"))
    )
    order = [F.col("shard"), F.col("doc_id").asc_nulls_last(), F.col("text_crc32"), F.col("size")]
    counted = running_total(dealt, order, "one", "position")
    counts = dict(counted.groupBy("shard").count().collect())
    starts, before = [], 0
    for number in range(shards):
        starts.append((number, before))
        before += counts.get(number, 0)
    starts = spark.createDataFrame(starts, "shard int, start long")
    return counted.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("start") - 1).alias("slot")
    )
