"""Deal documents into shards of near-equal bytes.

Documents are ordered by a hash of their text, so copies lie side by side, and that order is cut into many small
ranges at sampled splitters: keys drawn with a chance in proportion to document size, cut at their quantiles.
Ranges that turn out overfull are cut again. Sums within ranges plus the sums of the ranges before them then give
every document its place in the whole order without a task that sees all of it, and shards are cut from that order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Bytes of text that one range should hold; ranges are the unit of parallel work, not the shards.
RANGE_BYTES = 1 << 32
MIN_RANGES = 64
SAMPLES_PER_RANGE = 20
ROUNDS = 4


def _sortable(number: Column) -> Column:
    """A bigint as 16 hex digits that sort like the number."""
    return F.lpad(F.hex(number.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")


def _range_of(key: Column, splitters: list[str]) -> Column:
    """How many splitters are at or below `key`, looked up in two steps of about the square root of their number."""
    if not splitters:
        return F.lit(0)
    step = math.isqrt(len(splitters)) + 1
    heads = F.split(F.lit(",".join(splitters[::step])), ",")
    every = F.split(F.lit(",".join(splitters)), ",")
    before = F.greatest(F.size(F.filter(heads, lambda s: s <= key)) - 1, F.lit(0)) * step
    return before + F.size(F.filter(F.slice(every, before + 1, step), lambda s: s <= key))


def _draw(rows: DataFrame, every: float, seed: int) -> list[str]:
    """Keys of a sample of `rows`, one for each `every` bytes on average, in order."""
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return sorted(r.key for r in rows.where(chance < F.col("size") / every).select("key").collect())


def find_splitters(rows: DataFrame, total: int) -> list[str]:
    """Keys that cut `rows` (`key, size`) into ranges of at most about twice the wanted bytes.

    The number of ranges follows from the total size, and so does the size of the sample brought to the driver
    (`SAMPLES_PER_RANGE` keys for each range). A range that one single key fills cannot be cut further.
    """
    wanted = total / max(MIN_RANGES, total // RANGE_BYTES)
    splitters = sorted(set(_draw(rows, wanted / SAMPLES_PER_RANGE, 0)[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE]))
    for n in range(1, ROUNDS):
        ranges = rows.withColumn("range", _range_of(F.col("key"), splitters))
        full = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key").alias("a"), F.max("key").alias("b"))
        overfull = [r.range for r in full.where((F.col("bytes") > 2 * wanted) & (F.col("a") < F.col("b"))).collect()]
        if not overfull:
            break
        splitters = sorted({*splitters, *_draw(ranges.where(F.col("range").isin(overfull)), wanted / 2, n)})
    return splitters


def shard(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Each document's shard and place in it: `doc_id, size, text_crc32, shard, slot`.

    `size` is the UTF-8 length of the text (null: 0) plus 1. Shards are consecutive cuts of one order, so their sizes
    differ by about one document, and copies share a shard unless a cut falls between them: a group of copies larger
    than a shard is spread over several. `slot` counts from 0 in each shard. Repeated rows each get a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat(_sortable(F.xxhash64(text)), _sortable(F.coalesce("doc_id", F.lit(0)).cast("long"))).alias("key"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranged = rows.withColumn("range", _range_of(F.col("key"), find_splitters(rows, total) if total else []))
    before = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    bases = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        )
    )
    within = W.partitionBy("range").orderBy("key", "size", "text_crc32").rowsBetween(W.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.col("bytes_here") - F.col("size") / 2
    placed = (
        ranged.withColumns({"bytes_here": F.sum("size").over(within), "rows_here": F.count("*").over(within)})
        .join(bases, "range")
        .withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.col("rows_here") - 1)
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot")
    )


def query_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All `documents` dealt into eight shards of near-equal bytes."""
    return shard(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
