"""Find benchmark passages inside training documents.

Two texts share a passage when ten consecutive words of a benchmark item (a *window*) occur in a document.
A window can only occur where its rarest word occurs, so the corpus is probed with that one word per window
(the prefix of a set join at full containment, tokens ordered by rarity). Length and position bounds and then a
comparison of the whole window decide each probe. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.row_keys import keyed_rows

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows sent to every executor at once; a larger benchmark is matched in several passes of this size.
WINDOWS_PER_PASS = 200_000


def words(text: Column) -> Column:
    """Lower-cased (A-Z) words: runs of digits, letters and any non-ASCII characters. Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Windows of every item, with its id as a string: `item_id, window`.

    An item of fewer than `size` words is one window; an item without words gives none.
    """
    start = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(start, lambda i: F.slice("words", i + 1, size))).alias("window"))
        .distinct()
    )


def rarest_words(windows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each of the distinct `windows` with the 64-bit hash of its rarest word in `corpus` and where that stands.

    Returns `token, offset, window`. Hashes only choose where to look, so a collision costs time, not results.
    """
    placed = windows.select("window", F.posexplode("window").alias("offset", "word")).select(
        "window", "offset", F.xxhash64("word").alias("token")
    )
    used = corpus.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("token"))
    if windows.count() <= WINDOWS_PER_PASS:  # then so few words matter that every task can leave the others out
        used = used.join(F.broadcast(placed.select("token").distinct()), "token")
    counts = used.groupBy("token").agg(F.count("*").alias("uses"))
    rank = F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token", "offset")
    return (
        placed.join(counts, "token", "left")
        .groupBy("window")
        .agg(F.min(rank).alias("rarest"))
        .select("rarest.token", "rarest.offset", "window")
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: `doc_id, n_words, n_hit, items`.

    `n_hit` counts the words inside any occurrence of a window, `items` lists the ids of the items whose windows
    occur. Null and empty texts have no words and no hits. Rows that repeat a `doc_id` are separate documents.
    Items without an id still mark words but are not listed. Other columns are ignored.
    """
    corpus = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words")
    )
    held = benchmark_windows(benchmark, size).checkpoint()
    numbered = rarest_words(held.select("window").distinct(), corpus).withColumn("number", F.monotonically_increasing_id())
    probes = numbered.checkpoint()
    passes = max(1, -(-probes.count() // WINDOWS_PER_PASS))
    # Every document also ends in an empty word, which this row matches: documents without hits keep a row.
    end = probes.sparkSession.range(1).select(
        F.xxhash64(F.lit("")).alias("token"),
        F.lit(0).alias("offset"),
        F.array().cast("array<string>").alias("window"),
        F.lit(None).cast("long").alias("number"),
    )
    tokens = corpus.select(
        "row", "doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("position", "word")
    ).withColumn("token", F.xxhash64("word"))
    start, length = F.col("position") - F.col("offset"), F.size("window")
    hits = None
    for n in range(passes):
        part = probes if passes == 1 else probes.where(F.pmod(F.hash("window"), F.lit(passes)) == n)
        found = (
            tokens.join(F.broadcast(part if n else part.unionByName(end)), "token")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", start + 1, length) == F.col("window"))
            .select(
                "row",
                "doc_id",
                F.size("words").alias("n_words"),
                F.when(length > 0, F.sequence(start, start + length - 1)).alias("hit"),
                "number",
            )
        )
        hits = found if hits is None else hits.unionByName(found)
    matched = hits.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.collect_set("number").alias("numbers"),
    )
    # A window may stand in very many items, so their ids join only the documents that hold it.
    items = held.join(probes.select("window", "number"), "window").select("number", "item_id")
    return (
        matched.select("row", "doc_id", "n_words", "n_hit", F.explode_outer("numbers").alias("number"))
        .join(items, "number", "left")
        .groupBy("row", "doc_id", "n_words", "n_hit")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .drop("row")
    )


def query_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of `documents`, with a digest of the items found."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without the rows whose text contains a benchmark window, whatever their ids."""
    rows = keyed_rows(documents)
    found = find_leaks(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark)
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias("row"))
    return rows.join(leaked, "row", "left_anti").select("document.*")
