"""Landed fetches: which ones later steps read, and their text.

A snapshot that landed twice is two identical rows with one `snapshot_id`.
Copies are rare and pages are large, so jobs parse every landed page and drop
copies from the compact result; page text is never sorted or aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_HTML_SOURCES = ("pmi", "reservoir_levels")
# Session setting: "false" parses pages in the tasks that read them, without moving them first.
SPREAD = "safra.spreadPages"
TASKS_PER_CORE = 4
# Landed files get row groups of about this many bytes, so that many tasks can share a file.
ROW_GROUP_BYTES = 16 << 20
# Extra copies up to this number are sent to every task; more are dropped by a shuffle.
COPIES_AT_ONCE = 1_000_000


def page_text() -> Column:
    """The page as text: `body`, else the raw bytes read as ISO-8859-1."""
    return F.coalesce(F.col("body"), F.decode(F.col("content"), "ISO-8859-1"))


def usable(snapshots: DataFrame, sources=None, exclude=None) -> DataFrame:
    """Snapshots answered with HTTP 200 and bytes, optionally of some sources only.

    The predicates reach the Parquet scan as pushed filters.
    """
    cond = (F.col("status") == 200) & F.col("content").isNotNull()
    if sources is not None:
        cond = cond & F.col("source").isin(list(sources))
    if exclude is not None:
        cond = cond & ~F.col("source").isin(list(exclude))
    return snapshots.filter(cond)


def _tasks(rows: DataFrame) -> int:
    return rows.select("snapshot_id").rdd.getNumPartitions()


def pages(snapshots: DataFrame, sources=None, exclude=None, keep=()) -> DataFrame:
    """(snapshot_id, url, text, *keep): usable pages to parse, copies included.

    Pages are parsed where they are read. Only a small table, which its scan reads in few tasks for each core, is dealt
    evenly over the session's shuffle partitions first. `safra.spreadPages` set to "true" or "false" decides instead.
    """
    chosen = usable(snapshots, sources, exclude).select("snapshot_id", "url", page_text().alias("text"), *keep)
    conf = snapshots.sparkSession.conf
    spread = conf.get(SPREAD, None)
    if spread == "false" or (spread is None and _tasks(chosen) >= TASKS_PER_CORE * snapshots.sparkSession.sparkContext.defaultParallelism):
        return chosen
    tasks = int(conf.get("spark.sql.shuffle.partitions"))
    return chosen.withColumn("_row", F.monotonically_increasing_id()).repartition(tasks, "_row").drop("_row")


def distinct_snapshots(df: DataFrame) -> DataFrame:
    """One row per snapshot_id; landed copies are identical, so any row will do."""
    return df.dropDuplicates(["snapshot_id"])


def successful_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose fetch answered exactly HTTP 200 (an error text may remain)."""
    return distinct_snapshots(
        snapshots.filter(F.col("status") == 200).select(
            "snapshot_id", "source", "url", "fetched_at", "error"
        )
    )


def landing_reason() -> Column:
    """Why a landed response is unusable, null when it is usable."""
    return (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("error").isNotNull(), F.lit("incomplete"))
        .when(F.col("content").isNull() | (F.length("content") == 0), F.lit("empty"))
    )


def snapshot_landing(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot with its size and whether it is usable."""
    flagged = snapshots.select(
        "snapshot_id",
        "source",
        "url",
        "fetched_at",
        "status",
        F.length("content").cast("int").alias("n_bytes"),
        landing_reason().alias("reason"),
    )
    return distinct_snapshots(flagged).select(
        "snapshot_id",
        "source",
        "url",
        "fetched_at",
        "status",
        "n_bytes",
        F.col("reason").isNull().alias("ok"),
        "reason",
    )


def without_copies(snapshots: DataFrame) -> DataFrame:
    """Every column of each distinct snapshot, for tables read from Parquet files.

    Copies are found by their place in the files, so page text takes no part in the search. Only the places of the
    extra copies are joined back; they are few, and are sent to every task only after counting them.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = snapshots.select("*", place.alias("_place"))
    first = placed.groupBy("snapshot_id").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = first.filter(F.col("_n") > 1).select("snapshot_id", "_first")
    n = repeated.count()
    if n == 0:
        return snapshots
    repeated = F.broadcast(repeated) if n <= COPIES_AT_ONCE else repeated.hint("shuffle_hash")
    kept = placed.join(repeated, "snapshot_id", "left").filter(F.col("_first").isNull() | (F.col("_place") == F.col("_first")))
    return kept.select(*snapshots.columns)


def land_snapshots(snapshots: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the distinct snapshots (all columns) and the unusable ones with a reason; return the written table.

    `snapshots` are read from Parquet files. The table is partitioned by source, so each pipeline's scan reads only
    its source's folder; the quarantine is derived from the written table, not recomputed.
    """
    (
        without_copies(snapshots)
        .write.mode("overwrite")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .partitionBy("source")
        .parquet(table_path)
    )
    landed = snapshots.sparkSession.read.schema(snapshots.schema).parquet(table_path)
    bad = landed.withColumn("reason", landing_reason()).filter(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(quarantine_path)
    return landed


def decode_bodies(snapshots: DataFrame) -> DataFrame:
    """Text of every response with bytes; bytes that are not UTF-8 read as ISO-8859-1."""
    return without_copies(snapshots).filter(F.col("content").isNotNull()).select(
        "snapshot_id",
        "source",
        F.when(F.col("body").isNotNull(), F.lit("utf-8")).otherwise(F.lit("iso-8859-1")).alias("charset"),
        F.char_length(page_text()).cast("int").alias("n_chars"),
        page_text().alias("text"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = 86_400_000_000
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / F.lit(day)).cast("int"))


def fetch_outcomes(snapshots: DataFrame) -> DataFrame:
    """Daily count of fetch outcomes per source (UTC days, distinct snapshots)."""
    one = distinct_snapshots(
        snapshots.select(
            "snapshot_id",
            "source",
            utc_date(F.col("fetched_at")).alias("day"),
            "status",
            F.col("error").isNotNull().alias("has_error"),
            F.col("content").isNotNull().alias("has_content"),
        )
    )
    ok200 = F.col("status") == 200
    return one.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok200 & ~F.col("has_error") & F.col("has_content")).alias("ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_error"),
        F.count_if(F.col("status").isNull()).alias("no_response"),
        F.count_if(ok200 & F.col("has_error")).alias("incomplete"),
    )


def latest_by(df: DataFrame, keys, order, value_cols) -> DataFrame:
    """One row per `keys`: the values of the row with the largest `order` struct.

    `max_by` keeps one candidate per key in each map task before the shuffle: a key holding a third of all rows
    still sends one row per task, never the whole group to one place. Keep wide values out of `value_cols`, since
    each task sorts its rows by key first.
    """
    picked = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, "_v.*")


def of_newest(rows: DataFrame) -> DataFrame:
    """The rows of the most recently fetched snapshot that has any (`fetched_at`, ties to the larger `snapshot_id`)."""
    newest = rows.agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_n")).select("_n.snapshot_id")
    return rows.join(newest, "snapshot_id", "left_semi")


def latest_snapshot_per_url(snapshots: DataFrame) -> DataFrame:
    """Newest usable page per URL and how many usable snapshots the URL has."""
    good = snapshots.filter(
        (F.col("status") == 200) & F.col("content").isNotNull() & F.col("error").isNull()
    ).select("url", "source", "snapshot_id", "fetched_at")
    return good.groupBy("url").agg(
        F.max_by(F.struct("source", "snapshot_id", "fetched_at"), F.struct("fetched_at", "snapshot_id")).alias("_v"),
        F.count_distinct("snapshot_id").alias("n_snapshots"),
    ).select("url", "_v.source", "_v.snapshot_id", "_v.fetched_at", "n_snapshots")
