"""Pages saved as files, landed as snapshots.

Each page is one file that holds the response's bytes and nothing else. What is known of it is in its path:

    source=NAME/url=PART/.../url=PART/MICROSECONDS-STATUS-ID.page

The name and the url are percent-encoded with `~` in place of `%`. The encoded url may be cut into as many parts as file
systems ask for. The time is counted from 1970 in UTC; the status is `none` where there was no response code.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.session import run_folder
from safra.shipping import ship_by_value
from safra.sources.sinks import append_history, read_stored, store
from safra.sources.tables import SNAPSHOTS

PATH = r"/source=([^/]*)((?:/url=[^/]*)+)/(-?\d+)-(\d+|none)-(-?\d+)\.page\z"
# A task hands on pages when it holds about this many bytes of them.
BYTES_AT_ONCE = 32 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The `path` of every file below `folder`, empty ones included, which Spark's own file sources pass over.

    Each level of folders is listed in parallel. `folder` must be reachable from every executor.
    """
    ship_by_value()

    def children(batches):
        from pyarrow import fs

        target, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for place in batch["path"].to_pylist():
                found = target.get_file_info(fs.FileSelector(place or root))
                yield pa.RecordBatch.from_arrays([pa.array([f.path for f in found], pa.string()), pa.array([f.is_file for f in found], pa.bool_())], names=["path", "is_file"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run, level = run_folder(spark, "listing"), 0
    folders = spark.createDataFrame([("",)], "path string")
    while not folders.isEmpty():
        found = store(folders.repartition(tasks, "path").mapInArrow(children, "path string, is_file boolean"), f"{run}/level={level}")
        folders, level = found.where("not is_file").select("path"), level + 1
    return spark.read.schema("path string, is_file boolean").parquet(run).where("is_file").select("path")


def _decoded(text: Column) -> Column:
    """The text behind an encoded name, null if its escapes are broken or give no valid text."""
    found = F.try_url_decode(F.translate(text, "~", "%"))
    replaced = F.contains(found, F.lit("\ufffd")) & ~F.contains(F.upper(text), F.lit("~EF~BF~BD"))
    return F.when(~replaced, found)


def described(files: DataFrame) -> DataFrame:
    """`files` (`path`) with what their paths tell; `snapshot_id` is null if a path can't be read."""
    part = lambda n: F.regexp_extract("path", PATH, n)
    known = files.select(
        "path",
        part(5).try_cast("long").alias("snapshot_id"),
        _decoded(part(1)).alias("source"),
        _decoded(F.regexp_replace(part(2), "/url=", "")).alias("url"),
        F.timestamp_micros(part(3).try_cast("long")).alias("fetched_at"),
        part(4).try_cast("int").alias("status"),
        (part(4) == "none").alias("unanswered"),
    )
    read = (F.col("status").isNotNull() | F.col("unanswered")) & F.col("source").isNotNull() & F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    return known.withColumn("snapshot_id", F.when(read, F.col("snapshot_id"))).drop("unanswered")


def _with_content(pages: DataFrame, folder: str) -> DataFrame:
    """`pages` with the bytes of their files, read by the tasks that hold the rows."""

    def read(batches):
        from pyarrow import fs

        target, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            start, contents, held = 0, [], 0
            for row, path in enumerate(batch["path"].to_pylist(), 1):
                with target.open_input_stream(path) as file:
                    contents.append(file.read())
                held += len(contents[-1])
                if held >= BYTES_AT_ONCE or row == batch.num_rows:
                    yield batch.slice(start, row - start).append_column("content", pa.array(contents, pa.binary()))
                    start, contents, held = row, [], 0

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(read, f"{kinds}, content binary")


def import_pages(spark: SparkSession, folder: str, table_path: str, unread_path: str) -> DataFrame:
    """Add the pages saved under `folder` to the snapshots table at `table_path`, and return that table.

    Files whose `snapshot_id` is stored already are not opened, so a rerun adds nothing. Of new files with one id, that
    with the first path counts. Files whose path can't be read are listed once in the table `unread_path`.
    `body` is the content as UTF-8 text, null if it isn't valid UTF-8.
    """
    files = store(described(list_files(spark, folder)), f"{run_folder(spark, 'saved')}/files")
    append_history(files.where("snapshot_id is null").select("path"), unread_path, ["path"])
    details = [c for c in files.columns if c != "snapshot_id"]
    new = files.where("snapshot_id is not null").groupBy("snapshot_id").agg(F.min(F.struct(*details)).alias("file")).select("snapshot_id", "file.*")
    stored = read_stored(spark, table_path, SNAPSHOTS)
    if stored is not None:
        new = new.join(stored.select("snapshot_id"), "snapshot_id", "left_anti")
    body = F.try_validate_utf8(F.col("content").cast("string")).alias("body")
    pages = _with_content(new, folder).select("*", body, F.lit(None).cast("string").alias("error"))
    pages.select(*SNAPSHOTS.names).write.mode("append").parquet(table_path)
    return spark.read.schema(SNAPSHOTS).parquet(table_path)
