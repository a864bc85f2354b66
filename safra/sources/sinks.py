"""Writers for output tables, named files and histories.

* `store`: a Parquet table, returned as stored, so that the files made from it do not compute it again.
* `write_keyed`: one folder per key value (publication date, series code); a rerun replaces only the keys present in
  its output (dynamic partition overwrite), so other publications stay as they were.
* `write_files`, `write_line_files`: one file per name; a rerun replaces files of the same name and leaves the others.
* `write_lines`: numbered lines of any number, as a folder of text files in order.
* `append_history`: add new rows to a Parquet history. Without `keys` every row is appended, duplicates included;
  with `keys` rows whose key is already stored are dropped first (a left anti-join), so a rerun adds nothing.
  A missing history counts as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from safra.shipping import ship_by_value

# Tasks that may write one key at the same time, so that a key holding most rows is not left to one task.
TASKS_PER_KEY = 32


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_keyed(df: DataFrame, path: str, key: str, fmt: str = "csv", sep: str = ";", spread: str | None = None) -> None:
    """One folder per value of `key`; a rerun replaces only the values it contains.

    Rows of one key that differ in the column `spread` may go to several tasks, each writing a file of its own.
    """
    parts = [F.col(key)] if spread is None else [F.col(key), F.pmod(F.xxhash64(spread), F.lit(TASKS_PER_KEY))]
    order = [c for c in (key, spread, "pos", "year") if c in df.columns]
    writer = (
        df.repartition(*parts)
        .sortWithinPartitions(*dict.fromkeys(order))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
    )
    if fmt == "csv":
        writer.option("header", True).option("sep", sep).csv(path)
    else:
        writer.format(fmt).save(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when that path does not exist yet. Any other trouble is raised."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_history(df: DataFrame, path: str, keys=None) -> DataFrame:
    """Append rows to the Parquet history at `path` and return the whole history."""
    new = df
    stored = read_stored(df.sparkSession, path)
    if keys and stored is not None:
        new = df.join(stored.select(*keys).distinct(), list(keys), "left_anti")
    new.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _plain(name: str | None) -> str:
    """A name that stays inside its folder: no separators, and not empty or made of dots alone."""
    name = (name or "unnamed").replace("/", "%2F")
    return name if name.strip(".") else name.replace(".", "%2E")


def write_files(files: DataFrame, folder: str) -> None:
    """Write the `content` of each row to `folder/file_name`, or `folder/source/file_name` if there is a column `source`.

    The task that holds a row writes its file, under a passing name first, so readers never see half a file and a
    repeated task does no harm. A file that already has the same bytes is left alone. `folder` must be reachable from
    every executor. Names must be distinct; rows without content are skipped.
    """
    ship_by_value()
    columns = [c for c in ("source", "file_name") if c in files.columns]

    def write(batches):
        import uuid

        from pyarrow import fs

        target, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                *inner, name = [_plain(row[c]) for c in columns]
                place = "/".join([root, *inner])
                target.create_dir(place, recursive=True)
                found = target.get_file_info(f"{place}/{name}")
                if found.is_file and found.size == len(row["content"]):
                    with target.open_input_stream(found.path) as old:
                        if old.read() == row["content"]:
                            continue
                passing = f"{place}/.{uuid.uuid4().hex}"
                with target.open_output_stream(passing) as out:
                    out.write(row["content"])
                target.move(passing, f"{place}/{name}")
            yield batch.select(["file_name"])

    rows = files.filter(F.col("content").isNotNull()).select(*columns, "content")
    rows.mapInArrow(write, "file_name string").write.format("noop").mode("overwrite").save()


def numbered_lines(rows: DataFrame, keep, header: Column, line: Column) -> DataFrame:
    """Text lines (`line_no`, `line`) of files whose rows count by `pos` from 1; the header comes with the first row."""
    first = F.struct(F.lit(1).alias("line_no"), header.alias("line"))
    own = F.struct((F.col("pos") + 1).cast("int").alias("line_no"), line.alias("line"))
    return rows.select(*keep, F.inline(F.when(F.col("pos") == 1, F.array(first, own)).otherwise(F.array(own))))


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write lines (`file_name`, `line_no`, `line`) as one text file per name.

    For files of bounded length: one publication or one series each. Use `write_lines` for histories.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    text = F.concat(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n"), F.lit("\n"))
    write_files(lines.groupBy("file_name").agg(F.encode(text, "UTF-8").alias("content")), folder)


def write_lines(lines: DataFrame, path: str, order=("line_no",)) -> None:
    """Write the column `line` in order as text files whose names follow that order, however many lines there are."""
    lines.orderBy(*order).select("line").write.mode("overwrite").text(path)
