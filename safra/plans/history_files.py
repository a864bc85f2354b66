"""Cleaning of the `;` CSV histories: repeated, replaced, blank and unreadable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.functions import text as T
from safra.operators.tables import fill_down_long
from safra.session import run_folder
from safra.sources import sinks
from safra.sources.history import PROJECTION_FILE, RESERVOIR_FILE, RESERVOIR_LABELS, split_csv_line
from safra.sources.tables import history_lines

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_files(spark: SparkSession, folder: str, names=(RESERVOIR_FILE, PROJECTION_FILE)) -> DataFrame:
    """Lines of the histories in `folder`, one text file or folder of part files each: `file_name, line_no, line`.

    Lines are in order of part, place in the part and line, and their numbers grow in that order, with gaps.
    """
    lines = []
    for name in names:
        rows = spark.read.text(f"{folder}/{name}").select("value", "_metadata.file_path", "_metadata.file_block_start")
        # Rows of one block are numbered in order; the block's rank comes first. There are as many ranks as blocks.
        numbered = rows.withColumn("_row", F.monotonically_increasing_id())
        blocks = numbered.groupBy("file_path", "file_block_start").agg(F.count("*").alias("n"), F.min("_row").alias("first")).orderBy("file_path", "file_block_start").collect()
        start, places = 0, []
        for block in blocks:
            places.append((block.file_path, block.file_block_start, start - block.first))
            start += block.n
        shift = spark.createDataFrame(places, "file_path string, file_block_start long, shift long")
        lines.append(numbered.join(shift, ["file_path", "file_block_start"]).select(F.lit(name).alias("file_name"), (F.col("_row") + F.col("shift") + 1).alias("line_no"), F.col("value").alias("line")))
    return lines[0] if len(lines) == 1 else lines[0].unionByName(lines[1])


def _field(n: int) -> Column:
    return F.coalesce(F.try_element_at("fields", F.lit(n)), F.lit(""))


def judged(lines: DataFrame) -> DataFrame:
    """Each line with its `verdict` and what led to it: `fields`, the `header` above it, `day` and `replaced_by`.

    A line is `blank`, a `header`, `unreadable` (no real date in front, more fields than the header above, or no header
    above), `replaced` by a later line of the same date and topic, or `kept`. Copies of a line count once.
    """
    one = lines.filter(F.col("file_name").isin(RESERVOIR_FILE, PROJECTION_FILE)).groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
    text = F.regexp_replace("line", "\r$", "")
    split = one.withColumn("fields", F.transform(split_csv_line(text), T.strip_space))
    blank = T.strip_space(F.col("line")) == ""
    header = ~blank & ((_field(1) == "Data") | ((_field(1) == "") & (_field(2) == RESERVOIR_LABELS[0])))
    marked = split.select("*", blank.alias("is_blank"), header.alias("is_header"), F.when(header, F.col("fields")).alias("header"))
    under = fill_down_long(marked, "header", ["file_name"], "line_no")
    iso = F.when(_field(1).rlike(ISO_DATE), F.try_to_date(_field(1), "yyyy-MM-dd"))
    day = F.when(F.col("file_name") == RESERVOIR_FILE, T.parse_date_br(_field(1))).otherwise(iso)
    fits = ~F.col("is_blank") & ~F.col("is_header") & (F.size("fields") <= F.size("header")) & F.col("header").isNotNull()
    topic = F.when(F.col("file_name") == PROJECTION_FILE, _field(2)).otherwise("")
    dated = under.withColumn("day", F.when(fits, day)).withColumn("topic", topic)
    last = dated.filter("day is not null").groupBy("file_name", "day", "topic").agg(F.max("line_no").alias("last"))
    verdict = (
        F.when(F.col("is_blank"), "blank")
        .when(F.col("is_header"), "header")
        .when(F.col("day").isNull(), "unreadable")
        .when(F.col("line_no") < F.col("last"), "replaced")
        .otherwise("kept")
    )
    found = dated.join(last, ["file_name", "day", "topic"], "left").withColumn("verdict", verdict)
    return found.select(
        "file_name", "line_no", "line", "verdict", F.when(F.col("verdict") == "replaced", F.col("last")).alias("replaced_by"), "fields", "header", "day"
    )


def write_clean(lines: DataFrame, folder: str) -> None:
    """Write each history of `judged` lines to `folder/file_name`: one header, then the kept lines by date.

    Headers may differ within a file. The new one has all their columns, and every value stays under its own column's
    name. A second column of the same name is a column of its own.
    """
    kept = lines.filter("verdict = 'kept'")
    for name in (RESERVOIR_FILE, PROJECTION_FILE):
        mine = kept.filter(F.col("file_name") == name)
        headers = mine.select("header").distinct().select(F.posexplode("header").alias("place", "column"), "header")
        copy = F.size(F.filter(F.slice("header", 1, F.col("place")), lambda c: c == F.col("column")))
        columns = headers.groupBy("column", copy.alias("copy")).agg(F.min("place").alias("place")).orderBy("place", "copy", "column").collect()

        def value(column, copy):
            at = F.filter(F.transform("header", lambda c, i: F.when(c == column, i)), lambda i: i.isNotNull())
            return T.csv_field(F.try_element_at("fields", F.try_element_at(at, F.lit(copy + 1)) + 1))

        head = F.concat_ws(";", *[T.csv_field(F.lit(c["column"])) for c in columns])
        body = mine.select("day", "line_no", F.concat_ws(";", *[value(c["column"], c["copy"]) for c in columns]).alias("line"))
        first = lines.sparkSession.range(1).select(F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("line_no"), head.alias("line"))
        sinks.write_lines((first if columns else first.limit(0)).unionByName(body), f"{folder}/{name}", order=("day", "line_no"))


def query_clean_files(spark: SparkSession, root: str) -> DataFrame:
    """Clean both histories into new files, set unreadable lines aside, and return what became of each line."""
    folder = run_folder(spark, "clean_history")
    lines = sinks.store(judged(history_lines(spark, root)), f"{folder}/verdicts")
    write_clean(lines, f"{folder}/files")
    sinks.store(lines.filter("verdict = 'unreadable'").select("file_name", "line_no", "line"), f"{folder}/quarantine")
    return lines.select("file_name", "line_no", "verdict", "replaced_by")
