"""Fiscal and macro projections: topics by forecast year per publication.

A projections page lists topic titles and a flat run of value cells: the
first two values are the forecast years, then each topic's two values in
turn. Blank spacer elements are dropped first, so positions close up; a page
whose counts disagree is rejected rather than misaligned. One parse per page
yields topics, values and the "last updated" line together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safra.functions import text as T
from safra.operators.html import Elements, parse_pages
from safra.operators.tables import deinterleave
from safra.session import run_folder
from safra.sources import history as H
from safra.sources import sinks
from safra.sources import snapshots as S
from safra.sources.tables import history_lines as read_lines
from safra.sources.tables import snapshots as read_snapshots

SOURCE = "fiscal_projections"
TOPIC_CLASS = "col-xs-8 linha-simples-titulo"
VALUE_CLASS = "col-xs-1 linha-simples-dado"
UPDATED_CLASS = "projecoes-ul-linha"


def parsed_pages(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, parse_error, topics, values, values_any, updated) per distinct page."""
    probes = {
        "topics": Elements(tag="div", cls=TOPIC_CLASS, class_mode="exact"),
        "values": Elements(tag="div", cls=VALUE_CLASS, class_mode="exact"),
        "values_any": Elements(tag="div", cls=VALUE_CLASS, class_mode="auto"),
        "updated": Elements(tag="ul", cls=UPDATED_CLASS, class_mode="exact"),
    }
    pages = S.pages(snapshots, sources=[SOURCE], keep=("fetched_at",))
    parsed = S.distinct_snapshots(parse_pages(pages, probes, keep=("snapshot_id", "fetched_at")))
    return parsed.select(
        "snapshot_id",
        "fetched_at",
        "parse_error",
        F.col("doc.topics.text").alias("topics"),
        F.col("doc.values.text").alias("values"),
        F.col("doc.values_any.text").alias("values_any"),
        F.col("doc.updated.text").alias("updated"),
    )


def _nonblank(texts: Column) -> Column:
    return F.filter(texts, lambda t: t != F.lit(""))


def _int_or_null(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def select_elements(snapshots: DataFrame) -> DataFrame:
    """Every value cell (blank ones included), pos in document order."""
    p = parsed_pages(snapshots)
    return p.select("snapshot_id", F.posexplode("values_any").alias("i", "text")).select(
        "snapshot_id", (F.col("i") + 1).cast("int").alias("pos"), "text"
    )


def drop_blank_tokens(snapshots: DataFrame) -> DataFrame:
    """Topic texts with blanks removed and positions closed up."""
    p = parsed_pages(snapshots)
    return p.select("snapshot_id", F.posexplode(_nonblank(F.col("topics"))).alias("i", "topic")).select(
        "snapshot_id", (F.col("i") + 1).cast("int").alias("pos"), "topic"
    )


def _pairs(values: Column) -> Column:
    return F.when(F.size(values) > 2, deinterleave(values)).otherwise(
        F.array().cast("array<struct<pos:int,v1:string,v2:string>>")
    )


def deinterleave_values(snapshots: DataFrame) -> DataFrame:
    """Value pairs after the header pair of years."""
    p = parsed_pages(snapshots).select("snapshot_id", _nonblank(F.col("values_any")).alias("v"))
    return p.select(
        "snapshot_id",
        _int_or_null(F.try_element_at("v", F.lit(1))).alias("year_1"),
        _int_or_null(F.try_element_at("v", F.lit(2))).alias("year_2"),
        F.explode(_pairs(F.col("v"))).alias("p"),
    ).select("snapshot_id", "p.pos", "year_1", "year_2", "p.v1", "p.v2")


def zip_topics_values(snapshots: DataFrame) -> DataFrame:
    """Topics matched to value pairs by position, within each page's own row."""
    p = parsed_pages(snapshots).select(
        "snapshot_id", _nonblank(F.col("topics")).alias("t"), _pairs(_nonblank(F.col("values_any"))).alias("pairs")
    )
    n = F.least(F.size("t"), F.size("pairs"))
    zipped = F.transform(
        F.slice("pairs", 1, n),
        lambda pr: F.struct(pr["pos"].alias("pos"), F.try_element_at("t", pr["pos"]).alias("topic"), pr["v1"].alias("v1"), pr["v2"].alias("v2")),
    )
    return p.select("snapshot_id", F.explode(F.when(n > 0, zipped)).alias("z")).select(
        "snapshot_id", "z.pos", "z.topic", "z.v1", "z.v2"
    )


ROW_TYPE = "array<struct<pos:int,Topics:string,year:int,value:string>>"


def page_rows(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, parse_error, Data, rows) per page; rows is empty for a rejected page."""
    keep = ("snapshot_id", "fetched_at", "parse_error")
    data = T.first_date_br(F.try_element_at(_nonblank(F.col("updated")), F.lit(1)))
    # The lists are columns of their own before the rows are made from them, so each is built once per page.
    lists = parsed_pages(snapshots).select(
        *keep, data.alias("Data"), _nonblank(F.col("topics")).alias("topics"), _nonblank(F.col("values")).alias("values")
    )
    years = [_int_or_null(F.try_element_at("values", F.lit(i))) for i in (1, 2)]
    p = lists.select(*keep, "Data", "topics", "values", *[y.alias(f"y{i}") for i, y in enumerate(years, 1)])

    def pair(topic, i):
        return F.array(
            *[
                F.struct(
                    (i + 1).cast("int").alias("pos"),
                    topic.alias("Topics"),
                    F.col(f"y{k}").alias("year"),
                    F.try_element_at("values", 2 * i + 2 + k).alias("value"),
                )
                for k in (1, 2)
            ]
        )

    ok = F.col("y1").isNotNull() & F.col("y2").isNotNull() & F.col("Data").isNotNull() & (F.size("values") - 2 == 2 * F.size("topics"))
    rows = F.when(ok, F.flatten(F.transform("topics", pair))).otherwise(F.array().cast(ROW_TYPE))
    return p.select(*keep, "Data", rows.alias("rows"))


COLUMNS = ("snapshot_id", "Data", "pos", "Topics", "year", "value")


def dated_rows(snapshots: DataFrame) -> DataFrame:
    """Each topic's values for the two forecast years of each page, with the time it was fetched."""
    return page_rows(snapshots).select("snapshot_id", "fetched_at", "Data", F.inline("rows"))


def fiscal_projections(snapshots: DataFrame) -> DataFrame:
    """Each topic's values for the two forecast years of each page."""
    return dated_rows(snapshots).select(*COLUMNS)


def parse_decimal_values(snapshots: DataFrame) -> DataFrame:
    """Every projection value parsed as a number with a decimal comma."""
    return fiscal_projections(snapshots).select(
        "snapshot_id", "pos", "year", "value", T.parse_decimal_br(F.col("value")).alias("value_num")
    )


def by_publication(snapshots: DataFrame) -> DataFrame:
    """The rows of the latest fetched page of each publication date."""
    pr = page_rows(snapshots).filter(F.size("rows") > 0)
    best = S.latest_by(pr, ["Data"], ["fetched_at", "snapshot_id"], ["snapshot_id", "rows"])
    return best.select("Data", F.inline("rows"), "snapshot_id").select(
        "Data", "pos", "year", "Topics", "value", "snapshot_id"
    )


def projection_revisions(snapshots: DataFrame) -> DataFrame:
    """How each topic's value for a year changed between consecutive publications.

    Each (topic, year) window holds one row per publication date, so its
    size is bounded by the calendar, not by the number of fetches.
    """
    pub = by_publication(snapshots)
    once = S.latest_by(pub.withColumn("_neg", -F.col("pos")), ["Data", "Topics", "year"], ["_neg"], ["value"])
    w = Window.partitionBy("Topics", "year").orderBy("Data")
    prev = once.withColumn("previous_value", F.lag("value").over(w))
    return prev.filter(F.col("previous_value").isNull() | (F.col("previous_value") != F.col("value"))).select(
        "Topics", "year", "Data", "value", "previous_value"
    )


HISTORY_COLUMNS = ("Data", "Topics", "year", "value", "line_no", "snapshot_id")


def history(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored history rows plus publications not yet stored, each once."""
    return placed_history(snapshots, lines).select(*HISTORY_COLUMNS)


def placed_history(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """The history with the position `pos` of each new row's topic on its page."""
    old = H.read_projection_history(lines)
    new = by_publication(snapshots).join(old.select("Data").distinct(), "Data", "left_anti")
    cols = [*HISTORY_COLUMNS, "pos"]
    return old.withColumns({"snapshot_id": F.lit(None).cast("long"), "pos": F.lit(None).cast("int")}).select(*cols).unionByName(
        new.withColumn("line_no", F.lit(None).cast("long")).select(*cols)
    )


def write_history_csv(rows: DataFrame, path: str) -> None:
    """Rewrite the projection history as a `;` CSV: `Data;Topics;years...`.

    Every stored line is written again, repeats included, then a line for each topic of the new publications. Topics
    that repeat on a page are told apart by the column `pos`, if there is one. `rows` are read twice, so pass a stored table. The year
    columns are the distinct years present, a handful.
    """
    years = sorted(r["year"] for r in rows.select("year").distinct().collect() if r["year"] is not None)
    place = [c for c in ("line_no", "snapshot_id", "pos") if c in rows.columns]
    wide = rows.groupBy("Data", "Topics", *place).agg(
        *[F.max(F.when(F.col("year") == y, F.col("value"))).alias(str(y)) for y in years]
    )
    line = F.concat_ws(";", F.coalesce(T.format_date(F.col("Data"), "iso"), F.lit("")), T.csv_field("Topics"), *[T.csv_field(str(y)) for y in years])
    header = ";".join(["Data", "Topics", *[str(y) for y in years]])
    body = wide.select(F.col("line_no").isNull().alias("_new"), "line_no", "Data", "Topics", line.alias("line"))
    head = rows.sparkSession.createDataFrame([(False, -1, None, None, header)], body.schema)
    sinks.write_lines(head.unionByName(body), path, order=("_new", "line_no", "Data", "Topics"))


def of_publications(rows: DataFrame) -> DataFrame:
    """Of dated rows, those from the page of each publication date that was fetched last."""
    last = rows.groupBy("Data").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("_n")).select("_n.snapshot_id")
    return rows.join(last, "snapshot_id", "left_semi")


def publication_files(rows: DataFrame) -> DataFrame:
    """Lines of the `;` CSV file of each publication date, `projecoes_ifi_yyyyMMdd.csv`, a line per topic."""
    pair = F.array_sort(F.collect_list(F.struct("year", "value")))  # a topic has one value for each of two years
    topics = rows.groupBy("Data", "pos", "Topics").agg(pair.alias("_v"))
    header = F.concat_ws(";", F.lit("Data"), F.lit("Topics"), *[F.get("_v", F.lit(i))["year"].cast("string") for i in (0, 1)])
    values = [T.csv_field(F.get("_v", F.lit(i))["value"]) for i in (0, 1)]
    line = F.concat_ws(";", T.format_date(F.col("Data"), "iso"), T.csv_field("Topics"), *values)
    name = F.concat(F.lit("projecoes_ifi_"), T.format_date(F.col("Data"), "compact"), F.lit(".csv"))
    return sinks.numbered_lines(topics, [name.alias("file_name")], header, line)


# -- queries over a folder of tables -------------------------------------------


def query_fiscal_projections(spark: SparkSession, root: str) -> DataFrame:
    """Extract all pages, and write one CSV file per publication date."""
    folder = run_folder(spark, "fiscal_projections")
    rows = sinks.store(dated_rows(read_snapshots(spark, root)), f"{folder}/table")
    sinks.write_line_files(publication_files(of_publications(rows)), f"{folder}/files")
    return rows.select(*COLUMNS)


def query_select_elements(spark: SparkSession, root: str) -> DataFrame:
    return select_elements(read_snapshots(spark, root))


def query_drop_blank_tokens(spark: SparkSession, root: str) -> DataFrame:
    return drop_blank_tokens(read_snapshots(spark, root))


def query_deinterleave_values(spark: SparkSession, root: str) -> DataFrame:
    return deinterleave_values(read_snapshots(spark, root))


def query_zip_topics_values(spark: SparkSession, root: str) -> DataFrame:
    return zip_topics_values(read_snapshots(spark, root))


def query_parse_decimal_br(spark: SparkSession, root: str) -> DataFrame:
    return parse_decimal_values(read_snapshots(spark, root))


def query_by_publication(spark: SparkSession, root: str) -> DataFrame:
    """Write the current rows of each publication date into a folder of its own."""
    folder = run_folder(spark, "projections_by_publication")
    rows = sinks.store(by_publication(read_snapshots(spark, root)), f"{folder}/table")
    sinks.write_keyed(rows, f"{folder}/publications", "Data")
    return rows


def query_projection_revisions(spark: SparkSession, root: str) -> DataFrame:
    return projection_revisions(read_snapshots(spark, root))


def query_history(spark: SparkSession, root: str) -> DataFrame:
    """Add new publications to the history, and write it as CSV again."""
    folder = run_folder(spark, "projection_history")
    rows = sinks.store(placed_history(read_snapshots(spark, root), read_lines(spark, root)), f"{folder}/table")
    write_history_csv(rows, f"{folder}/{H.PROJECTION_FILE}")
    return rows.select(*HISTORY_COLUMNS)


def query_read_history(spark: SparkSession, root: str) -> DataFrame:
    return H.read_projection_history(read_lines(spark, root))
