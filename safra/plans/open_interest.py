"""Open interest in dollar futures by participant type and its building blocks.

Each open-interest page is parsed once. The container's "updated on"
paragraph gives the publication date; the captioned tables give the cells.
The dollar-futures table is chosen by its exact caption, its body rows are
picked by layout (10 or 9 body rows), and buy/sell integers with '.'
thousands separators are summed into a Total row. After the parse every
step is a Spark array expression on the page's own row, so the only shuffle
is the one that drops snapshots landed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safra.functions import text as T
from safra.operators.html import Elements, Tables, cells_of, parse_pages
from safra.session import run_folder
from safra.sources import sinks
from safra.sources import snapshots as S
from safra.sources.tables import snapshots as read_snapshots

SOURCE = "open_interest"
CONTAINER = "#divContainerIframeBmf"
DATE_PATH = f"{CONTAINER}/div[1]/div/form/div/div[3]/p"
TABLES_PATH = f"{CONTAINER}/div[2]/div"
CAPTION = "MERCADO FUTURO DE DÓLAR"

# Body rows (1-based) holding participant types, by the table's number of body rows.
LAYOUTS = {10: (2, 3, 4, 5, 7, 9, 10), 9: (2, 3, 4, 6, 8, 9)}


def _parsed(snapshots: DataFrame, **probes) -> DataFrame:
    pages = S.pages(snapshots, sources=[SOURCE], keep=("fetched_at",))
    return S.distinct_snapshots(parse_pages(pages, probes, keep=("snapshot_id", "fetched_at")))


def parsed_pages(snapshots: DataFrame) -> DataFrame:
    """One row per distinct open-interest page: date paragraphs and all tables."""
    return _parsed(snapshots, date_p=Elements(path=DATE_PATH), tables=Tables(within=TABLES_PATH))


def extract_cells(snapshots: DataFrame) -> DataFrame:
    """Every cell of every table, with positions, spans, caption and boldness."""
    cells = cells_of(parsed_pages(snapshots), "doc.tables")
    return cells.select(
        "snapshot_id", "table_pos", "caption", "section", "row_pos", "cell_pos", "colspan", "text", "is_bold"
    )


def _target(tables: Column, in_scope_only: bool) -> Column:
    """First table whose trimmed caption equals the dollar-futures caption."""
    cond = (lambda t: (t["caption"] == F.lit(CAPTION)) & t["in_scope"]) if in_scope_only else (
        lambda t: t["caption"] == F.lit(CAPTION)
    )
    return F.filter(tables, cond)


def table_by_caption(snapshots: DataFrame) -> DataFrame:
    """Which table of each page is the dollar-futures table, and how many match."""
    p = parsed_pages(snapshots)
    matches = _target(F.col("doc.tables"), in_scope_only=False)
    return p.filter(F.size(matches) > 0).select(
        "snapshot_id",
        F.try_element_at(matches, F.lit(1))["table_pos"].alias("table_pos"),
        F.size(matches).cast("int").alias("n_matches"),
        F.size("doc.tables").cast("int").alias("n_tables"),
    )


def select_path_text(snapshots: DataFrame) -> DataFrame:
    """Text of the first element at the 'updated on' path, per page."""
    p = _parsed(snapshots, date_p=Elements(path=DATE_PATH))
    return p.select("snapshot_id", F.try_element_at("doc.date_p", F.lit(1))["text"].alias("text"))


def _body_rows(table: Column) -> Column:
    return F.filter(table["rows"], lambda r: r["section"] != F.lit("thead"))


def _cell_text(row: Column, i: int) -> Column:
    return F.try_element_at(row["cells"], F.lit(i))["text"]


def open_interest_records(snapshots: DataFrame) -> DataFrame:
    """Body rows of each page's dollar-futures table as label/buy/sell text."""
    p = parsed_pages(snapshots)
    matches = _target(F.col("doc.tables"), in_scope_only=False)
    t = p.filter(F.size(matches) > 0).select("snapshot_id", F.try_element_at(matches, F.lit(1)).alias("t"))
    body = _body_rows(F.col("t"))
    rows = t.select("snapshot_id", F.size(body).cast("int").alias("n_body_rows"), F.posexplode(body).alias("i", "r"))
    return rows.select(
        "snapshot_id",
        (F.col("i") + 1).cast("int").alias("row_pos"),
        _cell_text(F.col("r"), 1).alias("label"),
        _cell_text(F.col("r"), 2).alias("compra_text"),
        _cell_text(F.col("r"), 4).alias("venda_text"),
        F.coalesce(F.try_element_at(F.col("r.cells"), F.lit(1))["is_bold"], F.lit(False)).alias("is_bold"),
        "n_body_rows",
    )


def _participant_rows(body: str) -> Column:
    """The layout's rows as (pos, participante, Compra, Venda) structs, from the column of body rows."""
    picks = F.array().cast("array<int>")
    for n, places in LAYOUTS.items():
        picks = F.when(F.size(body) == n, F.array(*[F.lit(i) for i in places])).otherwise(picks)

    def one(k, i):
        row = F.try_element_at(body, k)
        return F.struct(
            (i + 1).cast("int").alias("pos"),
            _cell_text(row, 1).alias("participante"),
            T.parse_int_br(_cell_text(row, 2)).alias("Compra"),
            T.parse_int_br(_cell_text(row, 4)).alias("Venda"),
        )

    return F.transform(picks, one)


def _sum_nonnull(rows: Column, field: str) -> Column:
    """Sum of a field's non-null values; null when all are null."""
    return F.aggregate(
        rows,
        F.lit(None).cast("long"),
        lambda acc, r: F.when(r[field].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("long")) + r[field]),
    )


def with_total(rows: Column, label: str = "Total") -> Column:
    """The rows followed by a row labelled `label` with their sums; empty stays empty."""
    total = F.struct(
        (F.size(rows) + 1).cast("int").alias("pos"),
        F.lit(label).alias("participante"),
        _sum_nonnull(rows, "Compra").alias("Compra"),
        _sum_nonnull(rows, "Venda").alias("Venda"),
    )
    return F.when(F.size(rows) > 0, F.concat(rows, F.array(total))).otherwise(rows)


def page_tables(snapshots: DataFrame) -> DataFrame:
    """One row per page: snapshot_id, fetched_at, parse_error, data and its output rows as an array."""
    date_text = F.try_element_at("doc.date_p", F.lit(1))["text"]
    target = F.try_element_at(_target(F.col("doc.tables"), in_scope_only=True), F.lit(1))
    keep = ("snapshot_id", "fetched_at", "parse_error", "data")
    # Each array is a column of its own before the next step reads it, so it is built once per page.
    body = parsed_pages(snapshots).select(*keep[:3], T.first_date_br(date_text).alias("data"), _body_rows(target).alias("body"))
    people = body.select(*keep, _participant_rows("body").alias("rows"))
    return people.select(*keep, with_total(F.col("rows")).alias("rows"))


COLUMNS = ("snapshot_id", "data", "pos", "participante", "Compra", "Venda")


def dated_rows(snapshots: DataFrame) -> DataFrame:
    """Participant rows and a Total row for every published page, with the time it was fetched."""
    return page_tables(snapshots).select("snapshot_id", "fetched_at", "data", F.inline("rows"))


def open_interest(snapshots: DataFrame) -> DataFrame:
    """Participant rows and a Total row for every published page."""
    return dated_rows(snapshots).select(*COLUMNS)


def open_interest_totals(snapshots: DataFrame) -> DataFrame:
    """Total buy and sell over each page's participant rows, with null counts."""
    pt = page_tables(snapshots).filter(F.size("rows") > 0)
    people = F.slice(F.col("rows"), 1, F.size("rows") - 1)
    return pt.select(
        "snapshot_id",
        "data",
        _sum_nonnull(people, "Compra").alias("Compra"),
        _sum_nonnull(people, "Venda").alias("Venda"),
        F.size(people).cast("int").alias("n_rows"),
        F.size(F.filter(people, lambda r: r["Compra"].isNull() | r["Venda"].isNull())).cast("int").alias("n_null"),
    )


def open_interest_cell_numbers(snapshots: DataFrame) -> DataFrame:
    """Integers with '.' separators in body cells 2 and 4 of every table, parsed."""
    cells = extract_cells(snapshots).filter((F.col("section") == "tbody") & F.col("cell_pos").isin(2, 4))
    return cells.select(
        "snapshot_id", "table_pos", "row_pos", "cell_pos", "text", T.parse_int_br(F.col("text")).alias("value")
    )


def _publications(snapshots: DataFrame) -> DataFrame:
    """`data, rows, snapshot_id` of the latest fetched page of each publication date."""
    pt = page_tables(snapshots).filter(F.col("data").isNotNull() & (F.size("rows") > 0))
    return S.latest_by(pt, ["data"], ["fetched_at", "snapshot_id"], ["snapshot_id", "rows"])


def open_interest_by_publication(snapshots: DataFrame) -> DataFrame:
    """One table per publication date, from the latest fetched page showing it."""
    return _publications(snapshots).select("data", F.inline("rows"), "snapshot_id").select(
        "data", "pos", "participante", "Compra", "Venda", "snapshot_id"
    )


def averages(snapshots: DataFrame) -> DataFrame:
    """Average positions by month and participant type, by month, by participant type and overall.

    One scan gives all four levels; `level` tells a level that doesn't group by a column from a null in the data. Each
    average is the mean over publications of their totals in the group. Publications without a value don't count.
    """
    people = F.slice("rows", 1, F.size("rows") - 1)  # the last row is the page's total
    rows = _publications(snapshots).select(F.trunc("data", "month").alias("month"), "data", F.inline(people))
    month, person = F.col("month"), F.col("participante")
    level = F.element_at(F.array(*map(F.lit, ("month_participant", "month", "participant", "all"))), (F.grouping_id() + 1).cast("int"))
    mean = lambda c: (F.sum(c) / F.count_distinct(F.when(F.col(c).isNotNull(), F.col("data")))).alias(c)
    return rows.groupingSets([[month, person], [month], [person], []], month, person).agg(
        level.alias("level"), F.count_distinct("data").alias("n_publications"), mean("Compra"), mean("Venda")
    ).select("level", "month", "participante", "n_publications", "Compra", "Venda")


def layouts(snapshots: DataFrame) -> DataFrame:
    """Periods of publications whose dollar-futures table has the same row labels, a row for each label.

    Rows are taken by position, so a new period means that positions must be checked. There is one publication a day
    at most, which bounds the window.
    """
    date = T.first_date_br(F.try_element_at("doc.date_p", F.lit(1))["text"]).alias("data")
    table = F.try_element_at(_target(F.col("doc.tables"), in_scope_only=False), F.lit(1))
    pages = parsed_pages(snapshots.filter(F.col("error").isNull())).select("snapshot_id", "fetched_at", date, _body_rows(table).alias("body"))
    labels = pages.filter(F.col("data").isNotNull() & (F.size("body") > 0)).select(
        "data", "snapshot_id", "fetched_at", F.transform("body", lambda r: _cell_text(r, 1)).alias("labels")
    )
    days = S.latest_by(labels, ["data"], ["fetched_at", "snapshot_id"], ["labels"])
    order = Window.partitionBy(F.lit(0)).orderBy("data")
    new = days.withColumn("_new", (~F.col("labels").eqNullSafe(F.lag("labels").over(order))).cast("int"))
    periods = new.withColumn("_period", F.sum("_new").over(order)).groupBy("_period").agg(
        F.min("data").alias("first_data"),
        F.max("data").alias("last_data"),
        F.count("*").alias("n_publications"),
        F.first("labels").alias("labels"),
    )
    return periods.select("first_data", "last_data", "n_publications", F.posexplode("labels").alias("i", "label")).select(
        "first_data", (F.col("i") + 1).alias("row_pos"), "last_data", "n_publications", "label"
    )


def csv_lines(rows: DataFrame) -> DataFrame:
    """Text lines of each page's CSV: the date as header of the labels, then the rows, Total last."""
    def fmt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    header = F.concat(F.coalesce(T.format_date(F.col("data"), "iso"), F.lit("")), F.lit(";Compra;Venda"))
    line = F.concat_ws(";", fmt("participante"), fmt("Compra"), fmt("Venda"))
    return sinks.numbered_lines(rows, ["snapshot_id"], header, line)


def csv_export(snapshots: DataFrame) -> DataFrame:
    """Text lines of the open-interest CSV of every page with rows."""
    return csv_lines(open_interest(snapshots))


def newest_file(rows: DataFrame) -> DataFrame:
    """The lines of the file that a daily run replaces: those of the page fetched last."""
    return csv_lines(S.of_newest(rows)).select(F.lit("contratos_aberto_dolar.csv").alias("file_name"), "line_no", "line")


def net_positions(snapshots: DataFrame) -> DataFrame:
    """Net position (buy minus sell) of each participant type per publication, and its change.

    Rows come from the latest page of each publication date, Total excluded.
    Each participant's window holds one row per publication date, so it is
    bounded by the calendar, not by the number of fetched pages.
    """
    pub = open_interest_by_publication(snapshots).filter(F.col("participante") != "Total")
    net = pub.withColumn("net", F.col("Compra") - F.col("Venda"))
    w = Window.partitionBy("participante").orderBy("data", "pos")
    prev = net.withColumn("previous_data", F.lag("data").over(w)).withColumn("previous_net", F.lag("net").over(w))
    return prev.select(
        "data",
        "pos",
        "participante",
        "Compra",
        "Venda",
        "net",
        "previous_data",
        "previous_net",
        (F.col("net") - F.col("previous_net")).alias("net_change"),
    )


def write_csv_per_snapshot(lines: DataFrame, folder: str) -> None:
    """Write one `;` CSV file per page, named by its snapshot."""
    name = F.concat(F.lit("contratos_aberto_dolar_"), F.col("snapshot_id").cast("string"), F.lit(".csv"))
    sinks.write_line_files(lines.select(name.alias("file_name"), "line_no", "line"), folder)


# -- queries over a folder of tables -------------------------------------------


def query_open_interest(spark: SparkSession, root: str) -> DataFrame:
    """Extract all pages, and write the CSV file of the page fetched last."""
    folder = run_folder(spark, "open_interest")
    rows = sinks.store(dated_rows(read_snapshots(spark, root)), f"{folder}/table")
    sinks.write_line_files(newest_file(rows), f"{folder}/files")
    return rows.select(*COLUMNS)


def query_extract_cells(spark: SparkSession, root: str) -> DataFrame:
    return extract_cells(read_snapshots(spark, root))


def query_table_by_caption(spark: SparkSession, root: str) -> DataFrame:
    return table_by_caption(read_snapshots(spark, root))


def query_select_path(spark: SparkSession, root: str) -> DataFrame:
    return select_path_text(read_snapshots(spark, root))


def query_open_interest_records(spark: SparkSession, root: str) -> DataFrame:
    return open_interest_records(read_snapshots(spark, root))


def query_open_interest_totals(spark: SparkSession, root: str) -> DataFrame:
    return open_interest_totals(read_snapshots(spark, root))


def query_open_interest_cell_numbers(spark: SparkSession, root: str) -> DataFrame:
    return open_interest_cell_numbers(read_snapshots(spark, root))


def query_open_interest_by_publication(spark: SparkSession, root: str) -> DataFrame:
    return open_interest_by_publication(read_snapshots(spark, root))


def query_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one CSV file per page and return the files' lines."""
    folder = run_folder(spark, "open_interest_csv")
    lines = sinks.store(csv_export(read_snapshots(spark, root)), f"{folder}/lines")
    write_csv_per_snapshot(lines, f"{folder}/files")
    return lines


def query_net_positions(spark: SparkSession, root: str) -> DataFrame:
    return net_positions(read_snapshots(spark, root))


def query_averages(spark: SparkSession, root: str) -> DataFrame:
    return averages(read_snapshots(spark, root))


def query_layouts(spark: SparkSession, root: str) -> DataFrame:
    return layouts(read_snapshots(spark, root))
