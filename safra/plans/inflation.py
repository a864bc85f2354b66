"""Inflation target history table and its repair steps.

The table is rendered with one `<p>` per token, so each body row arrives as a
ragged list of tokens. Rows are repaired by their token count:

* 7 tokens: a regular row;
* 6: a future year without an outcome;
* 5: a row sharing the resolution and date of the row above (they are filled
  down afterwards);
* 12 or 13: a revised year whose cells hold two values each, merged as
  `first e second` (a 13th token repeats the outcome).

Every page is one snapshot; after the single parse all steps are array
expressions on the page's row, or windows partitioned by snapshot whose
groups are one table (tens of rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.functions import text as T
from safra.operators.html import RowTokens, parse_pages
from safra.session import run_folder
from safra.sources import sinks
from safra.sources import snapshots as S
from safra.sources.tables import cell_patches as read_patches
from safra.sources.tables import snapshots as read_snapshots

SOURCE = "inflation_bands"
TABLE_PATH = "/html/body/app-root/app-root/div/div/main/dynamic-comp/div/div[7]/div/div/table"
COLUMNS = ("ano", "norma", "data", "meta", "tamanho_intervalo", "intervalo_tolerancia", "inflacao_efetiva")
PAIRED = ("norma", "data", "meta", "tamanho_intervalo", "intervalo_tolerancia")


def parsed_pages(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, parse_error, rows): the p-token lists of each body row, null without a table."""
    pages = S.pages(snapshots, sources=[SOURCE], keep=("fetched_at",))
    parsed = S.distinct_snapshots(parse_pages(pages, {"rows": RowTokens(TABLE_PATH)}, keep=("snapshot_id", "fetched_at")))
    return parsed.select("snapshot_id", "fetched_at", "parse_error", F.col("doc.rows").alias("rows"))


def _nonempty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def rendered_text(snapshots: DataFrame) -> DataFrame:
    """Each body row's p texts joined by newlines."""
    p = parsed_pages(snapshots).filter(F.col("rows").isNotNull())
    return p.select("snapshot_id", F.posexplode("rows").alias("i", "r")).select(
        "snapshot_id", (F.col("i") + 1).cast("int").alias("row_pos"), F.array_join("r", "\n").alias("text")
    )


def table_shape(snapshots: DataFrame) -> DataFrame:
    """Rows with tokens and the widest row, per table."""
    p = parsed_pages(snapshots).filter(F.col("rows").isNotNull())
    sizes = F.filter(F.transform("rows", lambda r: F.size(_nonempty(r))), lambda n: n > 0)
    return p.select(
        "snapshot_id",
        F.size(sizes).cast("int").alias("n_rows"),
        F.array_max(sizes).cast("int").alias("max_tokens"),
    )


def _split_rows(rows: Column) -> Column:
    """Split each row's rendered text on newlines, drop empty tokens and empty rows."""
    split = F.transform(rows, lambda r: _nonempty(F.split(F.array_join(r, "\n"), "\n")))
    return F.filter(split, lambda r: F.size(r) > 0)


def pad_right(rows: Column) -> Column:
    """Right-pad every row with empty strings to the widest row."""
    width = F.array_max(F.transform(rows, F.size))
    return F.transform(rows, lambda r: F.concat(r, F.array_repeat(F.lit(""), width - F.size(r))))


def table_rows(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, rows): each table's kept rows as (pos, n_tokens, padded tokens), in order."""
    p = parsed_pages(snapshots).filter(F.col("rows").isNotNull())
    kept = p.select("snapshot_id", _split_rows(F.col("rows")).alias("kept"))
    zipped = F.arrays_zip(F.transform("kept", F.size).alias("n"), pad_right(F.col("kept")).alias("t"))
    rows = F.transform(
        zipped,
        lambda z, i: F.struct(
            (i + 1).cast("int").alias("pos"), z["n"].cast("int").alias("n_tokens"), z["t"].alias("tokens")
        ),
    )
    return kept.select("snapshot_id", rows.alias("rows"))


def split_and_pad_rows(snapshots: DataFrame) -> DataFrame:
    return table_rows(snapshots).select("snapshot_id", F.inline("rows"))


def _t(tokens: Column, i: int) -> Column:
    return F.try_element_at(tokens, F.lit(i))


def _pair(tokens: Column, i: int) -> Column:
    return F.concat(_t(tokens, i), F.lit(" e "), _t(tokens, i + 1))


def seven_columns(tokens: Column, n: Column) -> Column:
    """The seven text columns of a row, chosen by its token count."""
    def pick(*cols):
        return F.struct(*[c.alias(name) for c, name in zip(cols, COLUMNS)])

    null = F.lit(None).cast("string")

    def t(i):
        return _t(tokens, i)

    return (
        F.when(n == 7, pick(t(1), t(2), t(3), t(4), t(5), t(6), t(7)))
        .when(n == 6, pick(t(1), t(2), t(3), t(4), t(5), t(6), null))
        .when(n == 5, pick(t(1), null, null, t(2), t(3), t(4), t(5)))
        .when(
            n.isin(12, 13),
            pick(
                t(1),
                _pair(tokens, 2),
                _pair(tokens, 4),
                _pair(tokens, 6),
                _pair(tokens, 8),
                _pair(tokens, 10),
                t(12),
            ),
        )
        .otherwise(pick(t(1), null, null, null, null, null, null))
    )


def _rows_by_count(snapshots: DataFrame, counts=None) -> DataFrame:
    rows = split_and_pad_rows(snapshots)
    if counts is not None:
        rows = rows.filter(F.col("n_tokens").isin(*counts))
    return rows.select("snapshot_id", "pos", seven_columns(F.col("tokens"), F.col("n_tokens")).alias("c")).select(
        "snapshot_id", "pos", *[F.col(f"c.{c}").alias(c) for c in COLUMNS]
    )


def merge_revision_pairs(snapshots: DataFrame) -> DataFrame:
    """Revised-year rows with paired cells joined as 'first e second'."""
    return _rows_by_count(snapshots, (12, 13))


def realign_short_rows(snapshots: DataFrame) -> DataFrame:
    """Five-token rows shifted right, leaving resolution and date empty."""
    return _rows_by_count(snapshots, (5,))


ROW_TYPE = "struct<pos:int," + ",".join(f"{c}:string" for c in COLUMNS) + ">"


def fill_down(rows: Column, cols) -> Column:
    """The rows of one page, in which a null in `cols` takes the nearest value above it. One pass over the array."""
    start = F.struct(F.array().cast(f"array<{ROW_TYPE}>").alias("rows"), *[F.lit(None).cast("string").alias(c) for c in cols])

    def add(done, row):
        last = {c: F.coalesce(row[c], done[c]) for c in cols}
        filled = F.struct(row["pos"].alias("pos"), *[last.get(c, row[c]).alias(c) for c in COLUMNS])
        return F.struct(F.concat(done["rows"], F.array(filled)).alias("rows"), *[last[c].alias(c) for c in cols])

    return F.aggregate(rows, start, add, lambda done: done["rows"])


def fill_down_resolutions(snapshots: DataFrame) -> DataFrame:
    """Seven text columns, missing resolution and date taken from the row above."""
    wide = F.transform("rows", lambda r: F.struct(r["pos"].alias("pos"), seven_columns(r["tokens"], r["n_tokens"]).alias("c")))
    flat = F.transform(wide, lambda x: F.struct(x["pos"].alias("pos"), *[x["c"][c].alias(c) for c in COLUMNS]))
    return table_rows(snapshots).select("snapshot_id", F.inline(fill_down(flat, ("norma", "data"))))


def patch_cells(df: DataFrame, patches: DataFrame, year_col: str = "ano") -> DataFrame:
    """Overwrite named cells of given years with corrections.

    Patches are pivoted to one row per year (the last patch_id wins when one
    cell is patched twice) and left-joined on the year. The patch table is a
    hand-kept list; the join is planned by size, so Spark broadcasts it while
    it is small and shuffles otherwise.
    """
    live = patches.filter(F.col("value").isNotNull())
    wide = live.groupBy(F.col("ano").alias("_year")).agg(
        *[
            F.max_by(F.when(F.col("column_name") == c, F.col("value")), F.when(F.col("column_name") == c, F.col("patch_id"))).alias(f"_p_{c}")
            for c in COLUMNS
        ]
    )
    joined = df.join(wide, F.year(F.col(year_col)) == F.col("_year"), "left")
    # How a correction is read for a column of each type; other columns stay text.
    read = {"date": T.year_to_date, "double": band_width}
    out = [F.col(c) for c in df.columns if c not in COLUMNS]
    for c, kind in df.dtypes:
        if c in COLUMNS:
            patch = F.col(f"_p_{c}")
            out.append(F.when(patch.isNotNull(), read.get(kind, lambda x: x)(patch)).otherwise(F.col(c)).alias(c))
    return joined.select(*out).select(*df.columns)


def band_width(text: Column) -> Column:
    """The latest of 'a e b' as a number with a decimal comma."""
    return T.parse_decimal_comma(T.latest_revision(text))


def inflation_band_table(snapshots: DataFrame, patches: DataFrame) -> DataFrame:
    """Full repaired table with typed year and width and manual corrections applied."""
    filled = fill_down_resolutions(snapshots)
    typed = filled.select(
        "snapshot_id",
        "pos",
        T.year_to_date(F.col("ano")).alias("ano"),
        "norma",
        "data",
        "meta",
        band_width(F.col("tamanho_intervalo")).alias("tamanho_intervalo"),
        "intervalo_tolerancia",
        "inflacao_efetiva",
    )
    mine = patches.filter(F.col("source") == SOURCE)
    return patch_cells(typed, mine)


def page_rows(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, parse_error, kept): the non-empty token lists of each page, null without a table."""
    kept = F.filter(F.transform("rows", _nonempty), lambda r: F.size(r) > 0)
    return parsed_pages(snapshots).select("snapshot_id", "fetched_at", "parse_error", kept.alias("kept"))


def dated_bands(snapshots: DataFrame) -> DataFrame:
    """Width of the tolerance band by year, with the time each page was fetched."""
    rows = page_rows(snapshots).select("snapshot_id", "fetched_at", F.posexplode("kept").alias("i", "t"))
    n = F.size("t")
    width_at = F.when(n == 5, 3).when(n.isin(6, 7), 5).when(n.isin(12, 13), 9)
    return rows.select(
        "snapshot_id",
        "fetched_at",
        (F.col("i") + 1).cast("int").alias("pos"),
        T.year_to_date(_t(F.col("t"), 1)).alias("ano"),
        F.when(width_at.isNotNull(), band_width(F.try_element_at("t", width_at))).alias("tamanho_intervalo"),
    )


def inflation_target_bands(snapshots: DataFrame) -> DataFrame:
    """Width of the tolerance band by year, from each snapshot of the table."""
    return dated_bands(snapshots).drop("fetched_at")


def year_to_date_table(snapshots: DataFrame) -> DataFrame:
    """Every distinct first token of the table rows as a 1 January date."""
    first = split_and_pad_rows(snapshots).select(_t(F.col("tokens"), 1).alias("ano_text")).distinct()
    return first.select("ano_text", T.year_to_date(F.col("ano_text")).alias("ano"))


def latest_revision_cells(snapshots: DataFrame) -> DataFrame:
    """The latest value of every paired cell of the revised rows."""
    merged = merge_revision_pairs(snapshots)
    stacked = merged.select(
        "snapshot_id",
        "pos",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("merged")) for c in PAIRED])).alias("s"),
    )
    return stacked.select(
        "snapshot_id", "pos", "s.column_name", "s.merged", T.latest_revision(F.col("s.merged")).alias("latest")
    )


def newest_file(bands: DataFrame) -> DataFrame:
    """The lines of the `,` CSV that a daily run replaces: the bands by year of the page fetched last."""
    line = F.concat_ws(",", F.coalesce(T.format_date(F.col("ano"), "iso"), F.lit("")), T.plain_number(F.col("tamanho_intervalo")))
    name = F.lit("df_intervalo_ipca.csv").alias("file_name")
    return sinks.numbered_lines(S.of_newest(bands), [name], F.lit("ano,tamanho_intervalo"), line)


# -- queries over a folder of tables -------------------------------------------


def query_inflation_target_bands(spark: SparkSession, root: str) -> DataFrame:
    """Extract all pages, and write the CSV file of the page fetched last."""
    folder = run_folder(spark, "inflation_bands")
    bands = sinks.store(dated_bands(read_snapshots(spark, root)), f"{folder}/table")
    sinks.write_line_files(newest_file(bands), f"{folder}/files")
    return bands.drop("fetched_at")


def query_inflation_band_table(spark: SparkSession, root: str) -> DataFrame:
    return inflation_band_table(read_snapshots(spark, root), read_patches(spark, root))


def query_rendered_text(spark: SparkSession, root: str) -> DataFrame:
    return rendered_text(read_snapshots(spark, root))


def query_table_shape(spark: SparkSession, root: str) -> DataFrame:
    return table_shape(read_snapshots(spark, root))


def query_split_and_pad_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_and_pad_rows(read_snapshots(spark, root))


def query_merge_revision_pairs(spark: SparkSession, root: str) -> DataFrame:
    return merge_revision_pairs(read_snapshots(spark, root))


def query_realign_short_rows(spark: SparkSession, root: str) -> DataFrame:
    return realign_short_rows(read_snapshots(spark, root))


def query_fill_down_resolutions(spark: SparkSession, root: str) -> DataFrame:
    return fill_down_resolutions(read_snapshots(spark, root))


def query_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    return year_to_date_table(read_snapshots(spark, root))


def query_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    return latest_revision_cells(read_snapshots(spark, root))
