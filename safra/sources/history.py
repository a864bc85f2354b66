"""Readers for the `;` CSV histories earlier runs left behind.

The files arrive as a table of lines (file_name, line_no, line) so that a
history of any length is read in parallel. Parsing is plain Spark string
code. The projection history's year columns depend on the last header line
above each line; that header is carried down with a bucketed fill-down, so no
task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra.functions import text as T
from safra.operators.tables import fill_down_long

RESERVOIR_FILE = "nivel_reservatorios.csv"
PROJECTION_FILE = "projecoes_ifi.csv"
RESERVOIR_COLUMNS = ("sudeste_centro_oeste", "sul", "nordeste", "norte")
RESERVOIR_LABELS = ("sudeste/centro-oeste", "sul", "nordeste", "norte")

# ';' outside double quotes (an even number of quotes follows it).
SPLIT_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _percent_number(field: Column) -> Column:
    v = F.regexp_replace(T.strip_space(field), "%$", "")
    return F.when(v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), v.try_cast("double"))


def read_reservoir_history(lines: DataFrame) -> DataFrame:
    """Typed rows of the reservoir history: one per dated line, repeats kept."""
    clean = T.strip_space(F.regexp_replace(F.col("line"), "\r$", ""))
    fields = lines.filter(F.col("file_name") == RESERVOIR_FILE).select("line_no", F.split(clean, ";").alias("f"))
    d = F.try_element_at("f", F.lit(1))
    rows = fields.select("line_no", T.parse_date_br(T.strip_space(d)).alias("data"), "f").filter(
        F.col("data").isNotNull()
    )
    return rows.select(
        "line_no",
        "data",
        *[_percent_number(F.try_element_at("f", F.lit(i + 2))).alias(c) for i, c in enumerate(RESERVOIR_COLUMNS)],
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column, sep_pattern: str = SPLIT_OUTSIDE_QUOTES) -> Column:
    """Fields of a `;` line, splitting outside double quotes and unquoting ("" is ")."""
    return F.transform(F.split(line, sep_pattern), _unquote)


def read_projection_history(lines: DataFrame) -> DataFrame:
    """Long rows (line_no, Data, Topics, year, value) of the projection history.

    A line whose first field is `Data` is a header; its fields from the third
    on name the year columns of the lines below it until the next header.
    """
    mine = lines.filter(F.col("file_name") == PROJECTION_FILE).select(
        "file_name", "line_no", F.regexp_replace(F.col("line"), "\r$", "").alias("line")
    )
    fields = mine.filter(T.strip_space(F.col("line")) != "").select(
        "file_name", "line_no", split_csv_line(F.col("line")).alias("f")
    )
    is_header = F.try_element_at("f", F.lit(1)) == F.lit("Data")
    marked = fields.select(
        "file_name",
        "line_no",
        "f",
        is_header.alias("is_header"),
        F.when(is_header, F.slice("f", 3, F.size("f"))).alias("years"),
    )
    carried = fill_down_long(marked, "years", ["file_name"], "line_no")
    data = carried.filter(~F.col("is_header") & F.col("years").isNotNull())
    cells = data.select(
        "line_no",
        F.try_to_date(T.strip_space(F.try_element_at("f", F.lit(1))), "yyyy-MM-dd").alias("Data"),
        T.strip_space(F.try_element_at("f", F.lit(2))).alias("Topics"),
        F.posexplode("years").alias("j", "year_text"),
        "f",
    )
    value = T.strip_space(F.try_element_at("f", (F.col("j") + 3).cast("int")))
    return cells.select(
        "line_no",
        "Data",
        "Topics",
        F.when(T.strip_space(F.col("year_text")).rlike(r"^[0-9]+$"), T.strip_space(F.col("year_text")).try_cast("int")).alias("year"),
        value.alias("value"),
    ).filter(F.col("value").isNotNull() & (F.col("value") != ""))
