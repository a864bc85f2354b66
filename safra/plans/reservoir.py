"""Reservoir levels of four grid subsystems, daily rows, changes and history.

The feed is a JSON array of records; records 0, 1, 3, 7 and 19 (0-based)
carry the date and the north, north-east, south and south-east levels. The
body is parsed by `from_json` with a fixed schema in the JVM, and only the
three used fields travel through the shuffle that drops repeated landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from safra.functions import text as T
from safra.operators.tables import number_rows
from safra.session import run_folder
from safra.sources import history as H
from safra.sources import sinks
from safra.sources import snapshots as S
from safra.sources.tables import history_lines as read_lines
from safra.sources.tables import snapshots as read_snapshots

SOURCE = "reservoir_levels"
RECORD = StructType(
    [
        StructField("Data", StringType()),
        StructField("Subsistema", StringType()),
        StructField("SubsistemaValorUtil", DoubleType()),
    ]
)
FEED = ArrayType(RECORD)
MIN_RECORDS = 20
DATE_POS = 1
# Output column -> 1-based record position (0-based 19, 7, 3, 1).
LEVEL_POS = {"sudeste_centro_oeste": 20, "sul": 8, "nordeste": 4, "norte": 2}
PICKED = (1, 2, 4, 8, 20)
LEVELS = tuple(LEVEL_POS)


def feeds(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, recs) for every distinct feed whose body is a JSON array."""
    # When one element is not an object (a number) the typed parse voids the
    # whole feed; only then are the elements read as raw JSON one by one.
    body = F.when(F.col("body").rlike(r"^\s*\[") & T.is_one_json_value("body"), F.col("body"))
    raw = F.from_json(body, ArrayType(StringType()))
    recs = F.coalesce(
        F.from_json(body, FEED, T.STRICT_NUMBERS), F.transform(raw, lambda e: F.from_json(e, RECORD, T.STRICT_NUMBERS))
    )
    ok = S.usable(snapshots, sources=[SOURCE]).select("snapshot_id", "fetched_at", recs.alias("recs"))
    return S.distinct_snapshots(ok.filter(F.col("recs").isNotNull()))


def reservoir_records(snapshots: DataFrame) -> DataFrame:
    """One row per feed record, pos from 1."""
    return feeds(snapshots).select("snapshot_id", F.posexplode("recs").alias("i", "r")).select(
        "snapshot_id",
        (F.col("i") + 1).cast("int").alias("pos"),
        "r.Data",
        "r.Subsistema",
        "r.SubsistemaValorUtil",
    )


def pick_records(snapshots: DataFrame) -> DataFrame:
    """The records carrying the date and the four levels."""
    return reservoir_records(snapshots).filter(F.col("pos").isin(*PICKED))


def normalize_labels(snapshots: DataFrame) -> DataFrame:
    """Column name of each raw subsystem label and how many records carry it."""
    labels = pick_records(snapshots).filter(F.col("pos").isin(*LEVEL_POS.values()) & F.col("Subsistema").isNotNull())
    return labels.groupBy(F.col("Subsistema").alias("label")).agg(F.count(F.lit(1)).alias("n_records")).select(
        "label", T.normalize_name(F.col("label")).alias("column_name"), "n_records"
    )


def levels_per_feed(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, data, levels...) for feeds with at least 20 records."""
    f = feeds(snapshots).filter(F.size("recs") >= MIN_RECORDS)

    def rec(i):
        return F.try_element_at("recs", F.lit(i))

    return f.select(
        "snapshot_id",
        "fetched_at",
        T.timestamp_to_date(rec(DATE_POS)["Data"]).alias("data"),
        *[rec(p)["SubsistemaValorUtil"].alias(c) for c, p in LEVEL_POS.items()],
    )


def reservoir_levels(snapshots: DataFrame) -> DataFrame:
    """One row per feed snapshot with the date and four levels."""
    return levels_per_feed(snapshots).select("snapshot_id", "data", *LEVELS)


def levels_by_label(snapshots: DataFrame) -> DataFrame:
    """One row per feed with the latest date and the level found under each subsystem's label, in whatever order.

    A level is null when its records have no number or disagree. Feeds without any of the labels give no row.
    """
    def values(label):
        own = F.filter("recs", lambda r: (T.normalize_name(r["Subsistema"]) == label) & r["SubsistemaValorUtil"].isNotNull())
        return F.array_distinct(F.transform(own, lambda r: r["SubsistemaValorUtil"]))

    labels = dict(zip(LEVELS, H.RESERVOIR_LABELS))
    listed = F.exists("recs", lambda r: F.coalesce(T.normalize_name(r["Subsistema"]).isin(*H.RESERVOIR_LABELS), F.lit(False)))
    found = feeds(snapshots).filter(listed).select(
        "snapshot_id",
        F.array_max(F.transform("recs", lambda r: T.timestamp_to_date(r["Data"]))).alias("data"),
        *[values(label).alias(c) for c, label in labels.items()],
    )
    return found.select("snapshot_id", "data", *[F.when(F.size(c) == 1, F.get(c, F.lit(0))).alias(c) for c in LEVELS])


def reservoir_daily(snapshots: DataFrame) -> DataFrame:
    """One row per date, from the most recently fetched snapshot of that date."""
    rows = levels_per_feed(snapshots).filter(F.col("data").isNotNull())
    return S.latest_by(rows, ["data"], ["fetched_at", "snapshot_id"], [*LEVELS, "snapshot_id"])


def reservoir_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day change per subsystem, against the nearest earlier date.

    The input has one row per calendar day, so each subsystem's window holds
    at most one row per day of history, whatever the volume of snapshots.
    """
    daily = reservoir_daily(snapshots)
    long = daily.select(
        "data",
        F.explode(
            F.array(*[F.struct(F.lit(lbl).alias("subsystem"), F.col(c).alias("level")) for c, lbl in zip(LEVELS, H.RESERVOIR_LABELS)])
        ).alias("s"),
    ).select("data", "s.subsystem", "s.level")
    w = Window.partitionBy("subsystem").orderBy("data")
    prev = long.withColumn("previous_date", F.lag("data").over(w)).withColumn("previous_level", F.lag("level").over(w))
    return prev.select(
        "data", "subsystem", "level", "previous_date", "previous_level", (F.col("level") - F.col("previous_level")).alias("change")
    )


def reservoir_monthly(snapshots: DataFrame) -> DataFrame:
    """Monthly summary of each subsystem's daily level: days with a level, mean, minimum and maximum."""
    daily = reservoir_daily(snapshots)
    long = daily.select(
        F.trunc("data", "month").alias("month"),
        F.explode(
            F.array(*[F.struct(F.lit(lbl).alias("subsystem"), F.col(c).alias("level")) for c, lbl in zip(LEVELS, H.RESERVOIR_LABELS)])
        ).alias("s"),
    )
    return long.groupBy("month", F.col("s.subsystem").alias("subsystem")).agg(
        F.count("s.level").alias("n_days"),
        F.avg("s.level").alias("mean_level"),
        F.min("s.level").alias("min_level"),
        F.max("s.level").alias("max_level"),
    )


def format_dates(snapshots: DataFrame) -> DataFrame:
    """Each date in the file-name, index and CSV styles."""
    d = reservoir_daily(snapshots).select("data")
    return d.select(
        "data",
        T.format_date(F.col("data"), "compact").alias("compact"),
        T.format_date(F.col("data"), "iso").alias("iso"),
        T.format_date(F.col("data"), "br").alias("br"),
    )


CSV_HEADER = ";" + ";".join(H.RESERVOIR_LABELS)


def csv_lines(rows: DataFrame) -> DataFrame:
    """Lines of the reservoir CSV: header, then one line per date in ascending order."""
    def level(c):
        return F.coalesce(T.format_percent(F.col(c)), F.lit(""))

    body = rows.select(
        "data", F.concat_ws(";", T.format_date(F.col("data"), "br"), *[level(c) for c in LEVELS]).alias("line")
    )
    numbered = number_rows(body, "data", F.year("data"), start=2).select(F.col("_n").cast("int").alias("line_no"), "line")
    spark = rows.sparkSession
    header = spark.createDataFrame([(1, CSV_HEADER)], "line_no int, line string")
    return header.unionByName(numbered)


def write_history_csv(rows: DataFrame, path: str) -> None:
    """Rewrite the history as a `;` CSV: header, stored lines in order, then new rows by date.

    Levels are written as two decimals and '%'.
    """
    def level(c):
        return F.coalesce(T.format_percent(F.col(c)), F.lit(""))

    body = rows.select(
        F.lit(1).alias("_part"),
        F.col("line_no").isNull().alias("_new"),
        "line_no",
        "data",
        F.concat_ws(";", F.coalesce(T.format_date(F.col("data"), "br"), F.lit("")), *[level(c) for c in LEVELS]).alias("line"),
    )
    header = rows.sparkSession.createDataFrame([(0, False, None, None, CSV_HEADER)], body.schema)
    sinks.write_lines(header.unionByName(body), path, order=("_part", "_new", "line_no", "data"))


def union_with_history(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored history rows plus every extracted row, nothing removed."""
    old = H.read_reservoir_history(lines).withColumn("snapshot_id", F.lit(None).cast("long"))
    new = reservoir_levels(snapshots).withColumn("line_no", F.lit(None).cast("long"))
    cols = ["data", *LEVELS, "line_no", "snapshot_id"]
    return old.select(*cols).unionByName(new.select(*cols))


def history_append(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Keyed history append: stored lines kept, dates not yet stored added once (idempotent)."""
    old = H.read_reservoir_history(lines).withColumn("snapshot_id", F.lit(None).cast("long"))
    daily = reservoir_daily(snapshots)
    fresh = daily.join(old.select("data").distinct(), "data", "left_anti").withColumn("line_no", F.lit(None).cast("long"))
    cols = ["data", *LEVELS, "line_no", "snapshot_id"]
    return old.select(*cols).unionByName(fresh.select(*cols))


# Statement of the history reader in DuckDB SQL over history_lines, used by
# the tests to check the Spark plan.
READ_HISTORY_SQL = """
WITH l AS (
  SELECT line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\\s+|\\s+$', '', 'g'), ';') AS f
  FROM history_lines WHERE file_name = 'nivel_reservatorios.csv'),
t AS (
  SELECT line_no, f, CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                          THEN CAST(try_strptime(trim(f[1]), '%d/%m/%Y') AS DATE) END AS data
  FROM l)
SELECT line_no, data,
       TRY_CAST(NULLIF(regexp_replace(trim(f[2]), '%$', ''), '') AS DOUBLE) AS sudeste_centro_oeste,
       TRY_CAST(NULLIF(regexp_replace(trim(f[3]), '%$', ''), '') AS DOUBLE) AS sul,
       TRY_CAST(NULLIF(regexp_replace(trim(f[4]), '%$', ''), '') AS DOUBLE) AS nordeste,
       TRY_CAST(NULLIF(regexp_replace(trim(f[5]), '%$', ''), '') AS DOUBLE) AS norte
FROM t WHERE data IS NOT NULL
"""


# Statements of the feed queries in DuckDB SQL over the snapshots table, used by
# the tests to check the Spark plans.
_FEEDS_SQL = """
SELECT DISTINCT snapshot_id, fetched_at, body FROM snapshots
WHERE source = 'reservoir_levels' AND status = 200 AND content IS NOT NULL
  AND json_valid(body) AND json_type(body) = 'ARRAY'
"""

_LEVEL_SQL = """CASE WHEN json_type(body, '$[{i}].SubsistemaValorUtil') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      THEN CAST(json_extract(body, '$[{i}].SubsistemaValorUtil') AS DOUBLE) END"""

_DATE_SQL = """CASE WHEN regexp_full_match(json_extract_string(body, '$[0].Data'),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?')
      THEN TRY_CAST(substr(json_extract_string(body, '$[0].Data'), 1, 10) AS DATE) END"""

_LEVELS_WITH_FETCH_SQL = f"""
WITH f AS ({_FEEDS_SQL})
SELECT snapshot_id, fetched_at, {_DATE_SQL} AS data,
       {_LEVEL_SQL.format(i=19)} AS sudeste_centro_oeste,
       {_LEVEL_SQL.format(i=7)} AS sul,
       {_LEVEL_SQL.format(i=3)} AS nordeste,
       {_LEVEL_SQL.format(i=1)} AS norte
FROM f WHERE json_array_length(body) >= 20
"""

RESERVOIR_LEVELS_SQL = f"""
SELECT snapshot_id, data, sudeste_centro_oeste, sul, nordeste, norte FROM ({_LEVELS_WITH_FETCH_SQL})
"""

RESERVOIR_RECORDS_SQL = f"""
WITH f AS ({_FEEDS_SQL}),
e AS (SELECT snapshot_id, u.elem, u.pos FROM f, unnest(CAST(json_extract(body, '$') AS JSON[])) WITH ORDINALITY AS u(elem, pos))
SELECT snapshot_id, CAST(pos AS INTEGER) AS pos,
       json_extract_string(elem, '$.Data') AS Data,
       json_extract_string(elem, '$.Subsistema') AS Subsistema,
       CASE WHEN json_type(elem, '$.SubsistemaValorUtil') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(elem, '$.SubsistemaValorUtil') AS DOUBLE) END AS SubsistemaValorUtil
FROM e
"""

RESERVOIR_DAILY_SQL = f"""
SELECT data, sudeste_centro_oeste, sul, nordeste, norte, snapshot_id FROM (
  SELECT *, row_number() OVER (PARTITION BY data ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM ({_LEVELS_WITH_FETCH_SQL}) WHERE data IS NOT NULL)
WHERE rn = 1
"""

FORMAT_DATES_SQL = f"""
SELECT data, strftime(data, '%Y%m%d') AS compact, strftime(data, '%Y-%m-%d') AS iso, strftime(data, '%d/%m/%Y') AS br
FROM ({RESERVOIR_DAILY_SQL})
"""


PICK_RECORDS_SQL = f"""
SELECT * FROM ({RESERVOIR_RECORDS_SQL}) WHERE pos IN (1, 2, 4, 8, 20)
"""

NORMALIZE_LABELS_SQL = f"""
SELECT Subsistema AS label, lower(replace(Subsistema, ' ', '')) AS column_name, COUNT(*) AS n_records
FROM ({RESERVOIR_RECORDS_SQL}) WHERE pos IN (2, 4, 8, 20) AND Subsistema IS NOT NULL
GROUP BY Subsistema
"""

RESERVOIR_CHANGES_SQL = f"""
WITH d AS ({RESERVOIR_DAILY_SQL}),
l AS (
  SELECT data, 'sudeste/centro-oeste' AS subsystem, sudeste_centro_oeste AS level FROM d
  UNION ALL SELECT data, 'sul', sul FROM d
  UNION ALL SELECT data, 'nordeste', nordeste FROM d
  UNION ALL SELECT data, 'norte', norte FROM d)
SELECT data, subsystem, level, previous_date, previous_level, level - previous_level AS change FROM (
  SELECT *, lag(data) OVER (PARTITION BY subsystem ORDER BY data) AS previous_date,
            lag(level) OVER (PARTITION BY subsystem ORDER BY data) AS previous_level
  FROM l)
"""

_PCT_SQL = "COALESCE(CAST(CAST(ROUND(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%', '')"

CSV_EXPORT_RESERVOIR_SQL = f"""
SELECT 1 AS line_no, ';sudeste/centro-oeste;sul;nordeste;norte' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY data) AS INTEGER),
       strftime(data, '%d/%m/%Y') || ';' || {_PCT_SQL.format(c="sudeste_centro_oeste")} || ';'
       || {_PCT_SQL.format(c="sul")} || ';' || {_PCT_SQL.format(c="nordeste")} || ';' || {_PCT_SQL.format(c="norte")}
FROM ({RESERVOIR_DAILY_SQL})
"""

UNION_HISTORY_SQL = f"""
SELECT data, sudeste_centro_oeste, sul, nordeste, norte, line_no, CAST(NULL AS BIGINT) AS snapshot_id FROM ({READ_HISTORY_SQL})
UNION ALL
SELECT data, sudeste_centro_oeste, sul, nordeste, norte, CAST(NULL AS BIGINT), snapshot_id FROM ({RESERVOIR_LEVELS_SQL})
"""

RESERVOIR_HISTORY_APPEND_SQL = f"""
WITH h AS ({READ_HISTORY_SQL})
SELECT data, sudeste_centro_oeste, sul, nordeste, norte, line_no, CAST(NULL AS BIGINT) AS snapshot_id FROM h
UNION ALL
SELECT data, sudeste_centro_oeste, sul, nordeste, norte, CAST(NULL AS BIGINT), snapshot_id
FROM ({RESERVOIR_DAILY_SQL}) d WHERE data NOT IN (SELECT data FROM h)
"""


# -- queries over a folder of tables -------------------------------------------


def query_reservoir_levels(spark: SparkSession, root: str) -> DataFrame:
    """Append the levels of all feeds to a history, and export it as CSV."""
    folder = run_folder(spark, "reservoir_levels")
    rows = sinks.append_history(reservoir_levels(read_snapshots(spark, root)), f"{folder}/history")
    write_history_csv(rows.withColumn("line_no", F.lit(None).cast("long")), f"{folder}/{H.RESERVOIR_FILE}")
    return rows


def query_levels_by_label(spark: SparkSession, root: str) -> DataFrame:
    return levels_by_label(read_snapshots(spark, root))


def query_reservoir_records(spark: SparkSession, root: str) -> DataFrame:
    return reservoir_records(read_snapshots(spark, root))


def query_pick_records(spark: SparkSession, root: str) -> DataFrame:
    return pick_records(read_snapshots(spark, root))


def query_normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    return normalize_labels(read_snapshots(spark, root))


def query_reservoir_daily(spark: SparkSession, root: str) -> DataFrame:
    return reservoir_daily(read_snapshots(spark, root))


def query_reservoir_changes(spark: SparkSession, root: str) -> DataFrame:
    return reservoir_changes(read_snapshots(spark, root))


def query_format_dates(spark: SparkSession, root: str) -> DataFrame:
    return format_dates(read_snapshots(spark, root))


def query_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily levels as one CSV file and return its lines."""
    folder = run_folder(spark, "reservoir_csv")
    daily = sinks.store(reservoir_daily(read_snapshots(spark, root)), f"{folder}/daily")
    lines = sinks.store(csv_lines(daily), f"{folder}/lines")
    # One line per day, so the file is bounded by the calendar.
    sinks.write_line_files(lines.withColumn("file_name", F.lit(H.RESERVOIR_FILE)), f"{folder}/files")
    return lines


def query_read_history(spark: SparkSession, root: str) -> DataFrame:
    return H.read_reservoir_history(read_lines(spark, root))


def query_union_history(spark: SparkSession, root: str) -> DataFrame:
    return union_with_history(read_snapshots(spark, root), read_lines(spark, root))


def query_history_append(spark: SparkSession, root: str) -> DataFrame:
    """Add new dates to the history, and write it as CSV again."""
    folder = run_folder(spark, "reservoir_history")
    rows = sinks.store(history_append(read_snapshots(spark, root), read_lines(spark, root)), f"{folder}/table")
    write_history_csv(rows, f"{folder}/{H.RESERVOIR_FILE}")
    return rows


def query_reservoir_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reservoir_monthly(read_snapshots(spark, root))
