"""Purchasing managers' index series: observations, latest values, revisions.

Each feed fetch is a JSON object whose `attr` array holds the whole series
(epoch-millisecond release instants and values). The code comes from the feed
URL and names the series through a literal lookup. Picking the newest feed
per code or per observation is a `max_by` aggregate, so each map task sends
one candidate per key however many fetches a code has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from safra.functions import text as T
from safra.operators.tables import previous_long
from safra.session import run_folder
from safra.sources import sinks
from safra.sources import snapshots as S
from safra.sources.tables import snapshots as read_snapshots

SOURCE = "pmi"
ELEMENT = StructType([StructField("timestamp", LongType()), StructField("actual", DoubleType())])
FEED = StructType([StructField("attr", ArrayType(ELEMENT))])
# When one element is not an object the typed parse voids the whole series;
# only then are the elements read as raw JSON one by one (a row of nulls each).
RAW_FEED = StructType([StructField("attr", ArrayType(StringType()))])

YEARS_MS = (-62_135_596_800_000, 253_402_300_799_999)


def feeds(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, code, series, attr) of distinct feeds whose body has an `attr` array."""
    body = F.when(F.col("body").rlike(r"^\s*\{") & T.is_one_json_value("body"), F.col("body"))
    parsed = S.usable(snapshots, sources=[SOURCE]).select(
        "snapshot_id",
        "fetched_at",
        T.pmi_code(F.col("url")).alias("code"),
        F.coalesce(
            F.from_json(body, FEED, T.STRICT_NUMBERS)["attr"],
            F.transform(
                F.from_json(body, RAW_FEED)["attr"], lambda e: F.from_json(e, ELEMENT, T.STRICT_NUMBERS)
            ),
        ).alias("attr"),
    )
    return S.distinct_snapshots(parsed.filter(F.col("attr").isNotNull())).withColumn(
        "series", T.pmi_series_name(F.col("code"))
    )


def _explode(df: DataFrame, *keep) -> DataFrame:
    return df.select(*keep, F.posexplode("attr").alias("i", "a")).select(
        *keep,
        (F.col("i") + 1).cast("int").alias("pos"),
        T.epoch_ms_to_date(F.col("a.timestamp")).alias("timestamp"),
        F.col("a.actual").alias("actual"),
        F.col("a.timestamp").alias("epoch_ms"),
    )


def pmi_series(snapshots: DataFrame) -> DataFrame:
    """One row per feed element with code, series name, UTC date and value."""
    return _explode(feeds(snapshots), "snapshot_id", "code", "series").select(
        "snapshot_id", "pos", "code", "series", "timestamp", "actual"
    )


def fetched_elements(snapshots: DataFrame) -> DataFrame:
    """The elements of every feed with the time it was fetched."""
    return _explode(feeds(snapshots), "snapshot_id", "fetched_at", "code")


def pmi_latest(snapshots: DataFrame) -> DataFrame:
    """Current value of each observation, from the most recently fetched feed."""
    rows = _explode(feeds(snapshots), "snapshot_id", "fetched_at", "code", "series")
    return S.latest_by(
        rows, ["code", "timestamp"], ["fetched_at", "snapshot_id", "pos"], ["series", "actual", "snapshot_id"]
    )


def pmi_by_series(snapshots: DataFrame) -> DataFrame:
    """Each code's full series from its latest feed that has elements.

    The newest feed per code is chosen on one row per feed (before exploding),
    carrying its element array through a `max_by` aggregate.
    """
    f = feeds(snapshots).filter(F.size("attr") > 0)
    best = S.latest_by(f, ["code"], ["fetched_at", "snapshot_id"], ["series", "snapshot_id", "attr"])
    return _explode(best, "code", "series", "snapshot_id").select(
        "code", "series", "pos", "timestamp", "actual", "snapshot_id"
    )


def pmi_revisions(snapshots: DataFrame) -> DataFrame:
    """Value changes of each observation across successive fetches.

    Within one feed a repeated observation keeps its last element. The
    previous fetch of an observation is found month by month (a bucketed
    lag), so a feed fetched any number of times never puts all its fetches
    of one observation in one task.
    """
    rows = _explode(feeds(snapshots), "snapshot_id", "fetched_at", "code")
    per_fetch = S.latest_by(rows, ["code", "timestamp", "snapshot_id"], ["pos"], ["fetched_at", "actual"])
    prev = previous_long(
        per_fetch,
        "actual",
        ["code", "timestamp"],
        ["fetched_at", "snapshot_id"],
        F.date_trunc("month", F.col("fetched_at")),
        out="previous_actual",
    )
    changed = ~F.col("previous_actual_exists") | ~F.col("actual").eqNullSafe(F.col("previous_actual"))
    return prev.filter(changed).select(
        "code", "timestamp", "snapshot_id", "fetched_at", "actual", "previous_actual"
    )


def series_names(snapshots: DataFrame) -> DataFrame:
    """Series name of every code seen in feed URLs, with its number of snapshots."""
    codes = snapshots.filter(F.col("source") == SOURCE).select("snapshot_id", T.pmi_code(F.col("url")).alias("code"))
    return codes.groupBy("code").agg(F.count_distinct("snapshot_id").alias("n_snapshots")).select(
        "code", T.pmi_series_name(F.col("code")).alias("series"), "n_snapshots"
    )


def epoch_ms_dates(snapshots: DataFrame) -> DataFrame:
    """The UTC date of every distinct release instant of the parseable feeds."""
    ms = feeds(snapshots).select(F.explode("attr.timestamp").alias("epoch_ms")).filter(F.col("epoch_ms").isNotNull())
    return ms.distinct().select("epoch_ms", T.epoch_ms_to_date(F.col("epoch_ms")).alias("utc_date"))


def release_calendar(snapshots: DataFrame) -> DataFrame:
    """Releases that each index's newest feed lists after its last value: `code, series, release_at, snapshot_id, fetched_at`."""
    f = feeds(snapshots).filter(F.size("attr") > 0)
    newest = S.latest_by(f, ["code"], ["fetched_at", "snapshot_id"], ["series", "snapshot_id", "fetched_at", "attr"])
    known = F.filter("attr", lambda a: a["actual"].isNotNull())
    last = F.array_max(F.transform(known, lambda a: a["timestamp"]))
    when = newest.select("code", "series", "snapshot_id", "fetched_at", last.alias("last"), F.explode(F.array_distinct("attr.timestamp")).alias("ms"))
    # Instants outside the years 1 to 9999 have no timestamp.
    ahead = F.col("ms").between(*YEARS_MS) & (F.col("last").isNull() | (F.col("ms") > F.col("last")))
    return when.filter(ahead).select("code", "series", F.timestamp_millis("ms").alias("release_at"), "snapshot_id", "fetched_at")


def series_files(rows: DataFrame) -> DataFrame:
    """Lines of the `;` CSV file of each code, from its current series. Unknown codes are told apart in the name."""
    known = F.col("series") != T.PMI_UNKNOWN
    name = F.concat(F.when(known, F.col("series")).otherwise(F.concat_ws("_", "series", "code")), F.lit(".csv"))
    line = F.concat_ws(";", F.coalesce(T.format_date(F.col("timestamp"), "iso"), F.lit("")), T.plain_number(F.col("actual")))
    return sinks.numbered_lines(rows, [name.alias("file_name")], F.lit("timestamp;actual"), line)


# Statements of two index queries in DuckDB SQL over the snapshots table,
# used by the tests to check the Spark plans.
SERIES_NAMES_SQL = """
WITH c AS (
  SELECT snapshot_id,
         regexp_replace(regexp_replace(regexp_replace(url, '[?#].*$', ''), '^.*/', ''), '\\.json$', '') AS code
  FROM snapshots WHERE source = 'pmi')
SELECT code,
       CASE code WHEN '829' THEN 'pmi_industrial' WHEN '1062' THEN 'pmi_servicos'
                 WHEN '173' THEN 'pmi_industrial_ism' WHEN '176' THEN 'pmi_ism_nao_manufatura'
                 WHEN '594' THEN 'china_pmi_industrial' WHEN '831' THEN 'china_pmi_nao_manufatura'
                 ELSE 'tipo_pmi_desconhecido' END AS series,
       COUNT(DISTINCT snapshot_id) AS n_snapshots
FROM c GROUP BY code
"""

PMI_SERIES_SQL = """
WITH f AS (
  SELECT DISTINCT snapshot_id, url, body FROM snapshots
  WHERE source = 'pmi' AND status = 200 AND content IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.attr') = 'ARRAY'),
e AS (
  SELECT snapshot_id, url, u.pos, u.elem
  FROM f, unnest(CAST(json_extract(body, '$.attr') AS JSON[])) WITH ORDINALITY AS u(elem, pos))
SELECT snapshot_id, CAST(pos AS INTEGER) AS pos,
       regexp_replace(regexp_replace(regexp_replace(url, '[?#].*$', ''), '^.*/', ''), '\\.json$', '') AS code,
       CASE regexp_replace(regexp_replace(regexp_replace(url, '[?#].*$', ''), '^.*/', ''), '\\.json$', '')
            WHEN '829' THEN 'pmi_industrial' WHEN '1062' THEN 'pmi_servicos'
            WHEN '173' THEN 'pmi_industrial_ism' WHEN '176' THEN 'pmi_ism_nao_manufatura'
            WHEN '594' THEN 'china_pmi_industrial' WHEN '831' THEN 'china_pmi_nao_manufatura'
            ELSE 'tipo_pmi_desconhecido' END AS series,
       CAST(to_timestamp(CAST(json_extract(elem, '$.timestamp') AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE)
         AS timestamp,
       CAST(json_extract(elem, '$.actual') AS DOUBLE) AS actual
FROM e
"""


_ROWS_WITH_FETCH_SQL = (
    "SELECT s.*, f.fetched_at, f.attr_len FROM ("
    + PMI_SERIES_SQL
    + ") s JOIN (SELECT DISTINCT snapshot_id, fetched_at, json_array_length(body, '$.attr') AS attr_len FROM snapshots"
    + " WHERE source = 'pmi' AND status = 200 AND content IS NOT NULL AND json_valid(body)"
    + " AND json_type(body) = 'OBJECT' AND json_type(body, '$.attr') = 'ARRAY') f USING (snapshot_id)"
)

PMI_LATEST_SQL = f"""
SELECT code, timestamp, series, actual, snapshot_id FROM (
  SELECT *, row_number() OVER (PARTITION BY code, timestamp ORDER BY fetched_at DESC, snapshot_id DESC, pos DESC) AS rn
  FROM ({_ROWS_WITH_FETCH_SQL}))
WHERE rn = 1
"""

PMI_BY_SERIES_SQL = f"""
WITH r AS ({_ROWS_WITH_FETCH_SQL}),
best AS (
  SELECT code, snapshot_id FROM (
    SELECT DISTINCT code, snapshot_id, fetched_at,
           row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM (SELECT DISTINCT code, snapshot_id, fetched_at FROM r))
  WHERE rn = 1)
SELECT r.code, r.series, r.pos, r.timestamp, r.actual, r.snapshot_id FROM r JOIN best USING (code, snapshot_id)
"""

PMI_REVISIONS_SQL = f"""
WITH one AS (
  SELECT code, timestamp, snapshot_id, fetched_at, actual FROM (
    SELECT *, row_number() OVER (PARTITION BY code, timestamp, snapshot_id ORDER BY pos DESC) AS rn
    FROM ({_ROWS_WITH_FETCH_SQL}))
  WHERE rn = 1),
o AS (
  SELECT *, row_number() OVER (PARTITION BY code, timestamp ORDER BY fetched_at, snapshot_id) AS n,
            lag(actual) OVER (PARTITION BY code, timestamp ORDER BY fetched_at, snapshot_id) AS previous_actual
  FROM one)
SELECT code, timestamp, snapshot_id, fetched_at, actual, previous_actual FROM o
WHERE n = 1 OR actual IS DISTINCT FROM previous_actual
"""

EPOCH_MS_DATES_SQL = """
WITH f AS (
  SELECT DISTINCT snapshot_id, body FROM snapshots
  WHERE source = 'pmi' AND status = 200 AND content IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.attr') = 'ARRAY'),
t AS (SELECT CAST(json_extract(u.elem, '$.timestamp') AS BIGINT) AS epoch_ms
      FROM f, unnest(CAST(json_extract(body, '$.attr') AS JSON[])) AS u(elem))
SELECT DISTINCT epoch_ms, CAST(to_timestamp(epoch_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS utc_date
FROM t WHERE epoch_ms IS NOT NULL
"""


# -- queries over a folder of tables -------------------------------------------


def query_pmi_series(spark: SparkSession, root: str) -> DataFrame:
    """Extract all feeds, and write one CSV folder per code."""
    folder = run_folder(spark, "pmi_series")
    rows = sinks.store(pmi_series(read_snapshots(spark, root)), f"{folder}/table")
    sinks.write_keyed(rows, f"{folder}/files", "code", spread="snapshot_id")
    return rows


def query_pmi_latest(spark: SparkSession, root: str) -> DataFrame:
    return pmi_latest(read_snapshots(spark, root))


def query_pmi_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Write the current series of each code into a folder of its own."""
    folder = run_folder(spark, "pmi_by_series")
    rows = sinks.store(pmi_by_series(read_snapshots(spark, root)), f"{folder}/table")
    sinks.write_keyed(rows, f"{folder}/series", "code")
    return rows


def query_release_calendar(spark: SparkSession, root: str) -> DataFrame:
    return release_calendar(read_snapshots(spark, root))


def query_pmi_revisions(spark: SparkSession, root: str) -> DataFrame:
    return pmi_revisions(read_snapshots(spark, root))


def query_series_names(spark: SparkSession, root: str) -> DataFrame:
    return series_names(read_snapshots(spark, root))


def query_epoch_ms_dates(spark: SparkSession, root: str) -> DataFrame:
    return epoch_ms_dates(read_snapshots(spark, root))
