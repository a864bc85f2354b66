"""Queries over the landed snapshots themselves: landing checks, decoding, outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from safra.session import run_folder
from safra.sources import snapshots as S
from safra.sources.fetch import fetch_and_land
from safra.sources.tables import snapshots as read_snapshots
from safra.sources.tables import targets


def query_snapshot_landing(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct snapshots and a quarantine of unusable ones; return each snapshot's size and state."""
    folder = run_folder(spark, "landing")
    return S.snapshot_landing(S.land_snapshots(read_snapshots(spark, root), f"{folder}/snapshots", f"{folder}/quarantine"))


def query_decode_bodies(spark: SparkSession, root: str) -> DataFrame:
    return S.decode_bodies(read_snapshots(spark, root))


def query_successful_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return S.successful_snapshots(read_snapshots(spark, root))


def query_latest_snapshot_per_url(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_snapshot_per_url(read_snapshots(spark, root))


def query_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return S.fetch_outcomes(read_snapshots(spark, root))


def query_fetch_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every target once and land the responses under a fresh run folder."""
    return fetch_and_land(targets(spark, root), f"{run_folder(spark, 'fetch')}/snapshots", timeout=5.0)


def collection_gaps(targets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Runs of UTC days on which a target was not collected: `source, url, first_day, last_day, n_days`.

    Every target is due daily over the span of all landed fetches. Urls are compared without query, fragment and one
    trailing slash. The days of one target are bounded by the calendar, so its window stays small.
    """
    def page(url):
        return F.regexp_replace(F.regexp_replace(url, r"(?s)[?#].*", ""), r"/\z", "")

    day = S.utc_date(F.col("fetched_at"))
    span = snapshots.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    ends = F.array(F.date_sub(F.lit(span["first"]).cast("date"), 1), F.date_add(F.lit(span["last"]).cast("date"), 1))
    due = targets.select("source", page("url").alias("url")).distinct()
    good = (F.col("status") == 200) & F.col("content").isNotNull() & F.col("error").isNull()
    covered = snapshots.filter(good).select(page("url").alias("url"), day.alias("day")).distinct()
    days = due.join(covered, "url").select("source", "url", "day").unionByName(due.select("source", "url", F.explode(ends).alias("day")))
    after = F.lead("day").over(W.partitionBy("source", "url").orderBy("day"))
    first, last = F.date_add("day", 1), F.date_sub("_next", 1)
    return days.withColumn("_next", after).filter(F.col("_next") > first).select(
        "source", "url", first.alias("first_day"), last.alias("last_day"), (F.datediff(last, first) + 1).alias("n_days")
    )


def query_collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    return collection_gaps(targets(spark, root), read_snapshots(spark, root))


# Statements of the landing queries in DuckDB SQL over the snapshots table,
# used by the tests to check the Spark plans.
SUCCESSFUL_SNAPSHOTS_SQL = """
SELECT DISTINCT snapshot_id, source, url, fetched_at, error
FROM snapshots WHERE status = 200
"""

SNAPSHOT_LANDING_SQL = """
SELECT DISTINCT snapshot_id, source, url, fetched_at, status,
       CAST(octet_length(content) AS INTEGER) AS n_bytes, reason IS NULL AS ok, reason
FROM (
  SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                 WHEN status <> 200 THEN 'http_error'
                 WHEN error IS NOT NULL THEN 'incomplete'
                 WHEN content IS NULL OR octet_length(content) = 0 THEN 'empty' END AS reason
  FROM snapshots)
"""

FETCH_OUTCOMES_SQL = """
WITH s AS (
  SELECT DISTINCT snapshot_id, source, CAST(timezone('UTC', fetched_at) AS DATE) AS day, status,
         error IS NOT NULL AS has_error, content IS NOT NULL AS has_content
  FROM snapshots)
SELECT source, day, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE status = 200 AND NOT has_error AND has_content) AS ok,
       COUNT(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_error,
       COUNT(*) FILTER (WHERE status IS NULL) AS no_response,
       COUNT(*) FILTER (WHERE status = 200 AND has_error) AS incomplete
FROM s GROUP BY source, day
"""

LATEST_SNAPSHOT_PER_URL_SQL = """
WITH g AS (
  SELECT DISTINCT url, source, snapshot_id, fetched_at FROM snapshots
  WHERE status = 200 AND content IS NOT NULL AND error IS NULL)
SELECT url, source, snapshot_id, fetched_at, n_snapshots FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY url) AS n_snapshots
  FROM g)
WHERE rn = 1
"""
