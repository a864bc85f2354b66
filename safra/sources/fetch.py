"""Fetching target URLs into snapshots.

Targets are spread over tasks by host, so one host's requests come from one
task, in sequence, while different hosts are fetched in parallel. Each task
runs an injectable *transport* `(url, headers, timeout) -> (status, content,
error)`; the default uses the standard library's HTTP client, and tests pass
an in-memory one. A failed fetch is a row with a null status or an HTTP
error, never a failed job.

Spark may run a task again after a failure, which would fetch again, so the
result is written to storage before anything reads it (`fetch_and_land`).
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.shipping import ship_by_value
from safra.sources.sinks import read_stored
from safra.sources.tables import SNAPSHOTS

FETCHED_SCHEMA = (
    "target_id bigint, source string, url string, fetched_at timestamp, status int, "
    "content binary, body string, error string"
)


def http_transport(url: str, headers: dict | None, timeout: float):
    """GET `url`; (status, bytes, error). Non-200 answers keep their status and body."""
    import urllib.error
    import urllib.request

    request = urllib.request.Request(url, headers=dict(headers or {}))
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read(), None
    except urllib.error.HTTPError as err:
        body = err.read() if hasattr(err, "read") else None
        return err.code, body, f"HTTP {err.code}"
    except Exception as err:
        return None, None, str(getattr(err, "reason", err))


def _decode(content):
    if content is None:
        return None
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return None


def by_host(df: DataFrame, per_host: int) -> DataFrame:
    """Group URLs by host into tasks, each host split over `per_host` tasks.

    One task per host keeps requests to a site sequential; a host holding a
    large share of the URLs can be split (salted by URL) to fetch faster.
    """
    host = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    salt = F.pmod(F.xxhash64("url"), F.lit(max(per_host, 1)))
    # A fixed count: AQE never merges these tasks back together.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, host, salt)


def fetch(targets: DataFrame, transport=http_transport, timeout: float = 10.0, pause: float = 0.0,
          per_host: int = 1) -> DataFrame:
    """One row per target: the last attempt's response (up to 1 + retries attempts).

    Attempts stop at the first HTTP 200. `pause` seconds separate requests in
    one task; `per_host` tasks share each host.
    """
    ship_by_value()
    work = by_host(
        targets.select(
            "target_id", "source", "url", "headers", F.coalesce(F.col("retries"), F.lit(0)).alias("retries")
        ),
        per_host,
    )

    def run(batches):
        import pandas as pd

        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                headers = dict(row.headers) if row.headers is not None else {}
                attempts = 1 + max(int(row.retries), 0)
                for attempt in range(attempts):
                    status, content, error = transport(row.url, headers, timeout)
                    if status == 200 or attempt == attempts - 1:
                        break
                    if pause:
                        time.sleep(pause)
                out.append(
                    {
                        "target_id": row.target_id,
                        "source": row.source,
                        "url": row.url,
                        "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
                        "status": status,
                        "content": content,
                        "body": _decode(content),
                        "error": error,
                    }
                )
                if pause:
                    time.sleep(pause)
            yield pd.DataFrame(out, columns=[f.split()[0] for f in FETCHED_SCHEMA.split(", ")])

    return work.mapInPandas(run, FETCHED_SCHEMA)


def as_snapshots(fetched: DataFrame, first_id: int = 0) -> DataFrame:
    """Fetched rows in the snapshots schema, with distinct ids from `first_id` on."""
    sid = F.monotonically_increasing_id() + F.lit(first_id)
    return fetched.select(sid.alias("snapshot_id"), *[f.name for f in SNAPSHOTS.fields if f.name != "snapshot_id"])


def fetch_and_land(targets: DataFrame, path: str, transport=http_transport, timeout: float = 10.0, pause: float = 0.0,
                   per_host: int = 1) -> DataFrame:
    """Fetch every target once, append the snapshots under `path` and return what has landed there.

    Ids go on from the largest one stored, so later landings have larger ids. One run at a time may write to `path`.
    """
    stored = read_stored(targets.sparkSession, path, SNAPSHOTS)
    last = None if stored is None else stored.agg(F.max("snapshot_id")).first()[0]
    landed = as_snapshots(fetch(targets, transport, timeout, pause, per_host), 0 if last is None else last + 1)
    landed.write.mode("append").parquet(path)
    return targets.sparkSession.read.schema(SNAPSHOTS).parquet(path)


RESPONSE_SCHEMA = "url string, requested_at timestamp, status int, content binary"


def request_urls(urls: DataFrame, transport=http_transport, timeout: float = 30.0, retries: int = 1, pause: float = 0.0,
                 per_host: int = 1, recorded: DataFrame | None = None) -> DataFrame:
    """One response for each row of `urls` (`url`, `headers`): its time, status and, on status 200, its bytes.

    Requests to one host are at least `pause` seconds apart in each of the `per_host` tasks that share it. A failed
    request gives a row without content, never a failed job. With `recorded` (`url`, `status`, `content`, one row
    per url) the stored responses are given back instead of asking the network. Write the result before reading it,
    since a task that runs again asks again.
    """
    ship_by_value()
    replay = recorded is not None
    answer = F.struct("status", "content").alias("answer")
    work = urls.join(recorded.select("url", answer), "url", "left") if replay else urls

    def run(batches):
        last: dict[str, float] = {}
        schema = pa.schema([("url", pa.string()), ("requested_at", pa.timestamp("us", "UTC")), ("status", pa.int32()), ("content", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                url, status, content = row["url"], None, None
                host = url.partition("://")[2].partition("/")[0]
                for _ in range(1 + max(retries, 0)):
                    time.sleep(max(0.0, last.get(host, -pause) + pause - time.monotonic()) if pause else 0)
                    last[host] = time.monotonic()
                    at = datetime.now(timezone.utc)
                    if replay:
                        found = row["answer"] or {}
                        status, content = found.get("status"), found.get("content")
                        break
                    status, content, _ = transport(url, dict(row["headers"] or {}), timeout)
                    if status == 200:
                        break
                out = {"url": url, "requested_at": at, "status": status, "content": content if status == 200 else None}
                yield pa.RecordBatch.from_pylist([out], schema=schema)

    return by_host(work, per_host).mapInArrow(run, RESPONSE_SCHEMA)


def download_links(links: DataFrame, targets: DataFrame, path: str, **request) -> DataFrame:
    """Download every link (`source`, `file_name`, `url`), asking once for each distinct url; keep the result at `path`.

    Requests carry the headers that `targets` lists for the link's source. `request` goes to `request_urls`.
    Returns `source, file_name, url, status, content`; a link without a good response keeps its row.
    """
    headers = targets.filter(F.col("headers").isNotNull()).groupBy("source").agg(F.min_by("headers", "target_id").alias("headers"))
    urls = links.select("source", "url").distinct().join(headers, "source", "left")
    urls = urls.groupBy("url").agg(F.min_by("headers", "source").alias("headers"))
    request_urls(urls, **request).write.mode("overwrite").parquet(path)
    responses = links.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(path)
    # Built from the links, so that file bytes are not sorted.
    joined = links.hint("shuffle_hash").join(responses, "url", "left")
    return joined.select("source", "file_name", "url", "status", "content")
