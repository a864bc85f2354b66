"""Generic operators: positions, numbering, rendered text, fetching with a made-up transport."""

import datetime as dt
import pathlib
import time
import uuid

from pyspark.sql import functions as F

from safra.operators import dom
from safra.plans.assets import download_all, download_current
from safra.sources.fetch import as_snapshots, fetch, fetch_and_land, request_urls


def test_rendered_text_breaks_at_blocks():
    doc = dom.parse("<td><p>1999</p><p> Resolução <b>nº</b> 2.615 </p>x<br>y<script>z</script></td>")
    td = next(n for n in doc.iter() if n.tag == "td")
    assert td.rendered_text() == "1999\nResolução nº 2.615\nx\ny"


def test_fetch_with_made_up_transport(spark, scratch):
    # Made-up responses for the test: no network is used.
    answers = {"https://a.test/ok": [(200, b"hello", None)], "https://a.test/flaky": [(503, b"busy", "HTTP 503"), (200, b"\xff", None)]}
    calls = {}

    def transport(url, headers, timeout):
        n = calls.get(url, 0)
        calls[url] = n + 1
        seq = answers.get(url, [(None, None, "name resolution failed")])
        return seq[min(n, len(seq) - 1)]

    targets = spark.createDataFrame(
        [(1, "x", "https://a.test/ok", {"Accept": "text/html"}, 0, None), (2, "x", "https://a.test/flaky", None, 1, None), (3, "y", "https://b.test/none", None, None, None)],
        "target_id long, source string, url string, headers map<string,string>, retries int, schedule string",
    )
    got = {r.url: r for r in as_snapshots(fetch(targets, transport)).collect()}
    assert got["https://a.test/ok"].body == "hello" and got["https://a.test/ok"].status == 200
    assert got["https://a.test/flaky"].status == 200 and got["https://a.test/flaky"].body is None
    assert got["https://b.test/none"].status is None and got["https://b.test/none"].error == "name resolution failed"
    for _ in range(2):
        landed = fetch_and_land(targets, f"{scratch}/fetched", transport)
    ids = [r.snapshot_id for r in landed.orderBy("fetched_at").collect()]
    assert len(set(ids)) == 6 and max(ids[:3]) < min(ids[3:])


MANIFEST = "snapshot_id long, source string, fetched_at timestamp, pos int, url string, file_name string"
TARGETS = "target_id long, source string, url string, headers map<string,string>, retries int, schedule string"


def test_each_url_is_downloaded_once_and_stored_only_on_success(spark, scratch):
    # Made-up responses for the test: each request leaves a file with the headers it carried.
    folder, calls = f"{scratch}/made-downloads", pathlib.Path(f"{scratch}/made-calls")
    calls.mkdir()

    def site(good):
        def transport(url, headers, timeout):
            (calls / uuid.uuid4().hex).write_text(f"{url} {headers}")
            return (200, url.encode(), None) if good in url else (503, b"busy", "HTTP 503")

        return transport

    day = dt.datetime(2024, 1, 1)
    rows = [(1, "x", day, 1, "https://a.test/old", "f.pdf"), (2, "x", day + dt.timedelta(1), 1, "https://a.test/one", "f.pdf"),
            (2, "x", day, 2, "https://a.test/one", "same.pdf"), (2, "y", day, 1, "https://b.test/two", "../g.pdf")]
    manifest = spark.createDataFrame(rows, MANIFEST)
    targets = spark.createDataFrame([(1, "x", "https://a.test", {"Accept": "text/html"}, 0, None)], TARGETS)
    got = {(r.source, r.file_name): (r.url, r.status) for r in download_current(manifest, targets, folder, transport=site("one"), retries=0).collect()}
    assert got == {("x", "f.pdf"): ("https://a.test/one", 200), ("x", "same.pdf"): ("https://a.test/one", 200), ("y", "../g.pdf"): ("https://b.test/two", 503)}
    assert sorted(f.read_text() for f in calls.iterdir()) == ["https://a.test/one {'Accept': 'text/html'}", "https://b.test/two {}"]
    files = pathlib.Path(folder, "files")
    assert (files / "x/f.pdf").read_bytes() == b"https://a.test/one" and not (files / "y").exists()
    # A later run, in which only the other site answers, keeps the files stored before.
    download_current(manifest, targets, folder, transport=site("two"), retries=0)
    assert (files / "x/f.pdf").read_bytes() == b"https://a.test/one" and (files / "y/..%2Fg.pdf").read_bytes() == b"https://b.test/two"


def test_every_url_is_requested_and_the_newest_good_file_stored(spark, scratch):
    # Made-up responses for the test: each request leaves a file.
    folder, calls = f"{scratch}/all-downloads", pathlib.Path(f"{scratch}/all-calls")
    calls.mkdir()

    def transport(url, headers, timeout):
        (calls / uuid.uuid4().hex).write_text(url)
        return (503, b"busy", "HTTP 503") if url.endswith("3") else (200, url.encode(), None)

    day = dt.datetime(2024, 1, 1)
    rows = [(n, "x", day + dt.timedelta(n), 1, f"https://a.test/f?{n}", "f") for n in (1, 2, 3)] + [(4, "x", day, 1, "https://a.test/f?1", "f")]
    manifest = spark.createDataFrame(rows, MANIFEST)
    got = download_all(manifest, spark.createDataFrame([], TARGETS), folder, transport=transport, retries=0).collect()
    assert [(r.file_name, r.url) for r in got] == [("f", "https://a.test/f?2")]
    assert sorted(f.read_text() for f in calls.iterdir()) == [f"https://a.test/f?{n}" for n in (1, 2, 3)]
    assert pathlib.Path(folder, "files/x/f").read_bytes() == b"https://a.test/f?2"


def test_requests_to_one_host_are_paced(spark):
    urls = spark.createDataFrame([(f"https://a.test/{i}", None) for i in range(4)], "url string, headers map<string,string>")
    start = time.monotonic()
    times = sorted(r.requested_at for r in request_urls(urls, lambda *_: (200, b"x", None), pause=0.2).collect())
    assert time.monotonic() - start >= 0.6
    assert all((b - a).total_seconds() > 0.15 for a, b in zip(times, times[1:]))


def test_parse_step_slices_large_input_batches(spark):
    from safra.operators.html import Elements, parse_pages

    # Made-up pages: 700 small documents in one partition.
    rows = [(i, "https://s.test/", f"<html><body><p class='v'>{i}</p><p>x</p></body></html>") for i in range(700)]
    pages = spark.createDataFrame(rows, "snapshot_id long, url string, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        got = parse_pages(pages, {"v": Elements(tag="p", cls="v")}).select("snapshot_id", F.col("doc.v")[0]["text"].alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    assert sorted((r.snapshot_id, r.t) for r in got) == [(i, str(i)) for i in range(700)]


def test_host_groups_can_be_split(spark):
    from safra.sources.fetch import by_host

    urls = spark.createDataFrame([(f"https://big.test/f{i}",) for i in range(200)] + [("https://small.test/x",)], "url string")
    tasks = by_host(urls, 4).withColumn("task", F.spark_partition_id())
    per_task = {r.task for r in tasks.filter(F.col("url").startswith("https://big.test")).collect()}
    assert 1 < len(per_task) <= 4
    assert len({r.task for r in by_host(urls, 1).withColumn("task", F.spark_partition_id()).filter(F.col("url").startswith("https://big")).collect()}) == 1
