"""Linked files: manifests of the six file pages, downloads and stored copies.

Each file page yields a manifest row (snapshot_id, pos, url, file_name): the
link chosen by that page's rule and the name the file is stored under.
Manifests are pure functions of the snapshots. Downloads are matched to
manifest rows by (snapshot_id, url); the last attempt decides the outcome,
and a failed or missing download keeps the row with a null content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safra.functions import text as T
from safra.operators.html import Elements, parse_pages
from safra.session import run_folder
from safra.sources import sinks
from safra.sources import snapshots as S
from safra.sources.fetch import RESPONSE_SCHEMA, download_links
from safra.sources.tables import downloads as read_downloads
from safra.sources.tables import snapshots as read_snapshots
from safra.sources.tables import targets as read_targets

EMPLOYMENT_WORKBOOK_URL = "https://emprego.ministerio-exemplo.test/images/painel/%s/%s%s/3-tabelas.xlsx"
PROXY_RATE_LINK = r"/wp-content/uploads/proxy-funds-rate-data\.xlsx\?[0-9]+"
TREASURY_CLASS = "td-download-docs-card anual"
MINUTES_PATH = "#publicacao/div[1]/div/div/div/div[1]/div[2]/download/div/div/a"
FUEL_CARD_PATH = "#page/article/div/div/div/div/div/div[1]/a"


# What each file page needs from its parse.
PROBES = {
    "employment": {"titles": Elements(tag="h2", cls="outstanding-title", class_mode="token")},
    "household_debt": {
        "debt_links": Elements(tag="a", cls="download", class_mode="token", require_attr="href", resolve="href")
    },
    "proxy_rate": {"proxy_links": Elements(tag="a", require_attr="href")},
    "treasury": {
        "treasury_links": Elements(tag="a", cls=TREASURY_CLASS, class_mode="exact", require_attr="href", resolve="href")
    },
    "policy_minutes": {"minutes_links": Elements(path=MINUTES_PATH, tag="a", require_attr="href", resolve="href")},
    "fuel_parity": {"cards": Elements(path=FUEL_CARD_PATH, fields=(("src", "img", "src"), ("h5", "div/h5", None)))},
}


def parsed_file_pages(snapshots: DataFrame, sources) -> DataFrame:
    """One row per distinct page of the given file sources, from a single scan and parse.

    Each page evaluates only its own source's probes.
    """
    probes, probe_sources = {}, {}
    for src in sources:
        for name, probe in PROBES[src].items():
            probes[name] = probe
            probe_sources[name] = [src]
    pages = S.pages(snapshots, sources=list(sources), keep=("fetched_at", "source"))
    keep = ("snapshot_id", "url", "source", "fetched_at")
    return S.distinct_snapshots(parse_pages(pages, probes, keep=keep, probe_sources=probe_sources))


ROWS_TYPE = "array<struct<pos:int,url:string,file_name:string>>"


def _single(url: Column, file_name: Column) -> Column:
    """A manifest of one row (pos 1), empty when the url or name is missing."""
    row = F.struct(F.lit(1).alias("pos"), url.alias("url"), file_name.alias("file_name"))
    return F.when(url.isNotNull() & file_name.isNotNull(), F.array(row)).otherwise(F.array().cast(ROWS_TYPE))


# -- employment ------------------------------------------------------------


def _first_title() -> Column:
    return F.try_element_at("doc.titles", F.lit(1))["text"]


def first_outstanding_title(snapshots: DataFrame) -> DataFrame:
    """First `h2.outstanding-title` of each employment page and how many there are."""
    p = parsed_file_pages(snapshots, ["employment"])
    return p.filter(F.size("doc.titles") > 0).select(
        "snapshot_id", _first_title().alias("title"), F.size("doc.titles").cast("int").alias("n_titles")
    )


def parse_period(snapshots: DataFrame) -> DataFrame:
    """Year and month named in each headline."""
    t = first_outstanding_title(snapshots)
    year, month = T.parse_period_pt(F.col("title"))
    return t.select("snapshot_id", "title", year.alias("year"), month.alias("month"))


def employment_rows(url_template: str = EMPLOYMENT_WORKBOOK_URL) -> Column:
    """The monthly workbook named by the headline's period, as `{yyyy}{MM}_caged.xlsx`."""
    year, month = T.parse_period_pt(_first_title())
    yyyy = year.cast("string")
    mm = F.lpad(month.cast("string"), 2, "0")
    ok = year.isNotNull() & month.isNotNull()
    url = F.when(ok, T.fill_template(url_template, yyyy, yyyy, mm))
    return _single(url, F.when(ok, F.concat(yyyy, mm, F.lit("_caged.xlsx"))))


# -- household debt ------------------------------------------------------


def household_debt_rows() -> Column:
    """The first `a.download` link, `peic_link_download_` renamed to `peic_`."""
    url = F.try_element_at("doc.debt_links", F.lit(1))["url"]
    return _single(url, F.replace(T.last_segment(url), F.lit("peic_link_download_"), F.lit("peic_")))


# -- proxy funds rate ------------------------------------------------------


def proxy_rate_rows() -> Column:
    """First link matching the versioned workbook, joined to the page origin, named without its query."""
    hits = F.filter("doc.proxy_links", lambda e: e["attrs"]["href"].rlike(PROXY_RATE_LINK))
    href = F.try_element_at(hits, F.lit(1))["attrs"]["href"]
    url = F.when(href.isNotNull(), T.join_origin(F.col("url"), href))
    return _single(url, F.substring_index(F.substring_index(url, "?", 1), "/", -1))


# -- treasury -------------------------------------------------------------


def treasury_rows() -> Column:
    """Every annual card link except the first two, renumbered from 1."""
    links = F.coalesce(F.col("doc.treasury_links"), F.array())
    rest = F.slice(links, 3, F.size(links))
    return F.transform(
        rest,
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("pos"), e["url"].alias("url"), T.last_segment(e["url"]).alias("file_name")
        ),
    )


# -- policy minutes ---------------------------------------------------------


def policy_minutes_rows() -> Column:
    """The PDF linked at the minutes page's download path."""
    url = F.try_element_at("doc.minutes_links", F.lit(1))["url"]
    return _single(url, T.last_segment(url))


# -- fuel parity ----------------------------------------------------------


def fuel_parity_rows() -> Column:
    """The latest report card's image, named by the report date as `{yyyyMMdd}_abicom.png`."""
    card = F.try_element_at("doc.cards", F.lit(1))
    src = F.try_element_at(card["fields"], F.lit("src_url"))
    day = T.first_date_br(F.try_element_at(card["fields"], F.lit("h5")))
    name = F.when(day.isNotNull(), F.concat(T.format_date(day, "compact"), F.lit("_abicom.png")))
    return _single(src, name)


# -- all manifests, downloads -------------------------------------------------

MANIFEST_ROWS = {
    "employment": employment_rows,
    "household_debt": household_debt_rows,
    "proxy_rate": proxy_rate_rows,
    "treasury": treasury_rows,
    "policy_minutes": policy_minutes_rows,
    "fuel_parity": fuel_parity_rows,
}


def page_links(snapshots: DataFrame, sources=tuple(MANIFEST_ROWS)) -> DataFrame:
    """(snapshot_id, source, fetched_at, parse_error, links): the manifest rows of each page as an array.

    All sources share one scan and one parse: each page's links come from its own source's expression.
    """
    links = F.array().cast(ROWS_TYPE)
    for source in sources:
        links = F.when(F.col("source") == source, MANIFEST_ROWS[source]()).otherwise(links)
    found = F.coalesce(links, F.array().cast(ROWS_TYPE)).alias("links")
    return parsed_file_pages(snapshots, list(sources)).select("snapshot_id", "source", "fetched_at", "parse_error", found)


def dated_manifest(snapshots: DataFrame, sources=tuple(MANIFEST_ROWS)) -> DataFrame:
    """The manifest rows of the given sources with the time their page was fetched."""
    return page_links(snapshots, sources).select("snapshot_id", "source", "fetched_at", F.inline("links"))


def manifest_of(snapshots: DataFrame, source: str) -> DataFrame:
    """The manifest of one file source."""
    return dated_manifest(snapshots, [source]).select("snapshot_id", "pos", "url", "file_name")


def current_links(manifest: DataFrame) -> DataFrame:
    """The url of each (source, file_name), as linked from the page fetched last."""
    return S.latest_by(manifest, ["source", "file_name"], ["fetched_at", "snapshot_id", "pos"], ["url"])


def employment_workbooks(snapshots: DataFrame) -> DataFrame:
    return manifest_of(snapshots, "employment")


def household_debt_workbooks(snapshots: DataFrame) -> DataFrame:
    return manifest_of(snapshots, "household_debt")


def proxy_rate_workbooks(snapshots: DataFrame) -> DataFrame:
    return manifest_of(snapshots, "proxy_rate")


def treasury_workbooks(snapshots: DataFrame) -> DataFrame:
    return manifest_of(snapshots, "treasury")


def policy_minutes(snapshots: DataFrame) -> DataFrame:
    return manifest_of(snapshots, "policy_minutes")


def fuel_parity_images(snapshots: DataFrame) -> DataFrame:
    return manifest_of(snapshots, "fuel_parity")


def asset_manifest(snapshots: DataFrame) -> DataFrame:
    """All six manifests in one table, tagged by source; nothing deduplicated."""
    return dated_manifest(snapshots).select("snapshot_id", "source", "pos", "url", "file_name")


def attempts(downloads: DataFrame) -> DataFrame:
    """The last request per (snapshot_id, url), by requested_at and then the larger id, and the number of requests."""
    linked = downloads.filter(F.col("snapshot_id").isNotNull())
    order = F.struct("requested_at", "download_id")
    last = F.max_by(F.struct("download_id", "requested_at", "status"), order).alias("_last")
    return linked.groupBy("snapshot_id", "url").agg(last, F.count(F.lit(1)).alias("n_attempts")).select(
        "snapshot_id", "url", "_last.*", "n_attempts"
    )


def attempted(manifest: DataFrame, downloads: DataFrame) -> DataFrame:
    """Every manifest row with the outcome of its last attempt, without the bytes."""
    return manifest.join(attempts(downloads), ["snapshot_id", "url"], "left").select(
        "snapshot_id", "source", "pos", "url", "file_name", "download_id", "status", "requested_at", "n_attempts"
    )


def with_content(rows: DataFrame, downloads: DataFrame) -> DataFrame:
    """The rows with the bytes of their `download_id` where that download succeeded.

    File bytes pass through this one join only, and are not sorted for it: the hash table is built from `rows`.
    """
    good = downloads.filter(F.col("status") == 200).select("download_id", "content")
    return rows.hint("shuffle_hash").join(good, "download_id", "left")


def collect_assets(snapshots: DataFrame, downloads: DataFrame) -> DataFrame:
    """File bytes for every manifest row with the outcome of its last attempt."""
    return with_content(attempted(asset_manifest(snapshots), downloads), downloads).select(
        "snapshot_id", "source", "pos", "url", "file_name", "download_id", "status", "content"
    )


def latest_assets(snapshots: DataFrame, downloads: DataFrame) -> DataFrame:
    """The current copy of each (source, file_name): its latest successful download."""
    ok = attempted(asset_manifest(snapshots), downloads).filter(F.col("status") == 200)
    best = S.latest_by(ok, ["source", "file_name"], ["requested_at", "download_id"], ["url", "download_id"])
    return with_content(best, downloads).select(
        "source", "file_name", "url", "download_id", F.length("content").cast("int").alias("n_bytes"), "content"
    )


def asset_versions(snapshots: DataFrame, downloads: DataFrame) -> DataFrame:
    """Distinct contents of each stored file name, with first and last download times.

    Contents are told apart by SHA-256 and length, computed where the downloads are read, so no shuffle carries files.
    """
    digests = downloads.filter(F.col("status") == 200).select(
        "download_id", F.sha2("content", 256).alias("digest"), F.length("content").cast("int").alias("n_bytes")
    )
    ok = attempted(asset_manifest(snapshots), downloads).filter(F.col("status") == 200).join(digests, "download_id")
    versions = ok.groupBy("source", "file_name", "digest", "n_bytes").agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_downloads"),
        F.min_by("download_id", F.struct("requested_at", "download_id")).alias("_first_id"),
    )
    w = Window.partitionBy("source", "file_name").orderBy("first_at", "_first_id")
    return versions.select(
        "source",
        "file_name",
        F.row_number().over(w).cast("int").alias("version"),
        "first_at",
        "last_at",
        "n_downloads",
        "n_bytes",
    )


def asset_download_retries(snapshots: DataFrame, downloads: DataFrame) -> DataFrame:
    """Manifest rows whose last download failed and whose url did not succeed later, from whichever page."""
    order = F.struct("requested_at", "download_id")
    success = downloads.filter(F.col("status") == 200).groupBy("url").agg(F.max(order).alias("_success"))
    failed = attempted(asset_manifest(snapshots), downloads).filter(
        F.col("download_id").isNotNull() & ~F.col("status").eqNullSafe(200)
    )
    waiting = failed.join(success, "url", "left").filter(F.col("_success").isNull() | (F.col("_success") < order))
    return waiting.select(
        "snapshot_id", "source", "pos", "url", "file_name", "download_id", "status", "requested_at", "n_attempts"
    )


def recorded_answers(downloads: DataFrame) -> DataFrame:
    """The latest stored response of each url (`url`, `status`, `content`), to replay downloads without a network."""
    last = S.latest_by(downloads, ["url"], ["requested_at", "download_id"], ["download_id", "status"])
    return with_content(last, downloads).select("url", "status", "content")


def download_current(manifest: DataFrame, targets: DataFrame, folder: str, **request) -> DataFrame:
    """Download the current file of each name in a dated manifest and store it under `folder/files/source/file_name`.

    A file stored earlier stays when its request fails. Returns one row per name with the outcome and the bytes.
    """
    got = download_links(current_links(manifest), targets, f"{folder}/responses", **request)
    sinks.write_files(got, f"{folder}/files")
    return got


def download_all(manifest: DataFrame, targets: DataFrame, folder: str, **request) -> DataFrame:
    """Request every url of a dated manifest once, and store each name's newest file as `folder/files/source/file_name`.

    The newest file is that of the url linked last among those that answered 200, so a broken link does not hide an
    older good one. Returns the stored files; all responses are kept in `folder/responses`.
    """
    linked = F.max(F.struct("fetched_at", "snapshot_id", "pos")).alias("linked")
    links = manifest.filter(F.col("url").isNotNull()).groupBy("source", "file_name", "url").agg(linked)
    download_links(links, targets, f"{folder}/responses", **request)
    good = manifest.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(f"{folder}/responses").filter(F.col("status") == 200)
    newest = S.latest_by(links.join(good.select("url"), "url"), ["source", "file_name"], ["linked"], ["url"])
    # Built from the links, so that file bytes are not sorted.
    files = newest.hint("shuffle_hash").join(good, "url").select("source", "file_name", "url", "status", "content")
    sinks.write_files(files, f"{folder}/files")
    return files


# -- queries over a folder of tables -------------------------------------------


def _download(spark: SparkSession, root: str, folder: str, manifest: DataFrame, download=download_current) -> DataFrame:
    """Download a manifest's files, taking the folder's `downloads` table as the recorded responses of the network."""
    return download(manifest, read_targets(spark, root), folder, recorded=recorded_answers(read_downloads(spark, root)))


def _collected(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The manifest of one source, after all its urls have been requested and the files stored."""
    folder = run_folder(spark, source)
    manifest = sinks.store(dated_manifest(read_snapshots(spark, root), [source]), f"{folder}/manifest")
    _download(spark, root, folder, manifest, download_all)
    return manifest.select("snapshot_id", "pos", "url", "file_name")


def query_employment_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return _collected(spark, root, "employment")


def query_household_debt_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return _collected(spark, root, "household_debt")


def query_proxy_rate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return _collected(spark, root, "proxy_rate")


def query_treasury_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return _collected(spark, root, "treasury")


def query_policy_minutes(spark: SparkSession, root: str) -> DataFrame:
    return _collected(spark, root, "policy_minutes")


def query_fuel_parity_images(spark: SparkSession, root: str) -> DataFrame:
    return _collected(spark, root, "fuel_parity")


def query_download_assets(spark: SparkSession, root: str) -> DataFrame:
    """Download the current file of every name linked from any file page."""
    folder = run_folder(spark, "downloads")
    return _download(spark, root, folder, sinks.store(dated_manifest(read_snapshots(spark, root)), f"{folder}/manifest"))


def query_asset_manifest(spark: SparkSession, root: str) -> DataFrame:
    return asset_manifest(read_snapshots(spark, root))


def query_collect_assets(spark: SparkSession, root: str) -> DataFrame:
    """Collect the assets into a Parquet table with the file bytes in a binary column."""
    assets = collect_assets(read_snapshots(spark, root), read_downloads(spark, root))
    return sinks.store(assets, f"{run_folder(spark, 'assets')}/assets")


def query_latest_assets(spark: SparkSession, root: str) -> DataFrame:
    """Write the current copy of every file under its name."""
    folder = run_folder(spark, "latest_assets")
    latest = sinks.store(latest_assets(read_snapshots(spark, root), read_downloads(spark, root)), f"{folder}/table")
    sinks.write_files(latest, f"{folder}/files")
    return latest


def query_asset_versions(spark: SparkSession, root: str) -> DataFrame:
    return asset_versions(read_snapshots(spark, root), read_downloads(spark, root))


def query_asset_download_retries(spark: SparkSession, root: str) -> DataFrame:
    return asset_download_retries(read_snapshots(spark, root), read_downloads(spark, root))


def query_first_outstanding_title(spark: SparkSession, root: str) -> DataFrame:
    return first_outstanding_title(read_snapshots(spark, root))


def query_parse_period_pt(spark: SparkSession, root: str) -> DataFrame:
    return parse_period(read_snapshots(spark, root))
