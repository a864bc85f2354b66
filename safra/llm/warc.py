"""A content-addressed web archive.

Each distinct payload is stored once, under its SHA-256. Record headers are stored apart, as the exact text they have
in a WARC file, with the digest of their payload. A join of the two gives the original records back. Of records with
equal payloads the one with the largest page id is the response and the others are revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.session import run_folder

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in base 32 (32 letters), as WARC digests are written. Five hex digits make four letters."""
    digits = F.sha1(content)
    quads = [F.lpad(F.conv(F.substring(digits, 5 * n + 1, 5), 16, 32), 4, "0") for n in range(8)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive `pages` (`page_id, url, html`) into two Parquet tables in `folder`: `payloads` and `headers`.

    A null html is an empty payload, a null url gives a header without a target. Line breaks in a url are escaped, so
    that they can't end a header field. Exact repeats of a page are one record. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("content")).withColumn(
        "sha256", F.sha2("content", 256)
    )
    rows.select("sha256", "content").dropDuplicates(["sha256"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")
    narrow = rows.select(
        "page_id", "url", "sha256", base32_sha1(F.col("content")).alias("sha1"), F.octet_length("content").alias("bytes")
    ).distinct()
    first = narrow.groupBy("sha256").agg(F.max("page_id").alias("response_id"))
    response = F.col("page_id").eqNullSafe(F.col("response_id"))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(~response, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("response_id")))),
        F.when(~response, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(response, F.col("bytes")).otherwise(0).cast("string")),
    )
    narrow.join(first, "sha256").select("sha256", F.concat(fields, F.lit(END)).alias("header")).write.parquet(
        f"{folder}/headers"
    )


def _verified_payloads(spark: SparkSession, folder: str) -> DataFrame:
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("content", 256) == F.col("sha256")
    broken = F.raise_error(F.concat(F.lit("stored payload does not match its digest "), F.col("sha256")))
    return stored.withColumn("content", F.when(intact, F.col("content")).otherwise(broken.cast("binary")))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record as `record` (the bytes it has in a WARC file, up to the next record) and `payload`.

    Fails if a stored payload no longer matches its digest.
    """
    header = F.col("header").cast("binary")
    own = F.when(F.col("header").contains("\r\nWARC-Type: response\r\n"), F.col("content")).otherwise(F.lit(b""))
    return (
        spark.read.parquet(f"{folder}/headers")
        .join(_verified_payloads(spark, folder), "sha256")
        .select("header", F.concat(header, own, F.lit(END.encode())).alias("record"), F.col("content").alias("payload"))
    )


def export_files(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive as plain WARC files into `target`, for tools that read that format."""
    record = F.col("record").substr(F.lit(1), F.octet_length("record") - len(END))
    read_records(spark, folder).select(record.cast("string")).write.option("lineSep", END).text(target)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the rebuilt records say of each page: `page_id, payload_bytes, payload_digest, record_type, refers_to`.

    Length and digest are measured on the payload that each record gives back.
    """
    field = lambda pattern: F.nullif(F.regexp_extract("header", f"(?md)^{pattern}\r$", 1), F.lit(""))
    return read_records(spark, folder).select(
        field(r"WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
    )


def query_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all `pages` in a new shared folder and read the records back."""
    archive = run_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_pages(spark, archive)
