"""Schemas of the landed input tables and readers that apply them.

Reading with a declared schema (instead of inferring it) keeps every job's
types fixed and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SNAPSHOTS = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("source", StringType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("content", BinaryType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

DOWNLOADS = StructType(
    [
        StructField("download_id", LongType()),
        StructField("snapshot_id", LongType()),
        StructField("url", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("content_type", StringType()),
        StructField("content", BinaryType()),
    ]
)

HISTORY_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

TARGETS = StructType(
    [
        StructField("target_id", LongType()),
        StructField("source", StringType()),
        StructField("url", StringType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("retries", IntegerType()),
        StructField("schedule", StringType()),
    ]
)

CELL_PATCHES = StructType(
    [
        StructField("patch_id", LongType()),
        StructField("source", StringType()),
        StructField("ano", IntegerType()),
        StructField("column_name", StringType()),
        StructField("value", StringType()),
    ]
)

SCHEMAS = {
    "snapshots": SNAPSHOTS,
    "downloads": DOWNLOADS,
    "history_lines": HISTORY_LINES,
    "targets": TARGETS,
    "cell_patches": CELL_PATCHES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `{root}/{name}.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def downloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "downloads")


def history_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_lines")


def targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "targets")


def cell_patches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_patches")
