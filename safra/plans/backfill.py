"""Backfill: recompute every output table and file manifest from the full history.

Each output is written with overwrite to its own folder under the output
root, replacing what an earlier run left there. The summary returned is
read back from the written folders, so it reflects what is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.plans import assets as A
from safra.plans import inflation as I
from safra.plans import open_interest as OI
from safra.plans import pmi as P
from safra.plans import projections as PR
from safra.plans import reservoir as R
from safra.session import run_folder
from safra.sources import snapshots as S
from safra.sources import tables as tables


def outputs(snapshots: DataFrame, downloads: DataFrame, lines: DataFrame, patches: DataFrame) -> list[tuple[DataFrame | None, dict]]:
    """Every output of the pipelines by name, grouped by the parsed pages or feeds they are derived from."""
    return [
        (None, {"snapshot_landing": S.snapshot_landing(snapshots)}),
        (
            OI.parsed_pages(snapshots),
            {
                "open_interest": OI.open_interest(snapshots),
                "open_interest_by_publication": OI.open_interest_by_publication(snapshots),
            },
        ),
        (
            I.parsed_pages(snapshots),
            {
                "inflation_target_bands": I.inflation_target_bands(snapshots),
                "inflation_band_table": I.inflation_band_table(snapshots, patches),
            },
        ),
        (
            R.feeds(snapshots),
            {
                "reservoir_levels": R.reservoir_levels(snapshots),
                "reservoir_daily": R.reservoir_daily(snapshots),
                "reservoir_history": R.history_append(snapshots, lines),
            },
        ),
        (P.feeds(snapshots), {"pmi_series": P.pmi_series(snapshots), "pmi_by_series": P.pmi_by_series(snapshots)}),
        (
            PR.parsed_pages(snapshots),
            {
                "fiscal_projections": PR.fiscal_projections(snapshots),
                "fiscal_projections_by_publication": PR.by_publication(snapshots),
                "fiscal_projection_history": PR.history(snapshots, lines),
            },
        ),
        (
            A.parsed_file_pages(snapshots, list(A.MANIFEST_ROWS)),
            {
                "asset_manifest": A.asset_manifest(snapshots),
                "assets": A.collect_assets(snapshots, downloads),
                "latest_assets": A.latest_assets(snapshots, downloads),
            },
        ),
    ]


def rebuild(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write every output under `out_root` (overwrite) and return (table, n_rows) read back.

    Each source's pages are parsed once: the parsed rows are persisted
    (memory, spilling to disk) while the outputs derived from them are
    written, and released before the next source. A lost executor only means
    recomputing its partitions from the snapshots.
    """
    groups = outputs(
        tables.snapshots(spark, root),
        tables.downloads(spark, root),
        tables.history_lines(spark, root),
        tables.cell_patches(spark, root),
    )
    for parsed, built in groups:
        if parsed is not None:
            parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, df in built.items():
                df.write.mode("overwrite").parquet(f"{out_root}/{name}")
        finally:
            if parsed is not None:
                parsed.unpersist()
    counts = [
        spark.read.parquet(f"{out_root}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows"
        )
        for _, built in groups
        for name in built
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def query_rebuild_all_outputs(spark: SparkSession, root: str) -> DataFrame:
    return rebuild(spark, root, run_folder(spark, "rebuild"))
