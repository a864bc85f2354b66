"""Queries that SQL can state, checked against DuckDB on the same tables."""

import pytest

from compare import duckdb_rows, spark_rows
from safra.plans import landing, pmi, reservoir
from safra.plans.oracle import ORACLE_SQL

QUERIES = {
    "successful_snapshots": landing.query_successful_snapshots,
    "snapshot_landing": landing.query_snapshot_landing,
    "fetch_outcomes": landing.query_fetch_outcomes,
    "latest_snapshot_per_url": landing.query_latest_snapshot_per_url,
    "series_names": pmi.query_series_names,
    "pmi_series": pmi.query_pmi_series,
    "read_history": reservoir.query_read_history,
    "reservoir_records": reservoir.query_reservoir_records,
    "reservoir_levels": reservoir.query_reservoir_levels,
    "reservoir_daily": reservoir.query_reservoir_daily,
    "format_dates": reservoir.query_format_dates,
    "pmi_latest": pmi.query_pmi_latest,
    "pmi_by_series": pmi.query_pmi_by_series,
    "epoch_ms_dates": pmi.query_epoch_ms_dates,
    "pick_records": reservoir.query_pick_records,
    "normalize_labels": reservoir.query_normalize_labels,
    "reservoir_changes": reservoir.query_reservoir_changes,
    "csv_export_reservoir": reservoir.query_csv_export,
    "union_history": reservoir.query_union_history,
    "reservoir_history_append": reservoir.query_history_append,
    "pmi_revisions": pmi.query_pmi_revisions,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    cols, got = spark_rows(QUERIES[name](spark, root))
    want = duckdb_rows(root, ORACLE_SQL[name], cols)
    assert sum(got.values()) > 0
    assert got == want, (got - want, want - got)
