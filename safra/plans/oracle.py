"""SQL statements (DuckDB dialect) of the queries SQL can state, by query name.

Each statement lives beside its query's code; this collects them for tests.
"""

from safra.plans.landing import (
    FETCH_OUTCOMES_SQL,
    LATEST_SNAPSHOT_PER_URL_SQL,
    SNAPSHOT_LANDING_SQL,
    SUCCESSFUL_SNAPSHOTS_SQL,
)
from safra.plans.pmi import (
    EPOCH_MS_DATES_SQL,
    PMI_BY_SERIES_SQL,
    PMI_LATEST_SQL,
    PMI_REVISIONS_SQL,
    PMI_SERIES_SQL,
    SERIES_NAMES_SQL,
)
from safra.plans.reservoir import (
    CSV_EXPORT_RESERVOIR_SQL,
    FORMAT_DATES_SQL,
    NORMALIZE_LABELS_SQL,
    PICK_RECORDS_SQL,
    RESERVOIR_CHANGES_SQL,
    RESERVOIR_HISTORY_APPEND_SQL,
    UNION_HISTORY_SQL,
    READ_HISTORY_SQL,
    RESERVOIR_DAILY_SQL,
    RESERVOIR_LEVELS_SQL,
    RESERVOIR_RECORDS_SQL,
)

ORACLE_SQL = {
    "successful_snapshots": SUCCESSFUL_SNAPSHOTS_SQL,
    "snapshot_landing": SNAPSHOT_LANDING_SQL,
    "fetch_outcomes": FETCH_OUTCOMES_SQL,
    "latest_snapshot_per_url": LATEST_SNAPSHOT_PER_URL_SQL,
    "series_names": SERIES_NAMES_SQL,
    "pmi_series": PMI_SERIES_SQL,
    "read_history": READ_HISTORY_SQL,
    "reservoir_records": RESERVOIR_RECORDS_SQL,
    "reservoir_levels": RESERVOIR_LEVELS_SQL,
    "reservoir_daily": RESERVOIR_DAILY_SQL,
    "format_dates": FORMAT_DATES_SQL,
    "pmi_latest": PMI_LATEST_SQL,
    "pmi_by_series": PMI_BY_SERIES_SQL,
    "epoch_ms_dates": EPOCH_MS_DATES_SQL,
    "pick_records": PICK_RECORDS_SQL,
    "normalize_labels": NORMALIZE_LABELS_SQL,
    "reservoir_changes": RESERVOIR_CHANGES_SQL,
    "csv_export_reservoir": CSV_EXPORT_RESERVOIR_SQL,
    "union_history": UNION_HISTORY_SQL,
    "reservoir_history_append": RESERVOIR_HISTORY_APPEND_SQL,
    "pmi_revisions": PMI_REVISIONS_SQL,
}
