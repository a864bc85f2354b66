"""Jobs across sources and searches for gaps, against plain-Python versions, and the files that queries leave."""

from collections import Counter
from pathlib import Path

import pytest

import brute
from compare import _norm as norm
from safra.plans import assets, landing, open_interest, pmi, reservoir
from safra.sources.tables import snapshots

FOLDERS = ["sf0.01", "odd"]
TEMPLATE = assets.EMPLOYMENT_WORKBOOK_URL


def rows(found):
    return Counter(tuple(map(norm, r)) for r in found)


@pytest.mark.parametrize("folder", FOLDERS)
def test_against_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert rows(reservoir.query_levels_by_label(spark, root).collect()) == rows(brute.levels_by_label(root))
    assert rows(landing.query_collection_gaps(spark, root).collect()) == rows(brute.collection_gaps(root))
    retries = assets.query_asset_download_retries(spark, root).drop("status", "requested_at").collect()
    assert rows(retries) == rows(brute.download_retries(root, TEMPLATE))
    assert rows(assets.query_download_assets(spark, root).collect()) == rows(brute.current_downloads(root, TEMPLATE))
    releases = pmi.query_release_calendar(spark, root).selectExpr("code", "snapshot_id", "unix_millis(release_at)").collect()
    assert rows(releases) == rows(brute.release_calendar(root))
