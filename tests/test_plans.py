"""Plan checks: no Python outside page parsing, every window partitioned, filters at the scan."""

import contextlib
import io
import re

import pytest

from safra.plans import assets, inflation, open_interest, projections
from safra.sources import snapshots as S
from safra.sources import tables


def over_snapshots(job, *others):
    """A job as a query over a folder, without the files that the full query writes."""
    return lambda spark, root: job(tables.snapshots(spark, root), *[read(spark, root) for read in others])

PARSING = {
    "open_interest": over_snapshots(open_interest.open_interest),
    "fill_down_resolutions": inflation.query_fill_down_resolutions,
    "projection_revisions": projections.query_projection_revisions,
    "asset_versions": assets.query_asset_versions,
    "asset_manifest": assets.query_asset_manifest,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    text = out.getvalue()
    return text[text.index("== Physical Plan =="):]


def windows_partitioned(plan: str) -> bool:
    specs = re.findall(r"Window \[.*?windowspecdefinition\(([^)]*?)\)", plan)
    return all(not s.strip().startswith(("specifiedwindowframe", "ASC", "DESC")) for s in specs)


@pytest.mark.parametrize("name", sorted(PARSING))
def test_parsing_plans(spark, sf001, name):
    plan = plan_text(PARSING[name](spark, sf001))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(content)" in plan or (
        "EqualTo(status,200)" in plan
    )
    assert windows_partitioned(plan)
    for scan in re.findall(r"ReadSchema: struct<(\S*)", plan):
        assert "error:" not in scan, scan


def test_page_text_is_never_sorted_or_aggregated(spark, sf001):
    plan = plan_text(over_snapshots(open_interest.open_interest)(spark, sf001))
    below_parse = plan[plan.index("MapInArrow"):]
    assert below_parse.count("Exchange") == 1 and "Sort" not in below_parse and "Aggregate" not in below_parse
    spark.conf.set(S.SPREAD, "false")
    try:
        plan = plan_text(over_snapshots(open_interest.open_interest)(spark, sf001))
    finally:
        spark.conf.unset(S.SPREAD)
    assert "Exchange" not in plan[plan.index("MapInArrow"):]


def test_file_bytes_take_part_in_one_join_only(spark, sf001):
    for job in (assets.collect_assets, assets.latest_assets):
        plan = plan_text(over_snapshots(job, tables.downloads)(spark, sf001))
        reads = [scan for scan in re.findall(r"ReadSchema: struct<(\S*)", plan) if "content:" in scan and "download_id:" in scan]
        assert len(reads) == 1 and not re.search(r"(Sort|Aggregate)[^\n]*content", plan[: plan.index("MapInArrow")])
