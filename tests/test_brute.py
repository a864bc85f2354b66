"""The Spark jobs against plain-Python versions on the real tables."""

from collections import Counter

import pytest

import brute
from compare import _norm as norm
from compare import spark_rows
from safra.plans import assets, open_interest, pmi, projections, reservoir

FOLDERS = ["sf0.01", "odd"]


def _norm(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reservoir_records(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, got = spark_rows(reservoir.query_reservoir_records(spark, root))
    assert got == _norm(brute.reservoir_records(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_reservoir_levels(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, got = spark_rows(reservoir.query_reservoir_levels(spark, root))
    assert got == _norm(brute.reservoir_levels(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_pmi_series(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, got = spark_rows(pmi.query_pmi_series(spark, root))
    assert got == _norm(brute.pmi_series(root))


def _per_snapshot(df):
    return Counter(r.snapshot_id for r in df.select("snapshot_id").collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_cell_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = {k: v for k, v in brute.count_per_page(root, {"open_interest"}, r"(?i)<t[dh][\s>]").items() if v}
    assert _per_snapshot(open_interest.query_extract_cells(spark, root)) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_element_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = brute.count_per_page(root, {"fiscal_projections"}, r'<div class="col-xs-1 linha-simples-dado">')
    want = {k: v for k, v in counts.items() if v}
    assert _per_snapshot(projections.query_select_elements(spark, root)) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_treasury_link_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = brute.count_per_page(root, {"treasury"}, r'<a class="td-download-docs-card anual" href=')
    want = {k: v - 2 for k, v in counts.items() if v > 2}
    assert _per_snapshot(assets.query_treasury_workbooks(spark, root)) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_net_positions_from_publications(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pub = [r for r in open_interest.query_open_interest_by_publication(spark, root).collect() if r.participante != "Total"]
    by_label = {}
    for r in sorted(pub, key=lambda r: (r.data, r.pos)):
        by_label.setdefault(r.participante, []).append(r)
    want = Counter()
    for rows in by_label.values():
        prev = None
        for r in rows:
            net = None if r.Compra is None or r.Venda is None else r.Compra - r.Venda
            pnet = None if prev is None else prev[1]
            change = None if net is None or pnet is None else net - pnet
            want[(r.data, r.pos, r.participante, net, None if prev is None else prev[0], pnet, change)] += 1
            prev = (r.data, net)
    got = Counter(
        (r.data, r.pos, r.participante, r.net, r.previous_data, r.previous_net, r.net_change)
        for r in open_interest.query_net_positions(spark, root).collect()
    )
    assert got == want and sum(got.values()) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_reservoir_monthly_from_daily(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    daily = reservoir.query_reservoir_daily(spark, root).collect()
    cols = {"sudeste/centro-oeste": "sudeste_centro_oeste", "sul": "sul", "nordeste": "nordeste", "norte": "norte"}
    groups = {}
    for r in daily:
        for label, c in cols.items():
            groups.setdefault((r.data.replace(day=1), label), []).append(r[c])
    want = {}
    for key, values in groups.items():
        vals = [v for v in values if v is not None]
        want[key] = (len(vals), round(sum(vals) / len(vals), 9) if vals else None, min(vals, default=None), max(vals, default=None))
    got = {
        (r.month, r.subsystem): (r.n_days, None if r.mean_level is None else round(r.mean_level, 9), r.min_level, r.max_level)
        for r in reservoir.query_reservoir_monthly(spark, root).collect()
    }
    assert got == want and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_pmi_revisions_from_series(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fetched = {r["snapshot_id"]: r["fetched_at"] for r in brute.distinct_snapshots(root)}
    last = {}
    for sid, pos, code, _, day, actual in brute.pmi_series(root):
        key = (code, day, sid)
        if key not in last or pos > last[key][0]:
            last[key] = (pos, actual)
    groups = {}
    for (code, day, sid), (_, actual) in last.items():
        groups.setdefault((code, day), []).append((fetched[sid], sid, actual))
    want = Counter()
    for (code, day), items in groups.items():
        items.sort(key=lambda t: (t[0], t[1]))
        prev = None
        for i, (_, sid, actual) in enumerate(items):
            if i == 0 or actual != prev:
                want[(code, day.isoformat(), sid, norm(actual), None if i == 0 else norm(prev))] += 1
            prev = actual
    got = Counter(
        (r.code, r.timestamp.isoformat(), r.snapshot_id, norm(r.actual), norm(r.previous_actual))
        for r in pmi.query_pmi_revisions(spark, root).collect()
    )
    assert got == want and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_fill_down_equals_window_fill_down(spark, data_dir, folder):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from safra.plans import inflation
    from safra.sources.tables import snapshots

    snaps = snapshots(spark, f"{data_dir}/{folder}")
    above = Window.partitionBy("snapshot_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_window = inflation._rows_by_count(snaps).withColumns({c: F.last(c, ignorenulls=True).over(above) for c in ("norma", "data")})
    by_array = inflation.fill_down_resolutions(snaps)
    cols = ["snapshot_id", "pos", *inflation.COLUMNS]
    a, b = by_window.select(*cols), by_array.select(*cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_fiscal_projections(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = Counter(
        (r.snapshot_id, r.Data, r.pos, r.Topics, r.year, r.value)
        for r in projections.query_fiscal_projections(spark, root).collect()
    )
    want = Counter(brute.fiscal_projections(root))
    assert got == want and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_treasury_and_employment_manifests(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in assets.query_treasury_workbooks(spark, root).collect())
    assert got == Counter(brute.treasury_workbooks(root)) and got
    got = Counter(tuple(r) for r in assets.query_employment_workbooks(spark, root).collect())
    assert got == Counter(brute.employment_workbooks(root, assets.EMPLOYMENT_WORKBOOK_URL)) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_open_interest(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in open_interest.query_open_interest(spark, root).collect())
    want = Counter(brute.open_interest(root))
    assert got == want and got, (got - want, want - got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_projection_history(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in projections.query_read_history(spark, root).collect())
    assert got == Counter(brute.read_projection_history(root)) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_inflation_tables(spark, data_dir, folder):
    from safra.plans import inflation

    root = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in inflation.query_inflation_target_bands(spark, root).collect())
    assert got == Counter(brute.inflation_target_bands(root)) and got
    got = Counter(tuple(r) for r in inflation.query_fill_down_resolutions(spark, root).collect())
    want = Counter(brute.fill_down_resolutions(root))
    assert got == want and got, (list((got - want).items())[:2], list((want - got).items())[:2])


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_cells_values(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in open_interest.query_extract_cells(spark, root).collect())
    want = Counter(brute.extract_cells(root))
    assert got == want and got, (list((got - want).items())[:2], list((want - got).items())[:2])
    got = Counter(tuple(r) for r in open_interest.query_select_path(spark, root).collect())
    assert got == Counter(brute.updated_on_text(root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rendered_rows_and_shapes(spark, data_dir, folder):
    from safra.plans import inflation

    root = f"{data_dir}/{folder}"
    rows, shapes = brute.rendered_rows(root)
    assert Counter(tuple(r) for r in inflation.query_rendered_text(spark, root).collect()) == Counter(rows)
    assert Counter(tuple(r) for r in inflation.query_table_shape(spark, root).collect()) == Counter(shapes)


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_manifests(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sources = ("household_debt", "proxy_rate", "policy_minutes", "fuel_parity")
    got = Counter(
        (r.source, r.snapshot_id, r.pos, r.url, r.file_name)
        for r in assets.query_asset_manifest(spark, root).collect()
        if r.source in sources
    )
    want = Counter(brute.file_manifests(root))
    assert got == want and got, (list((got - want).items())[:2], list((want - got).items())[:2])


@pytest.mark.parametrize("folder", FOLDERS)
def test_assets_from_downloads(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    tmpl = assets.EMPLOYMENT_WORKBOOK_URL
    want = Counter(
        tuple(norm(v) for v in (a[0], a[1], a[2], a[3], a[4], a[5], a[7], a[8])) for a in brute.collected_assets(root, tmpl)
    )
    _, got = spark_rows(assets.query_collect_assets(spark, root))
    assert got == want and got
    latest, versions = brute.latest_and_versions(root, tmpl)
    _, got = spark_rows(assets.query_latest_assets(spark, root))
    assert got == _norm(latest) and got
    _, got = spark_rows(assets.query_asset_versions(spark, root))
    assert got == _norm(versions) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_projection_parts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    select, blanks, pairs, zipped = brute.projection_parts(root)
    for query, want in [
        (projections.query_select_elements, select),
        (projections.query_drop_blank_tokens, blanks),
        (projections.query_deinterleave_values, pairs),
        (projections.query_zip_topics_values, zipped),
    ]:
        got = Counter(tuple(r) for r in query(spark, root).collect())
        assert got == Counter(want) and got, query.__name__


@pytest.mark.parametrize("folder", FOLDERS)
def test_projection_publications(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in projections.query_by_publication(spark, root).collect())
    assert got == Counter(brute.projections_by_publication(root)) and got
    got = Counter(tuple(r) for r in projections.query_projection_revisions(spark, root).collect())
    assert got == Counter(brute.projection_revisions(root)) and got
    got = Counter(tuple(r) for r in projections.query_history(spark, root).collect())
    assert got == Counter(brute.projection_history(root)) and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_inflation_parts(spark, data_dir, folder):
    from safra.plans import inflation

    root = f"{data_dir}/{folder}"
    split, merged, short, years, latest = brute.inflation_parts(root)
    got = Counter((r.snapshot_id, r.pos, r.n_tokens, tuple(r.tokens)) for r in inflation.query_split_and_pad_rows(spark, root).collect())
    assert got == Counter(split) and got
    for query, want in [
        (inflation.query_merge_revision_pairs, merged),
        (inflation.query_realign_short_rows, short),
        (inflation.query_year_to_date, years),
        (inflation.query_latest_revision, latest),
        (inflation.query_inflation_band_table, brute.inflation_band_table(root)),
    ]:
        got = Counter(tuple(r) for r in query(spark, root).collect())
        assert got == Counter(want) and got, query.__name__


@pytest.mark.parametrize("folder", FOLDERS)
def test_open_interest_parts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    by_caption, records, numbers = brute.open_interest_parts(root)
    totals, csv_lines, by_pub = brute.open_interest_derived(root)
    for query, want in [
        (open_interest.query_table_by_caption, by_caption),
        (open_interest.query_open_interest_records, records),
        (open_interest.query_open_interest_cell_numbers, numbers),
        (open_interest.query_open_interest_totals, totals),
        (open_interest.query_csv_export, csv_lines),
        (open_interest.query_open_interest_by_publication, by_pub),
    ]:
        got = Counter(tuple(r) for r in query(spark, root).collect())
        want = Counter(want)
        assert got == want and got, (query.__name__, list((got - want).items())[:2], list((want - got).items())[:2])


def test_backfill_counts_match_the_queries(spark, data_dir, scratch):
    from safra.plans import backfill
    from safra.sources import tables

    root = f"{data_dir}/sf0.01"
    summary = {r.table: r.n_rows for r in backfill.rebuild(spark, root, f"{scratch}/backfill").collect()}
    snaps = tables.snapshots(spark, root)
    built = backfill.outputs(snaps, tables.downloads(spark, root), tables.history_lines(spark, root), tables.cell_patches(spark, root))
    assert summary == {name: df.count() for _, group in built for name, df in group.items()}
    assert summary["open_interest"] == open_interest.query_open_interest(spark, root).count()
