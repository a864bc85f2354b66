"""Golden cases for the inflation, reservoir, index, projection and file pipelines."""

import datetime as dt
import json

from pages import frame, snapshot
from pyspark.sql import functions as F
from safra.plans import assets as A
from safra.plans import inflation as I
from safra.plans import pmi as P
from safra.plans import projections as PR
from safra.plans import reservoir as R

D = dt.date


def inflation_page(rows):
    """A made-up inflation target page with the table at the app path."""
    body = "".join("<tr>" + "".join("<td>" + "".join(f"<p>{t}</p>" for t in cell) + "</td>" for cell in r) + "</tr>" for r in rows)
    spacer = "".join("<div><p>filler</p></div>" for _ in range(6))
    return (
        "<html><body><app-root><app-root><div><div><main><dynamic-comp><div>" + spacer
        + "<div><div><div><table><thead><tr><th>Ano</th></tr></thead><tbody>" + body
        + '<tr class="spacer"><td colspan="7"></td></tr></tbody></table></div></div></div></div></dynamic-comp></main></div></div></app-root></app-root></body></html>'
    )


INFLATION_ROWS = [
    [["1999"], ["Res 1"], ["30/6/1999"], ["8"], ["2"], ["6-10"], ["8,94"]],
    [["2000"], ["6"], ["2,5"], ["3,5-8,5"], ["5,97"]],
    [["2003*"], ["Res 2", "Res 3"], ["1/1/2002", "2/2/2003"], ["4", "8,5"], ["2", "2,5"], ["2-6", "6-11"], ["9,30", "9,30"]],
    [[" 2025 "], ["Res 4"], ["1/1/2023"], ["3"], ["1,5"], ["1,5-4,5"], []],
]


def test_inflation_repairs_and_patches(spark):
    snaps = frame(spark, [snapshot(1, "inflation_bands", inflation_page(INFLATION_ROWS))])
    bands = {r.pos: r for r in I.inflation_target_bands(snaps).collect()}
    assert bands[1].ano == D(1999, 1, 1) and bands[1].tamanho_intervalo == 2.0
    assert bands[2].tamanho_intervalo == 2.5
    assert bands[3].ano == D(2003, 1, 1) and bands[3].tamanho_intervalo == 2.5
    assert bands[4].ano == D(2025, 1, 1) and bands[4].tamanho_intervalo == 1.5
    shape = I.table_shape(snaps).collect()[0]
    assert (shape.n_rows, shape.max_tokens) == (4, 13)
    filled = {r.pos: r for r in I.fill_down_resolutions(snaps).collect()}
    assert filled[2].norma == "Res 1" and filled[2].meta == "6"
    assert filled[3].norma == "Res 2 e Res 3" and filled[3].inflacao_efetiva == "9,30"
    assert filled[4].inflacao_efetiva is None
    patches = spark.createDataFrame(
        [(1, "inflation_bands", 2025, "inflacao_efetiva", "0"), (2, "inflation_bands", 2000, "norma", None),
         (3, "other", 1999, "meta", "99"), (4, "inflation_bands", 1999, "tamanho_intervalo", "3,5")],
        "patch_id long, source string, ano int, column_name string, value string",
    )
    table = {r.pos: r for r in I.inflation_band_table(snaps, patches).collect()}
    assert table[4].inflacao_efetiva == "0"
    assert table[2].norma == "Res 1"
    assert table[1].meta == "8" and table[1].tamanho_intervalo == 3.5
    padded = I.split_and_pad_rows(snaps).collect()
    assert {len(r.tokens) for r in padded} == {13}


def feed(records):
    return json.dumps(records)


def test_reservoir_levels_daily_and_csv(spark):
    def recs(day, base, n=20):
        out = [{"Data": day, "Subsistema": "X", "SubsistemaValorUtil": float(i)} for i in range(20)]
        out[1]["SubsistemaValorUtil"] = base
        out[19]["SubsistemaValorUtil"] = 45.125
        out[7]["SubsistemaValorUtil"] = None
        return out[:n]

    snaps = frame(
        spark,
        [
            snapshot(1, "reservoir_levels", feed(recs("2024-01-02T00:00:00", 1.0))),
            snapshot(2, "reservoir_levels", feed(recs("2024-01-02 10:00:00.5", 2.0))),
            snapshot(3, "reservoir_levels", feed(recs("2024-01-01T00:00:00", 3.0))),
            snapshot(4, "reservoir_levels", feed(recs("2024-01-03T00:00:00", 4.0, n=19))),
            snapshot(5, "reservoir_levels", "<html>blocked</html>"),
            snapshot(6, "reservoir_levels", feed(recs("02/01/2024", 5.0))),
        ],
    )
    levels = {r.snapshot_id: r for r in R.reservoir_levels(snaps).collect()}
    assert set(levels) == {1, 2, 3, 6}
    assert levels[6].data is None and levels[2].data == D(2024, 1, 2)
    assert levels[1].norte == 1.0 and levels[1].sul is None and levels[1].sudeste_centro_oeste == 45.125
    daily = {r.data: r for r in R.reservoir_daily(snaps).collect()}
    assert daily[D(2024, 1, 2)].snapshot_id == 2
    lines = [r.line for r in R.csv_lines(R.reservoir_daily(snaps)).orderBy("line_no").collect()]
    assert lines == [
        ";sudeste/centro-oeste;sul;nordeste;norte",
        "01/01/2024;45.13%;;3.00%;3.00%",
        "02/01/2024;45.13%;;3.00%;2.00%",
    ]
    changes = {(r.data, r.subsystem): r for r in R.reservoir_changes(snaps).collect()}
    assert changes[(D(2024, 1, 2), "norte")].change == -1.0
    assert changes[(D(2024, 1, 1), "norte")].previous_date is None


def test_history_append_is_idempotent(spark):
    lines = spark.createDataFrame(
        [("nivel_reservatorios.csv", 1, ";sudeste/centro-oeste;sul;nordeste;norte"),
         ("nivel_reservatorios.csv", 2, "01/01/2024;10.00%;20.00%;;40%\r"),
         ("nivel_reservatorios.csv", 3, "01/01/2024;10.00%;20.00%;;40%"),
         ("nivel_reservatorios.csv", 4, ""),
         ("nivel_reservatorios.csv", 5, ";sudeste/centro-oeste;sul;nordeste;norte")],
        "file_name string, line_no long, line string",
    )
    recs = [{"Data": "2024-01-0%dT00:00:00" % d, "Subsistema": "X", "SubsistemaValorUtil": 1.0} for d in (1,)] * 20
    recs2 = [{"Data": "2024-01-02T00:00:00", "Subsistema": "X", "SubsistemaValorUtil": 1.0}] * 20
    snaps = frame(spark, [snapshot(1, "reservoir_levels", feed(recs)), snapshot(2, "reservoir_levels", feed(recs2))])
    out = R.history_append(snaps, lines).collect()
    assert sorted((r.data, r.line_no, r.snapshot_id) for r in out) == [
        (D(2024, 1, 1), 2, None), (D(2024, 1, 1), 3, None), (D(2024, 1, 2), None, 2)]
    hist = R.history_append(snaps, lines)
    assert hist.filter(F.col("line_no") == 2).collect()[0].nordeste is None


def test_pmi_series_latest_revisions(spark):
    def body(points):
        return json.dumps({"attr": [{"timestamp": t, "actual": a, "forecast": 1} for t, a in points]})

    day = 86_400_000
    url = "https://charts.test/events_charts/eu/{}.json"
    t0 = 19_000 * day
    snaps = frame(
        spark,
        [
            snapshot(1, "pmi", body([(t0 - 1, 50.0), (t0 + 5_400_000, None)]), url=url.format(173)),
            snapshot(2, "pmi", body([(t0 - 1, 51.0), (t0 + 5_400_000, None)]), url=url.format(173)),
            snapshot(3, "pmi", body([(t0 - 1, 51.0)]), url=url.format(99999)),
            snapshot(4, "pmi", "<html>block</html>", url=url.format(173)),
        ],
    )
    series = {(r.snapshot_id, r.pos): r for r in P.pmi_series(snaps).collect()}
    # t0 - 1 ms is 23:59:59.999 UTC of the day before; t0 + 1.5 h stays on t0's day.
    assert series[(1, 1)].timestamp == D(2022, 1, 7) and series[(1, 2)].timestamp == D(2022, 1, 8)
    assert series[(3, 1)].series == "tipo_pmi_desconhecido" and series[(1, 1)].series == "pmi_industrial_ism"
    latest = {(r.code, r.timestamp): r for r in P.pmi_latest(snaps).collect()}
    assert latest[("173", D(2022, 1, 7))].actual == 51.0 and latest[("173", D(2022, 1, 7))].snapshot_id == 2
    revs = sorted((r.code, r.timestamp, r.snapshot_id, r.previous_actual) for r in P.pmi_revisions(snaps).collect())
    assert revs == [("173", D(2022, 1, 7), 1, None), ("173", D(2022, 1, 7), 2, 50.0),
                    ("173", D(2022, 1, 8), 1, None), ("99999", D(2022, 1, 7), 3, None)]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        again = {(r.snapshot_id, r.pos): r.timestamp for r in P.pmi_series(snaps).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again[(1, 1)] == D(2022, 1, 7) and again[(1, 2)] == D(2022, 1, 8)


def projections_page(date, years, topics, values):
    """A made-up projections page with blank spacer elements."""
    cells = "".join(f'<div class="col-xs-1 linha-simples-dado">{v}</div>' for v in [*years, *values])
    titles = "".join(f'<div class="col-xs-8 linha-simples-titulo">{t}</div>' for t in topics)
    return (
        '<html><body><ul class="projecoes-ul-linha"> </ul>'
        f'<ul class="projecoes-ul-linha"><li>Última atualização: {date} (RAF nº 1)</li></ul>'
        f'<div class="col-xs-8 linha-simples-titulo"> </div>{titles}<div class="col-xs-1 linha-simples-dado">&nbsp;</div>{cells}'
        '<div class="col-xs-1 linha-simples-dado extra">9</div></body></html>'
    )


def test_fiscal_projections(spark):
    snaps = frame(
        spark,
        [
            snapshot(1, "fiscal_projections", projections_page("25/05/2023", ["2023", "2024"], ["A", "B"], ["1,0", "2,0", "3,0", "4,0"])),
            snapshot(2, "fiscal_projections", projections_page("25/05/2023", ["2023", "2024"], ["A", "B"], ["1,5", "2,0", "3,0", "4,0"])),
            snapshot(3, "fiscal_projections", projections_page("26/06/2023", ["2023", "2024"], ["A", "B"], ["1,0", "2,0", "3,0"])),
        ],
    )
    rows = sorted((r.snapshot_id, r.pos, r.Topics, r.year, r.value) for r in PR.fiscal_projections(snaps).collect())
    assert rows[:4] == [(1, 1, "A", 2023, "1,0"), (1, 1, "A", 2024, "2,0"), (1, 2, "B", 2023, "3,0"), (1, 2, "B", 2024, "4,0")]
    assert not any(r[0] == 3 for r in rows)
    pub = {(r.pos, r.year): r for r in PR.by_publication(snaps).collect()}
    assert pub[(1, 2023)].snapshot_id == 2 and pub[(1, 2023)].value == "1,5"
    pairs = sorted((r.snapshot_id, r.pos, r.v1, r.v2) for r in PR.deinterleave_values(snaps).collect())
    assert (3, 2, "3,0", None) in pairs
    zipped = PR.zip_topics_values(snaps).filter("snapshot_id = 3").collect()
    assert len(zipped) == 2


def file_page(body):
    return f"<html><body>{body}</body></html>"


def test_file_manifests(spark):
    base = "https://site.test/dir/page"
    snaps = frame(
        spark,
        [
            snapshot(1, "employment", file_page('<h2 class="x outstanding-title">Painel do Emprego - Março de 2023</h2>'), url=base),
            snapshot(2, "employment", file_page('<h2 class="outstanding-title">Painel - março de 2023</h2>'), url=base),
            snapshot(3, "household_debt", file_page('<a class="downloads" href="/x.xlsx">n</a><a class="btn download" href="/f/peic_link_download_202309.xlsx">y</a>'), url=base),
            snapshot(4, "proxy_rate", file_page('<a href="/wp-content/uploads/proxy-funds-rate-data.xlsx">old</a><a href="wp-content/uploads/proxy-funds-rate-data.xlsx?1">no slash</a><a href="//wp-content/uploads/proxy-funds-rate-data.xlsx?20240105">new</a>'), url=base),
            snapshot(5, "treasury", file_page("".join(f'<a class="td-download-docs-card anual" href="../d/{i}.xls">{i}</a>' for i in range(4))), url=base),
            snapshot(6, "policy_minutes", file_page('<div id="publicacao"><div><div><div><div><div><div>t</div><div><download><div><div><a href="/ata.pdf">b</a></div></div></download></div></div></div></div></div></div></div>'), url=base),
            snapshot(7, "fuel_parity", file_page('<div id="page"><article><div><div><div><div><div><div><a href="/r"><img src="img/p.png"><div><h5>PPI - 16/10/2023</h5></div></a></div></div></div></div></div></div></article></div>'), url=base),
        ],
    )
    got = {(r.source, r.snapshot_id, r.pos): (r.url, r.file_name) for r in A.asset_manifest(snaps).collect()}
    assert got[("employment", 1, 1)][1] == "202303_caged.xlsx"
    assert ("employment", 2, 1) not in got
    assert got[("household_debt", 3, 1)] == ("https://site.test/f/peic_link_download_202309.xlsx", "peic_202309.xlsx")
    assert got[("proxy_rate", 4, 1)] == ("https://site.test/wp-content/uploads/proxy-funds-rate-data.xlsx?20240105", "proxy-funds-rate-data.xlsx")
    assert got[("treasury", 5, 1)] == ("https://site.test/d/2.xls", "2.xls") and ("treasury", 5, 3) not in got
    assert got[("policy_minutes", 6, 1)] == ("https://site.test/ata.pdf", "ata.pdf")
    assert got[("fuel_parity", 7, 1)] == ("https://site.test/dir/img/p.png", "20231016_abicom.png")

    downloads = spark.createDataFrame(
        [(1, 5, "https://site.test/d/2.xls", dt.datetime(2024, 1, 1), 503, "x", None),
         (2, 5, "https://site.test/d/2.xls", dt.datetime(2024, 1, 2), 200, "x", b"abc"),
         (3, 5, "https://site.test/d/3.xls", dt.datetime(2024, 1, 2), 404, "x", None),
         (4, None, "https://site.test/d/3.xls", dt.datetime(2024, 1, 3), 200, "x", b"zz")],
        "download_id long, snapshot_id long, url string, requested_at timestamp, status int, content_type string, content binary",
    )
    assets = {(r.snapshot_id, r.pos): r for r in A.collect_assets(snaps, downloads).collect()}
    assert assets[(5, 1)].status == 200 and assets[(5, 1)].content == bytearray(b"abc")
    assert assets[(5, 2)].status == 404 and assets[(5, 2)].content is None
    assert assets[(1, 1)].download_id is None
    latest = A.latest_assets(snaps, downloads).collect()
    assert [(r.file_name, r.n_bytes) for r in latest] == [("2.xls", 3)]


def test_feeds_with_non_object_elements(spark):
    # Made-up feeds: one element of each array is not an object.
    recs = [{"Data": "2024-01-02T00:00:00", "Subsistema": "X", "SubsistemaValorUtil": float(i)} for i in range(20)]
    body = json.dumps(recs[:5] + [7] + recs[6:])
    pmi_body = json.dumps({"attr": [{"timestamp": 0, "actual": 1.0}, None, 5]})
    snaps = frame(
        spark,
        [snapshot(1, "reservoir_levels", body), snapshot(2, "pmi", pmi_body, url="https://c.test/eu/829.json")],
    )
    assert [r.norte for r in R.reservoir_levels(snaps).collect()] == [1.0]
    assert R.reservoir_records(snaps).filter("pos = 6").collect()[0].Data is None
    rows = sorted((r.pos, r.actual) for r in P.pmi_series(snaps).collect())
    assert rows == [(1, 1.0), (2, None), (3, None)]
