"""History files, feed formats, layouts, averages and first publications, on made-up rows."""

import datetime as dt
import json
import time

from pages import frame, open_interest_page, snapshot

from safra.operators import dom
from safra.plans import history_files, open_interest, pmi, projections, reservoir
from safra.sources.history import PROJECTION_FILE, RESERVOIR_FILE

D = dt.date
RESERVOIR = [
    ("01/01/2024;1%;2%;3%;4%", "unreadable"),  # no header yet
    (";sudeste/centro-oeste;sul;nordeste;norte", "header"),
    ("02/01/2024;10%;20%;30%;40%\r", "replaced"),
    ("31/02/2024;1%;2%;3%;4%", "unreadable"),
    ("  ", "blank"),
    ("01/01/2024; 5% ;;x;", "kept"),
    ("02/01/2024;11%", "kept"),
    ("03/01/2024;1%;2%;3%;4%;5%", "unreadable"),
]
PROJECTIONS = [
    ("Data;Topics;2023;2024", "header"),
    ('2023-05-01;"PIB; real";1,5;2,5', "kept"),
    ("2023-05-01;Juros;1;2", "replaced"),
    ("2023-13-40;PIB;1,0;2,0", "unreadable"),
    ("Data;Topics;2024;2025", "header"),
    ("2023-05-01;Juros;7;8", "kept"),
]


def history(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows + rows[:2], "file_name string, line_no long, line string")


def test_clean_history_files(spark, tmp_path):
    lines = history(spark, {RESERVOIR_FILE: [x for x, _ in RESERVOIR], PROJECTION_FILE: [x for x, _ in PROJECTIONS]})
    judged = history_files.judged(lines)
    found = {(r.file_name, r.line_no): (r.verdict, r.replaced_by) for r in judged.collect()}
    replaced = {(RESERVOIR_FILE, 3): 7, (PROJECTION_FILE, 3): 6}
    expected = {(f, n): (v, replaced.get((f, n))) for f, x in ((RESERVOIR_FILE, RESERVOIR), (PROJECTION_FILE, PROJECTIONS)) for n, (_, v) in enumerate(x, 1)}
    assert found == expected
    text = []
    for turn in "ab":
        history_files.write_clean(judged, f"{tmp_path}/{turn}")
        lines = history_files.read_files(spark, f"{tmp_path}/{turn}")
        text.append([(r.file_name, r.line) for r in lines.orderBy("file_name", "line_no").collect()])
        judged = history_files.judged(lines)
        assert {r.verdict for r in judged.collect()} == {"header", "kept"}
    assert text[0] == text[1]
    assert [x for f, x in text[0] if f == RESERVOIR_FILE] == [RESERVOIR[1][0], "01/01/2024;5%;;x;", "02/01/2024;11%;;;"]
    assert [x for f, x in text[0] if f == PROJECTION_FILE] == ["Data;Topics;2023;2024;2025", '2023-05-01;"PIB; real";1,5;2,5;', "2023-05-01;Juros;;7;8"]


def test_clean_empty_history(spark, tmp_path):
    judged = history_files.judged(history(spark, {RESERVOIR_FILE: ["x"]}).limit(0))
    assert judged.collect() == []
    history_files.write_clean(judged, f"{tmp_path}/none")


def test_feeds_with_text_after_the_json_give_no_rows(spark):
    levels, series = json.dumps([{"Data": "2024-01-01"}]), json.dumps({"attr": [{"timestamp": 0, "actual": 1.5}]})
    url = "https://site.test/events_charts/eu/829.json"
    rows = [snapshot(n, s, body, url=url) for n, (s, body) in enumerate(
        [("reservoir_levels", levels), ("reservoir_levels", levels + " x"), ("reservoir_levels", levels + levels), ("pmi", series), ("pmi", series + ", 1")]
    )]
    assert [r.snapshot_id for r in reservoir.reservoir_records(frame(spark, rows)).collect()] == [0]
    assert [r.snapshot_id for r in pmi.pmi_series(frame(spark, rows)).collect()] == [3]


def test_history_lines_without_a_date_keep_their_fields(spark, tmp_path):
    rows = spark.createDataFrame([(None, "PIB", 2023, "1,0", 1), (None, "PIB", 2024, "2,0", 1)], "Data date, Topics string, year int, value string, line_no long")
    projections.write_history_csv(rows, f"{tmp_path}/history")
    assert [r.value for r in spark.read.text(f"{tmp_path}/history").collect()] == ["Data;Topics;2023;2024", ";PIB;1,0;2,0"]


def table_rows(labels, buy):
    return [([label, str(buy + n), "", str(2 * buy), ""], False) for n, label in enumerate(labels)]


def test_open_interest_averages_and_layouts(spark):
    labels = [f"row {n}" for n in range(9)]
    other = [*labels[:8], "new row"]
    days = {"30/05/2024": (labels, 100), "31/05/2024": (labels, 200), "03/06/2024": (other, 300), "04/06/2024": (labels, 400)}
    rows = frame(spark, [snapshot(n, "open_interest", open_interest_page(day, table_rows(*x))) for n, (day, x) in enumerate(days.items())])
    periods = {(r.first_data, r.last_data, r.n_publications) for r in open_interest.layouts(rows).collect()}
    assert periods == {(D(2024, 5, 30), D(2024, 5, 31), 2), (D(2024, 6, 3), D(2024, 6, 3), 1), (D(2024, 6, 4), D(2024, 6, 4), 1)}
    people = [r for r in open_interest.open_interest_by_publication(rows).collect() if r.participante != "Total"]
    groups = {
        "month_participant": lambda r: (r.data.replace(day=1), r.participante),
        "month": lambda r: (r.data.replace(day=1), None),
        "participant": lambda r: (None, r.participante),
        "all": lambda r: (None, None),
    }
    expected = {}
    for level, key in groups.items():
        for k in {key(r) for r in people}:
            mine = [r for r in people if key(r) == k]
            n = len({r.data for r in mine})
            expected[(level, *k)] = (n, sum(r.Compra for r in mine) / n, sum(r.Venda for r in mine) / n)
    found = {(r.level, r.month, r.participante): (r.n_publications, r.Compra, r.Venda) for r in open_interest.averages(rows).collect()}
    assert found == expected and open_interest.averages(rows.limit(0)).collect() == []


def test_nested_tags_parse_in_linear_time():
    start = time.monotonic()
    for text in ("<div>" * 20_000, "<ul><li>" * 12_000):
        dom.parse(text)
    assert time.monotonic() - start < 10
