"""Writers: keyed overwrite, idempotent append, CSV round trips through the readers."""

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pages import frame, open_interest_page, snapshot
from safra.plans import open_interest as OI
from safra.plans import projections as PR
from safra.plans import reservoir as R
from safra.sources import history as H
from safra.sources import sinks
from safra.sources import snapshots as S


def fresh(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def test_keyed_overwrite_replaces_only_present_keys(spark, scratch):
    path = fresh(scratch, "keyed")
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "code string, v int")
    sinks.write_keyed(first, path, "code", fmt="parquet")
    sinks.write_keyed(spark.createDataFrame([("a", 9)], "code string, v int"), path, "code", fmt="parquet")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("code", "v").collect())
    assert got == [("a", 9), ("b", 3)]


def test_append_history_keys_make_it_idempotent(spark, scratch):
    path = fresh(scratch, "hist")
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k int, v string")
    sinks.append_history(rows, path, keys=["k"])
    sinks.append_history(rows, path, keys=["k"])
    assert spark.read.parquet(path).count() == 3
    sinks.append_history(rows, path)
    assert spark.read.parquet(path).count() == 6


def _as_lines(spark, path, file_name):
    text = spark.read.text(path).collect()
    return spark.createDataFrame(
        [(file_name, i + 1, r.value) for i, r in enumerate(text)], "file_name string, line_no long, line string"
    )


def test_reservoir_history_csv_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 45.12, None, 3.0, 12.5, 2, None), (dt.date(2024, 1, 1), 1.0, 2.0, 3.0, 4.0, None, 7)],
        "data date, sudeste_centro_oeste double, sul double, nordeste double, norte double, line_no long, snapshot_id long",
    )
    path = fresh(scratch, "res-csv")
    R.write_history_csv(rows, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == [R.CSV_HEADER, "02/01/2024;45.12%;;3.00%;12.50%", "01/01/2024;1.00%;2.00%;3.00%;4.00%"]
    back = H.read_reservoir_history(_as_lines(spark, path, H.RESERVOIR_FILE)).orderBy("line_no").collect()
    assert [(r.data, r.sudeste_centro_oeste, r.sul, r.norte) for r in back] == [
        (dt.date(2024, 1, 2), 45.12, None, 12.5),
        (dt.date(2024, 1, 1), 1.0, 2.0, 4.0),
    ]


def test_projection_history_csv_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [(dt.date(2023, 5, 25), "PIB; real", 2023, "1,0", 10, None), (dt.date(2023, 5, 25), "PIB; real", 2024, "2,0", 10, None),
         (dt.date(2023, 6, 25), 'Say "x"', 2024, "-0,5", None, 5)],
        "Data date, Topics string, year int, value string, line_no long, snapshot_id long",
    )
    path = fresh(scratch, "proj-csv")
    PR.write_history_csv(rows, path)
    back = H.read_projection_history(_as_lines(spark, path, H.PROJECTION_FILE))
    got = sorted((r.Data, r.Topics, r.year, r.value) for r in back.collect())
    want = sorted((r.Data, r.Topics, r.year, r.value) for r in rows.collect())
    assert got == want


def test_projection_history_csv_keeps_repeated_lines(spark, scratch):
    day = dt.date(2023, 5, 25)
    stored = [(day, "PIB", 2023, v, n, None, None) for n, v in ((2, "1,0"), (3, "1,0"), (5, "0,9"))]
    new = [(dt.date(2023, 6, 25), "PIB", 2023, v, None, 7, p) for p, v in ((1, "1,1"), (2, "1,2"))]
    rows = spark.createDataFrame([*stored, *new], "Data date, Topics string, year int, value string, line_no long, snapshot_id long, pos int")
    path = fresh(scratch, "proj-csv")
    PR.write_history_csv(rows, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines[:4] == ["Data;Topics;2023", "2023-05-25;PIB;1,0", "2023-05-25;PIB;1,0", "2023-05-25;PIB;0,9"]
    assert sorted(lines[4:]) == ["2023-06-25;PIB;1,1", "2023-06-25;PIB;1,2"]


def test_open_interest_csv_per_snapshot(spark, scratch):
    rows = [([f"P{i}", str(i), "", str(2 * i), ""], False) for i in range(1, 10)]
    snaps = frame(spark, [snapshot(7, "open_interest", open_interest_page("02/01/2024", rows))])
    path = fresh(scratch, "oi-csv")
    OI.write_csv_per_snapshot(OI.csv_export(snaps), path)
    lines = Path(path, "contratos_aberto_dolar_7.csv").read_text().splitlines()
    assert lines[0] == "2024-01-02;Compra;Venda" and lines[-1] == "Total;32;64"


def test_landing_dedupes_and_quarantines(spark, scratch):
    snaps = frame(
        spark,
        [snapshot(1, "x", "ok"), snapshot(1, "x", "ok"), snapshot(2, "x", None, status=None, error="timeout"),
         snapshot(3, "x", "short", error="incomplete read"), snapshot(4, "x", "", status=200)],
    )
    snaps = sinks.store(snaps, fresh(scratch, "fetched"))
    table, quarantine = fresh(scratch, "landed"), fresh(scratch, "quarantine")
    S.land_snapshots(snaps, table, quarantine)
    assert sorted(r.snapshot_id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4]
    reasons = {r.snapshot_id: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons == {2: "no_response", 3: "incomplete", 4: "empty"}
    assert "source" in spark.read.parquet(table).columns
    assert spark.read.parquet(table).filter(F.col("source") == "x").count() == 4


def test_named_files_are_replaced_and_others_left(spark, scratch):
    path = fresh(scratch, "named")
    schema = "file_name string, line_no int, line string"
    sinks.write_line_files(spark.createDataFrame([("a.csv", 2, "x"), ("a.csv", 1, "h"), ("b.csv", 1, "h")], schema), path)
    kept = Path(path, "b.csv").stat().st_mtime_ns
    sinks.write_line_files(spark.createDataFrame([("a.csv", 1, "é"), ("b.csv", 1, "h")], schema), path)
    assert Path(path, "a.csv").read_text() == "é\n" and Path(path, "b.csv").read_text() == "h\n"
    assert Path(path, "b.csv").stat().st_mtime_ns == kept
    assert {f.name for f in Path(path).iterdir()} == {"a.csv", "b.csv"}


def test_stored_table_that_cannot_be_read_is_not_taken_for_a_missing_one(spark, scratch):
    path = Path(fresh(scratch, "broken"))
    assert sinks.read_stored(spark, str(path)) is None
    path.mkdir()
    with pytest.raises(AnalysisException):
        sinks.read_stored(spark, str(path))
