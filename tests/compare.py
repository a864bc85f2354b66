"""Helpers to compare Spark results with DuckDB statements as multisets of rows."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("snapshots", "downloads", "history_lines", "targets", "cell_patches")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(root, sql, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
