"""Helpers for comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("bronze_reports", "report_pages", "drug_synonyms", "monitored_drugs", "positive_controls")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, cols=None) -> list[tuple]:
    out = []
    for r in rows:
        vals = [r[c] for c in cols] if cols is not None and hasattr(r, "asDict") else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    cols, drows = duck_rows(folder, sql)
    srows = spark_df.select(*cols).collect()
    a, b = normalized(srows, cols), normalized(drows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows\n only spark: {only_s}\n only duckdb: {only_d}"
