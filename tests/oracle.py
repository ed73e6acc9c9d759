"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("change_lines", "cdc_log", "ingest_runs")
JSON_COLUMNS = {"sort_keys", "source_metadata", "payload", "update_description", "raw_json"}


def duck(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(col: str, v):
    if v is None:
        return (0, "")
    if col in JSON_COLUMNS and isinstance(v, str):
        try:
            return (1, json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False))
        except ValueError:
            return (1, v)
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (3, round(v, 9))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, json.dumps([_norm(col, x) for x in v]))
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return (3, round(float(v), 9))
    except ImportError:
        pass
    return (6, str(v))


def canon(cols, rows):
    return sorted(tuple(_norm(c, v) for c, v in zip(cols, r)) for r in rows)


def spark_rows(df):
    """Rows of ``df`` through Arrow (``toPandas`` cannot hold year 9999)."""
    table = df.toArrow()
    names = table.column_names
    data = table.to_pylist()
    return names, [tuple(r[n] for n in names) for r in data]


def assert_matches(df, sql: str, root: str, ordered: bool = False):
    cols, got = spark_rows(df)
    dcols, want = duck(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    if ordered:
        g = [tuple(_norm(c, v) for c, v in zip(cols, r)) for r in got]
        w = [tuple(_norm(c, v) for c, v in zip(cols, r)) for r in want]
    else:
        g, w = canon(cols, got), canon(cols, want)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from DuckDB"
    for a, b in zip(g, w):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
