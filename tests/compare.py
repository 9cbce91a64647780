"""Result comparison helpers: multisets of rows with float tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["conn_log", "holdout_log", "conn_ports", "holdout_ports", "conn_lines", "nn_layers", "nb_counts"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(sql: str, data_dir: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def close(a, b, tol=1e-7):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4) if isinstance(v, float) else v)) for v in row)


def same_rows(got, want, tol=1e-7):
    """Whether two row lists are equal as multisets, floats within ``tol``."""
    if len(got) != len(want):
        return False, f"{len(got)} rows, expected {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for i, (x, y) in enumerate(zip(g, w)):
        if not close(x, y, tol):
            return False, f"row {i}: {x} != {y}"
    return True, ""
