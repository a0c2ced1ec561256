"""Result comparison for tests: order-free, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(data_dir: str, sql: str, tables: list[str], columns=None):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def close(a, b, rel=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
            continue
        if isinstance(x, tuple) and isinstance(y, tuple) and close(list(x), list(y), rel):
            continue
        return False
    return True


def assert_same(left, right):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    bad = [(x, y) for x, y in zip(left, right) if not close(list(x), list(y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
