"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duckdb_rows(folder: str, sql: str, tables=("order_lines", "order_file_lines", "order_messages")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.9g}")
    if isinstance(v, int):
        return ("n", str(Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("s", str(v))


def canon(rows, drop=()):
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(norm(d[k]) for k in d if k not in drop))
    return sorted(out, key=repr)


def assert_same(spark_df, folder: str, sql: str, drop=()):
    cols, rows = duckdb_rows(folder, sql)
    assert [c for c in spark_df.columns if c not in drop] == [c for c in cols if c not in drop], (
        spark_df.columns,
        cols,
    )
    got = canon(spark_df.collect(), drop)
    want = canon([dict(zip(cols, r)) for r in rows], drop)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
