"""Helpers comparing a job's result with its DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str):
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def job_sql_pairs(module):
    """``(name, job, sql)`` for every ``NAME_SQL`` constant with a job ``name`` in ``module``."""
    out = []
    for attr in dir(module):
        if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
            name = attr.removesuffix("_SQL").lower()
            out.append((name, getattr(module, name), getattr(module, attr)))
    return out


def diff(got, want, limit=5):
    return {"missing": list((want - got).items())[:limit], "extra": list((got - want).items())[:limit]}
