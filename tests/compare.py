"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

def sf_dir(name: str) -> str:
    """A data set folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


TABLES = (
    "portfolio", "ref_code", "batch", "account", "phone_call", "payment_plan", "agency_assignment",
    "payment_transaction", "payment_allocation", "dialer_call", "dial_list", "interaction",
    "contact", "phone", "email", "task",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, fold: bool):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int)) and not isinstance(v, bool):
        return Decimal(v).normalize() if isinstance(v, Decimal) else Decimal(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, str) and fold:
        return v.rstrip(" ").lower()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, fold)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, fold) for x in v)
    return v


def normalise(rows, columns, folded=()):
    out = []
    for r in rows:
        out.append(tuple(_norm(v, c in folded) for v, c in zip(r, columns)))
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols


def diff(spark_df, con, sql, folded=()):
    """Return a description of the differences, or '' when the two results agree as multisets."""
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(normalise(s_rows, s_cols, folded))
    b = Counter(normalise(d_rows, d_cols, folded))
    if a == b:
        return ""
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{sum((a - b).values())} rows only in spark, e.g. {only_s}; {sum((b - a).values())} only in sql, e.g. {only_d}"
