"""Compare a Spark result with the same question asked of DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "feed_registry",
    "feed_seed",
    "fetch_attempts",
    "audit_log",
    "landed_files",
    "deal_changes",
    "fund_snapshots",
    "crm_record_types",
    "crm_accounts",
    "crm_contacts",
    "advisor_vehicle",
    "advisor_overall",
    "feed_responses",
    "holding_history",
    "holding_batch",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # The statements convert to UTC themselves; another session zone must not change results.
    con.execute(f"SET TimeZone = '{os.environ.get('ORACLE_TZ', 'UTC')}'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*[f"`{c}`" for c in columns]).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
