"""Helpers to compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

from berth.sources.tables import EVENT_TABLE, SNAPSHOT_COLUMNS

TABLES = [EVENT_TABLE, *SNAPSHOT_COLUMNS]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def spark_rows(df) -> list:
    return rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list, list]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, rows(cur.fetchall())
