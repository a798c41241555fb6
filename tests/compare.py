"""Row comparison helpers for Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("response_files", "report_files", "outbound_messages", "store_requests", "folder_settings",
          "folder_listing", "handled_files")


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return norm_rows(tuple(r) for r in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return norm_rows(con.sql(sql).fetchall())
