"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW_TABLES = ["topic_msgs", "log_posts", "binlog_entries", "sale_detail_daycount"]


def normalize(value):
    """Comparable form of a value: floats to 6 decimals, times as text, maps sorted."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(p, tuple) and len(p) == 2 for p in value):
            return tuple(sorted((k, normalize(v)) for k, v in value))
        return tuple(normalize(v) for v in value)
    return value


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables as views (session zone UTC)."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(normalize(r[c]) for c in cols) for r in (x.asDict(recursive=True) for x in df.collect())]
    return cols, rows


def sql_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    assert set(names) == set(cols), f"columns differ: {names} vs {cols}"
    return [tuple(normalize(dict(zip(names, r))[c]) for c in cols) for r in rel.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = sorted(actual, key=repr)
    b = sorted(expected, key=repr)
    if a != b:
        only_a = [x for x in a if x not in b][:5]
        only_b = [x for x in b if x not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only actual {only_a}; only expected {only_b}")
