"""Shared test helpers: data folders and comparison against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = (
    "site_loc job_param batch_log spare_part part_master onhand_detail onhand_master "
    "override_view transit_feed load_lines person_feed user_master user_part supply_doc part_factors planning_doc"
).split()


def sf_dir(name: str) -> str:
    """Folder of one data size, e.g. ``sf0.001`` or ``odd``."""
    return os.path.join(DATA_ROOT, name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def sql_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(data_dir)
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return normalize_rows(rel.fetchall())


def spark_rows(df) -> list[tuple]:
    return normalize_rows([tuple(r) for r in df.collect()])


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    """The query's rows equal the SQL's rows as a multiset; returns the row count."""
    got = spark_rows(df)
    want = sql_rows(data_dir, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
    return len(got)
