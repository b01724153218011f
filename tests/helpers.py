"""Helpers shared by the tests: test-data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starmart.schemas import SOURCE_TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalise_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, folder: str, sql: str) -> None:
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise_rows(df.collect())
    want = normalise_rows(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark  {g}\n duckdb {w}"
