"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

LANDING_TABLES = ("quote_lines", "statement_lines", "workbook_files", "ticker_companies")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x))) for x in row)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b or str(a) == str(b)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """Assert that the Spark DataFrame and the DuckDB query give the same rows and columns."""
    got_pd = spark_df.toPandas()
    want_pd = duck(sql, data_dir)
    assert list(got_pd.columns) == list(want_pd.columns), (list(got_pd.columns), list(want_pd.columns))
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_pd.itertuples(index=False, name=None)]
        want = [tuple(_norm(v) for v in r) for r in want_pd.itertuples(index=False, name=None)]
    else:
        got, want = rows(got_pd), rows(want_pd)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, bad[:3]
