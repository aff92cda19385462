"""Comparing Spark results with reference SQL run in DuckDB, or with plain Python rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from candlewick.plans import reference_sql

TABLES = ("trade_records", "venue_frames", "replay_lines", "watch_symbols", "candle_updates",
          "anomaly_updates", "change_receipts", "commit_log")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def reference(data_dir: str, name: str) -> list[tuple]:
    return duck_rows(data_dir, reference_sql.all_queries()[name])


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or lists when ``ordered``), doubles to a relative 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), (x, y)
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
