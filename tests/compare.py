"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("trades", "trade_changes", "users", "account_groups", "instruments", "live_rates",
          "fx_rates", "account_mappings", "hist_daily_pnl", "hist_account_pnl")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 2)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both hold the same multiset of rows (floats compared with tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return f"row {i} col {j}: {u!r} != {v!r}\n  spark={x}\n  duck ={y}"
            elif isinstance(u, float) or isinstance(v, float):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} != {v!r}\n  spark={x}\n  duck ={y}"
            elif u != v:
                return f"row {i} col {j}: {u!r} != {v!r}\n  spark={x}\n  duck ={y}"
    return None
