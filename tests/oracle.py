"""Compare a job's result with its expected-result SQL run by DuckDB over the same tables.

Values are normalised before comparing: floats rounded to 6 significant digits after
the decimal scale of the value, timestamps to UTC, arrays and maps to sorted text, and
rows compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "marketlens" / "plans" / "sql"
TABLES = (
    "landed_payloads",
    "price_history",
    "market_snapshot",
    "macro_observations",
    "series_registry",
    "series_catalog",
    "daily_bars",
    "asset_pairs",
    "exchange_listings",
    "policy_pages",
    "request_log",
    "sentiment_lexicon",
)


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        suffix = "/*.parquet" if Path(f"{tables_dir}/{t}.parquet").is_dir() else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet{suffix}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.9g}") if abs(v) >= 1e-300 else 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return repr(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return repr([norm(x) for x in v])
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b
