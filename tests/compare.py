"""Compare a Spark result with a DuckDB reference over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pandas as pd

TABLES = ("chain_blocks", "market_conditions", "trades", "raw_logs", "token_map", "market_liquidity",
          "log_cursors", "indexer_runs", "catalog_market_pages", "catalog_event_pages", "subgraph_responses",
          "catalog_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_of_spark(spark_df)
    if got == expected:
        return None
    missing = [r for r in expected if r not in set(got)][:limit]
    extra = [r for r in got if r not in set(expected)][:limit]
    return f"rows spark={len(got)} sql={len(expected)}; only in sql: {missing}; only in spark: {extra}"
