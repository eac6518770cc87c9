"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("shop_products", "shop_customers", "shop_orders", "shop_order_lines", "order_feed",
          "line_feed", "customer_feed", "ingest_ledger")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canon(v):
    """A comparable, hashable form of a value: instants as epoch microseconds."""
    if isinstance(v, dt.datetime):
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", int(v)) if v == int(v) else ("n", float(v))
    if isinstance(v, float) and v == int(v):
        return ("n", int(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", v)
    return (type(v).__name__, v)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    got, want = rows_of(df), sql_rows(con, sql)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"differs: spark-only {extra}, sql-only {missing}")
