"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

SOURCE_VIEWS = ("src_orders", "src_order_details", "src_customers", "src_products",
                "src_suppliers", "src_employees", "src_shippers", "src_categories")


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _canon(v: object) -> object:
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("d", str(Decimal(v)))
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return ("s", str(v))


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows under the same column names."""
    spark_rows = df.collect()
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    if list(df.columns) != names:
        return False, f"columns differ: spark={df.columns} duckdb={names}"
    a = Counter(tuple(_canon(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_canon(v) for v in r) for r in duck_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"rows differ: spark={len(spark_rows)} duckdb={len(duck_rows)}; "
                   f"only spark {only_a}; only duckdb {only_b}")
