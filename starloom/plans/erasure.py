"""Erasing customers' personal data from a whole warehouse, history included."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import date_lit
from starloom.operators.erasure import erase_personal_data
from starloom.operators.joins import sized_broadcast
from starloom.plans.jobs import HISTORY_BASE, HISTORY_LAST
from starloom.plans.pipeline import catch_up, read, run_concurrently, run_id_for, run_initial, schema_of
from starloom.sources.store import SPAN_COL, State, TableState, Warehouse

# The tables that hold customers' personal data. Other reject logs and the fact hold keys and figures only.
TABLES = ("bronze.customers", "bronze.orders", "rejects.customers", "silver.customers", "silver.orders", "gold.customers_dim")
# Customers without an order for this long are erased unless others are named.
RETENTION_MONTHS = 24


def _erased_table(wh: Warehouse, table: str, ts: TableState, customers: DataFrame, folder: str) -> TableState:
    """A table whose pieces with rows of the customers are written anew; the other pieces stay."""
    schema = schema_of(table)
    if ts.span:
        schema = T.StructType([*schema.fields, T.StructField(SPAN_COL, T.LongType())])
    chosen = sized_broadcast(customers)
    anew = {}
    for n, segment in enumerate([*ts.current, *ts.closed]):
        rows = wh.read_segments([segment], schema)
        if rows.select(F.upper("customer_id").alias("customer_id")).join(chosen, "customer_id", "left_semi").isEmpty():
            continue
        name = segment.partition("#")[0].rsplit("/", 1)[1]  # reject logs are found again by their run date
        anew[segment] = wh.write(erase_personal_data(rows, customers), f"{folder}/{table.replace('.', '/')}/{n}/{name}",
                                 [SPAN_COL] if ts.span else None)
    return replace(ts.unchanged(), current=[anew.get(s, s) for s in ts.current], closed=[anew.get(s, s) for s in ts.closed],
                   ended=[(anew.get(s, s), before, rows) for s, before, rows in ts.ended])


def erase_customers(wh: Warehouse, state: State, customers: DataFrame) -> State:
    """The state in which no table holds the customers' personal data, closed versions included.

    ``customers`` has a column customer_id, matched regardless of case; ids not
    on file change nothing. Rows, keys, dates, amounts and countries stay. The
    state remembers the ids, so later loads erase what the sources still hold.
    A stopped erasure is done again into the same folders. Customers erased
    before stay erased, and erasing them again gives the same state.
    """
    spark, before = wh.spark, state.meta.get("erased")
    ids = customers.select(F.upper("customer_id").alias("customer_id")).where("customer_id is not null").distinct()
    if before:
        earlier = spark.read.parquet(before)
        ids = ids.join(earlier, "customer_id", "left_anti")
    count, mark = ids.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(customer_id))")).first()
    if not count:
        return state
    run_id = run_id_for("erasure", dt.date.fromisoformat(state.meta["as_of"]), state.run_id, count, mark)
    done = wh.committed(run_id)
    if done is not None:
        return done
    # kept beside the runs, as a rebuilt warehouse needs the ids too
    path = wh.write(ids.unionByName(earlier) if before else ids, f"{wh.root}/erased/{run_id}")
    every = spark.read.schema("customer_id string").parquet(path)
    tables = run_concurrently({
        t: (lambda t=t: _erased_table(wh, t, state.tables[t], every, wh.run_dir(run_id))) for t in TABLES if t in state.tables})
    meta = {**state.meta, "kind": "erasure", "prev": state.run_id, "erased": path}
    return wh.commit(state.with_tables(run_id, meta, tables))


def files_before_erasure(wh: Warehouse, state: State) -> DataFrame:
    """Stored files of customers and orders that a state doesn't use: path, modificationTime.

    After an erasure they are what may still hold the old values, as earlier
    loads, work tables or replaced pieces. Nothing reads them once the
    warehouse has moved to the state; delete them to complete the erasure.
    """
    used = [s.replace("#", "/_class=") for t in TABLES for s in state.tables[t].current + state.tables[t].closed]
    files = (wh.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(f"{wh.root}/runs-*").select("path", "modificationTime"))
    stale = F.col("path").rlike("/(customers|orders|customers_dim)/")
    for folder in used:
        stale = stale & ~F.col("path").contains(f"{folder}/")
    return files.where(stale)


def _inactive(wh: Warehouse, state: State, day: dt.date) -> DataFrame:
    """Customers on file without an order in the last RETENTION_MONTHS before a day."""
    since = F.add_months(date_lit(day), -RETENTION_MONTHS)
    ordering = read(wh, state, "silver.orders", "current").where(F.col("order_date") >= since)
    return (read(wh, state, "silver.customers", "current").select(F.upper("customer_id").alias("customer_id"))
            .join(ordering.select(F.upper("customer_id").alias("customer_id")), "customer_id", "left_anti"))


def customer_data_erasure(spark: SparkSession, source_dir: str, as_of0: dt.date = HISTORY_BASE, first: dt.date | None = None,
                          last: dt.date = HISTORY_LAST, erase_ids: Collection[str] | None = None) -> DataFrame:
    """Erase customers' personal data after a catch-up; returns every customer dimension version.

    Without ``erase_ids``, the customers without an order in the last two years are erased.
    """
    wh = Warehouse.for_sources(spark, source_dir)
    state = catch_up(wh, run_initial(wh, source_dir, as_of0), source_dir, first or as_of0 + dt.timedelta(days=1), last)
    customers = (_inactive(wh, state, last) if erase_ids is None
                 else spark.createDataFrame([(i,) for i in erase_ids], "customer_id string"))
    return read(wh, erase_customers(wh, state, customers), "gold.customers_dim")
