"""A warehouse kept up to date from day to day, over tiny made-up extracts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from starloom.plans import  operations, pipeline
from starloom.plans.bronze import LATE_TABLES
from starloom.sources.schemas import ENTITIES
from starloom.sources.store import Warehouse
from tiny_sources import D, base_tables, customer, line, order, write_sources

START = D(2024, 5, 15)


def rows(wh, state, table, part="all", drop=()):
    df = pipeline.read(wh, state, table, part)
    return sorted(map(repr, df.drop(*drop).collect()))


def runs(wh, kind):
    return [r for r in os.listdir(os.path.dirname(wh.run_dir("x"))) if r.startswith(kind)]


def write_late(spark, folder, tables):
    """Late rows: the columns of the entity, then the day the row arrived."""
    for name, table in LATE_TABLES.items():
        schema = T.StructType([*ENTITIES[name].schema.fields, T.StructField("arrival_date", T.DateType())])
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{table}.parquet"))


def test_a_new_process_loads_only_the_new_day(spark, scratch_dir):
    tables = base_tables()
    source = write_sources(spark, scratch_dir / "the sources", tables)
    root = str(scratch_dir / "a warehouse")  # with a space in its path
    first = operations.first_load(Warehouse(spark, root), source, START)
    tables["orders"].append(order(20, order_date=START))
    tables["order_details"].append(line(20, 10, qty=4))
    tables["customers"].append(customer("ALFKI", phone="(1) 99.99", last_update=START))
    write_sources(spark, scratch_dir / "the sources", tables)

    wh = Warehouse(spark, root)
    assert operations.first_load(wh, source, START).run_id == first.run_id  # loaded already
    state = operations.load_until(wh, source, D(2024, 5, 16))
    assert len(runs(wh, "initial")) == 1 and len(runs(wh, "daily")) == 1
    fact = pipeline.read(wh, state, "gold.orders_fact")
    assert fact.where("order_id = 20 and is_valid").count() == 1
    assert Warehouse(spark, root).head.run_id == state.run_id
    assert operations.load_until(wh, source, D(2024, 5, 16)).run_id == state.run_id

    # the customer's orders got new versions, and no stored piece was written again
    before, after = (s.tables["gold.orders_fact"] for s in (first, state))
    assert after.current[: len(before.current)] == before.current and len(after.ended) == 1
    live = pipeline.read(wh, state, "gold.orders_fact", "current")
    assert live.count() == live.select("order_id", "source_product_id").distinct().count() == fact.where("is_valid").count()
    assert fact.where("order_id = 1 and not is_valid").count() == 1


def test_an_empty_warehouse_takes_no_daily_load(spark, scratch_dir):
    with pytest.raises(ValueError):
        operations.load_until(Warehouse(spark, str(scratch_dir)), "nowhere", START)


def test_two_processes_cannot_both_move_the_warehouse(spark, scratch_dir):
    one, other = Warehouse(spark, str(scratch_dir)), Warehouse(spark, str(scratch_dir))
    one.move(run="a")
    with pytest.raises(RuntimeError):
        other.move(run="b")
    other.refresh()
    other.move(run="b")
    assert Warehouse(spark, str(scratch_dir)).present == {"run": "b"}


def test_taken_back_days_load_again_from_corrected_sources(spark, scratch_dir):
    tables = base_tables()
    tables["orders"].append(order(30, order_date=D(2024, 5, 16), freight="1.00"))
    source = write_sources(spark, scratch_dir / "src", tables)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    operations.first_load(wh, source, START)
    day1 = operations.load_until(wh, source, D(2024, 5, 16))
    operations.load_until(wh, source, D(2024, 5, 17))
    assert pipeline.read(wh, wh.head, "silver.orders").where("order_id = 30").count() == 1
    for _ in range(2):
        assert operations.roll_back(wh, D(2024, 5, 16)).run_id == day1.run_id == wh.head.run_id
    assert pipeline.read(wh, wh.head, "silver.orders").where("order_id = 30").count() == 0
    tables["orders"][-1] = order(30, order_date=D(2024, 5, 16), freight="2.00")
    write_sources(spark, scratch_dir / "src", tables)
    state = operations.load_until(wh, source, D(2024, 5, 17))
    assert str(pipeline.read(wh, state, "silver.orders").where("order_id = 30").first().freight) == "2.00"
    assert operations.roll_back(wh, D(2020, 1, 1)).meta["kind"] == "initial"


def test_a_warehouse_writes_its_folders_side_by_side(spark, scratch_dir):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    for given, expected in (("0", "32"), ("5", "5")):  # a setting of the user's own stays
        spark.conf.set(name, given)
        Warehouse(spark, str(scratch_dir))
        assert spark.conf.get(name) == expected
    spark.conf.unset(name)


def test_a_load_reads_only_the_order_ranges_of_its_batch(spark, scratch_dir, monkeypatch):
    tables = base_tables()
    tables["orders"] += [order(i) for i in range(100, 130)] + [order(129, order_date=START, freight="9.00")]
    tables["order_details"] += [line(i, 10) for i in range(100, 130)]
    source = write_sources(spark, scratch_dir / "src", tables)
    whole = Warehouse(spark, str(scratch_dir / "whole"))
    plain = pipeline.run_daily(whole, pipeline.run_initial(whole, source, START), source, D(2024, 5, 16))
    monkeypatch.setattr(pipeline, "SPAN_ROWS", 4)
    wh = Warehouse(spark, str(scratch_dir / "ranged"))
    base = pipeline.run_initial(wh, source, START)
    ts = base.tables["silver.orders"]
    batch = spark.createDataFrame([(129,)], "order_id long")
    near = pipeline._live_near(wh, "silver.orders", ts, batch)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_span" in plan or "PartitionFilters: [_span" in plan, plan
    assert 0 < near.count() < 12 and ts.span < 129
    state = pipeline.run_daily(wh, base, source, D(2024, 5, 16))
    for table in ("silver.orders", "silver.order_details", "gold.orders_fact"):
        assert rows(wh, state, table, drop=["dwh_order_key"]) == rows(whole, plain, table, drop=["dwh_order_key"]), table


def test_a_daily_load_compares_only_the_customers_it_touches(spark, scratch_dir, monkeypatch):
    tables = base_tables()
    tables["customers"].append(customer("ALFKI", phone="(1) 99.99", last_update=D(2024, 5, 15)))
    source = write_sources(spark, scratch_dir / "src", tables)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    base = pipeline.run_initial(wh, source, D(2024, 5, 14))
    compared, plain = {}, pipeline.scd2_on_change

    def counting(live, rebuilt, key, *more):
        compared[key] = (live.count(), rebuilt.count())
        return plain(live, rebuilt, key, *more)

    monkeypatch.setattr(pipeline, "scd2_on_change", counting)
    state = pipeline.run_daily(wh, base, source, D(2024, 5, 16))
    assert compared[("customer_id",)] == (1, 1)
    assert pipeline.read(wh, state, "gold.customers_dim", "current").count() == 2


def test_a_first_load_stores_the_fact_once(spark, scratch_dir, monkeypatch):
    source = write_sources(spark, scratch_dir / "src", base_tables())
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    stored, plain = [], Warehouse.write

    def noting(self, df, path, *more):
        stored.extend([path] if "revenue" in df.columns else [])
        return plain(self, df, path, *more)

    monkeypatch.setattr(Warehouse, "write", noting)
    state = pipeline.run_initial(wh, source, START)
    assert stored == state.tables["gold.orders_fact"].current
    fact = pipeline.read(wh, state, "gold.orders_fact").orderBy("order_id", "source_product_id").collect()
    assert [r.dwh_order_key for r in fact] == list(range(1, len(fact) + 1)) and len(fact) > 3


def test_late_rows_end_up_as_a_full_load_has_them(spark, scratch_dir):
    late_day = D(2024, 5, 17)
    tables = base_tables()
    tables["customers"].append(customer("ALFKI", phone="(1) new", last_update=D(2024, 5, 14)))
    late = {
        "customers": [
            (*customer("ZZZZZ", last_update=D(2024, 5, 1)), D(2024, 5, 16)),                  # order 5 names this customer
            (*customer("ALFKI", phone="(1) old", last_update=D(2024, 5, 12)), D(2024, 5, 16)),  # older than the change on file
            (*customer("BERGS", phone="(1) later", last_update=D(2024, 5, 16)), late_day),       # arrives too late for this load
        ],
        "orders": [(*order(40, order_date=D(2024, 5, 2)), D(2024, 5, 15)), (*order(3, order_date=D(2024, 5, 15)), D(2024, 5, 16)), (*order(7), D(2024, 5, 16))],
        "order_details": [(*line(40, 10, qty=6), D(2024, 5, 16)), (*line(4, 10, qty=2), D(2024, 5, 16))],
    }
    source = write_sources(spark, scratch_dir / "src", tables)
    write_late(spark, scratch_dir / "src", late)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    operations.first_load(wh, source, START)
    state = operations.load_until(wh, source, late_day, late=True)
    arrived = {n: tables[n] + [r[:-1] for r in late.get(n, []) if r[-1] < late_day] for n in tables}
    full_source = write_sources(spark, scratch_dir / "full", arrived)
    full = pipeline.run_initial(wh, full_source, D(2024, 5, 16))
    validity = ["valid_from", "valid_to"]
    for name in ("customers", "order_details", "orders"):
        both = [rows(wh, s, f"silver.{name}", "current", validity if name == "customers" else []) for s in (state, full)]
        if name == "orders":  # order 2 was dated in the future at the first load, and no late row names it
            both = [[r for r in b if "order_id=2," not in r] for b in both]
        assert both[0] == both[1], name
    fact = {(r.order_id, r.source_product_id) for r in pipeline.read(wh, state, "gold.orders_fact", "current").collect()}
    assert {(5, 0), (40, 10), (4, 10)} <= fact and (4, 0) not in fact
    assert operations.load_until(wh, source, late_day, late=True).run_id == state.run_id
    rejects = pipeline.read(wh, state, "rejects.customers").where("customer_id = 'ALFKI'")
    assert rejects.count() > 0
