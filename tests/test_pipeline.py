"""First and daily loads over a tiny made-up extract, checked row by row."""

from __future__ import annotations

import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from starloom.plans import pipeline
from starloom.sources.store import Warehouse
from tiny_sources import D, base_tables, customer, line, order, write_sources

AS_OF = D(2024, 5, 15)


@pytest.fixture(scope="module")
def loaded(spark):
    scratch_dir = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    tables = base_tables()
    # A change of the first customer that arrives on 05-16 and one on 05-17.
    tables["customers"] += [customer("ALFKI", phone="(1) 99.99", last_update=D(2024, 5, 16)),
                            customer("ALFKI", phone="(1) 77.77", title=None,
                                     last_update=D(2024, 5, 17))]
    src = write_sources(spark, scratch_dir / "src", tables)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    return wh, src, pipeline.run_initial(wh, src, AS_OF)


def as_set(wh, state, table):
    return sorted((repr(tuple(r)) for r in pipeline.read(wh, state, table).collect()))


def rows(wh, state, table, order_by):
    return pipeline.read(wh, state, table).orderBy(*order_by).collect()


def test_duplicates_and_invalid_orders_are_quarantined(loaded):
    wh, _, st = loaded
    rejects = pipeline.read(wh, st, "rejects.orders")
    reasons = {(r.order_id, r.rejection_reason) for r in rejects.collect()}
    assert rejects.where("order_id = 1").count() == 2
    assert (2, "Invalid future date") in reasons and (3, "Uncompleted Order") in reasons
    silver = {r.order_id: r for r in pipeline.read(wh, st, "silver.orders").collect()}
    assert 2 not in silver and silver[3].shipped_date == D(2099, 12, 31)
    assert silver[1].ship_region == "NA"


def test_line_survivor_is_the_smallest_row(loaded):
    wh, _, st = loaded
    lines = {(r.order_id, r.product_id): r for r in
             pipeline.read(wh, st, "silver.order_details").collect()}
    assert lines[(1, 10)].quantity == 2
    assert lines[(1, 10)].order_date == D(2024, 5, 10)      # copied from the order
    assert lines[(99, 10)].order_date == D(2024, 5, 1)      # unknown order keeps its date


def test_customer_cleansing(loaded):
    wh, _, st = loaded
    c = {r.customer_id: r for r in pipeline.read(wh, st, "silver.customers").collect()}
    assert c["ALFKI"].region == "NA" and c["ALFKI"].phone == "(1)-23-45"
    assert c["BERGS"].phone == "NA" and c["BERGS"].postal_code == "NA"
    assert c["ALFKI"].valid_from == D(1937, 1, 1)


def test_countries_match_without_case(loaded):
    wh, _, st = loaded
    names = [r.country_name for r in pipeline.read(wh, st, "gold.country_dim").collect()]
    assert names == ["UK"]


def test_fact_rows_and_lookups(loaded):
    wh, _, st = loaded
    fact = {(r.order_id, r.source_product_id): r for r in
            pipeline.read(wh, st, "gold.orders_fact").collect()}
    assert (4, 0) in fact and fact[(4, 0)].employee_id == 0 and fact[(4, 0)].product_id == 0
    assert fact[(4, 0)].revenue == 0
    assert fact[(3, 10)].revenue == Decimal("9.05")
    assert fact[(3, 10)].delivery_status == "Not Delivered"
    assert not any(k[0] in (2, 5, 6) for k in fact)
    assert fact[(7, 10)].customer_id != fact[(1, 10)].customer_id
    keys = [r.dwh_order_key for r in fact.values()]
    assert len(set(keys)) == len(keys) and 0 not in keys


def test_placeholders_take_key_zero_once(loaded):
    wh, src, st = loaded
    emps = pipeline.read(wh, st, "gold.employees_dim").where("dwh_emp_key = 0").collect()
    assert len(emps) == 1 and emps[0].emp_name == "NE" and emps[0].valid_flag is None
    st2 = pipeline.run_daily(wh, st, src, D(2024, 5, 17))
    assert pipeline.read(wh, st2, "gold.products_dim").where("dwh_pro_key = 0").count() == 1


def test_daily_change_versions_silver_and_gold(loaded):
    wh, src, st = loaded
    st2 = pipeline.run_daily(wh, st, src, D(2024, 5, 17))          # batch dated 05-16
    versions = rows(wh, st2, "silver.customers", ["valid_from"])
    alfki = [r for r in versions if r.customer_id == "ALFKI"]
    assert [(r.valid_from, r.valid_to, r.valid_flag) for r in alfki] == [
        (D(1937, 1, 1), D(2024, 5, 15), False), (D(2024, 5, 16), D(2099, 12, 31), True)]
    dims = [r for r in rows(wh, st2, "gold.customers_dim", ["valid_from"])
            if r.customer_id == "ALFKI"]
    assert [(r.valid_to, r.valid_flag) for r in dims] == [(D(2024, 5, 16), False),
                                                          (D(2099, 12, 31), True)]
    assert dims[1].valid_from == D(2024, 5, 17) and dims[1].dwh_cust_key != dims[0].dwh_cust_key
    # The customer's fact rows follow the new surrogate.
    live = pipeline.read(wh, st2, "gold.orders_fact").where("is_valid and order_id = 1").first()
    assert live.customer_id == dims[1].dwh_cust_key


def test_null_to_value_is_a_change_and_history_stays(loaded):
    wh, src, st = loaded
    st2 = pipeline.run_daily(wh, st, src, D(2024, 5, 17))
    st3 = pipeline.run_daily(wh, st2, src, D(2024, 5, 18))         # title becomes NULL
    alfki = [r for r in rows(wh, st3, "silver.customers", ["valid_from"])
             if r.customer_id == "ALFKI"]
    assert len(alfki) == 3 and sum(1 for r in alfki if r.valid_flag) == 1
    closed_before = {tuple(r) for r in pipeline.read(wh, st2, "silver.customers")
                     .where("not valid_flag").collect()}
    closed_after = {tuple(r) for r in pipeline.read(wh, st3, "silver.customers")
                    .where("not valid_flag").collect()}
    assert closed_before <= closed_after
    # Replaying the last date changes nothing.
    st4 = pipeline.run_daily(wh, st3, src, D(2024, 5, 18))
    for table in ("silver.customers", "gold.customers_dim", "gold.orders_fact"):
        assert as_set(wh, st3, table) == as_set(wh, st4, table), table


def test_committed_runs_are_not_redone(loaded, spark):
    wh, src, st = loaded
    again = pipeline.run_initial(wh, src, AS_OF)
    assert again.run_id == st.run_id
    fresh = Warehouse(spark, wh.root)            # a new process sees the manifest
    assert fresh.committed(st.run_id).tables == st.tables


def test_rebuild_equals_first_load(loaded):
    wh, src, st = loaded
    st2 = pipeline.run_daily(wh, st, src, D(2024, 5, 17))
    rebuilt = pipeline.rebuild(wh, src, AS_OF)
    assert as_set(wh, rebuilt, "gold.orders_fact") == as_set(wh, st, "gold.orders_fact")
    assert pipeline.read(wh, rebuilt, "silver.customers").count() < \
        pipeline.read(wh, st2, "silver.customers").count()


def test_changed_sources_are_loaded_again(spark, scratch_dir):
    tables = base_tables()
    src = write_sources(spark, scratch_dir / "src", tables)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    before = pipeline.run_initial(wh, src, AS_OF)
    assert pipeline.run_initial(wh, src, AS_OF).run_id == before.run_id
    tables["orders"].append(order(8))
    write_sources(spark, scratch_dir / "src", tables)
    clean = pipeline.run_initial(Warehouse(spark, str(scratch_dir / "clean")), src, AS_OF)
    rebuilt = pipeline.rebuild(wh, src, AS_OF)
    assert pipeline.run_initial(wh, src, AS_OF).run_id != before.run_id
    for table in ("silver.orders", "gold.orders_fact"):
        assert as_set(wh, rebuilt, table) == as_set(wh, clean, table) != as_set(wh, before, table)


def test_row_of_an_empty_order_closes_once_lines_arrive(spark, scratch_dir):
    tables = base_tables()
    tables["orders"].append(order(9, order_date=AS_OF))
    src = write_sources(spark, scratch_dir / "src", tables)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    before = pipeline.run_initial(wh, src, AS_OF)
    tables["order_details"].append(line(9, 10))
    write_sources(spark, scratch_dir / "src", tables)
    after = pipeline.run_daily(wh, before, src, D(2024, 5, 16))
    fact = pipeline.read(wh, after, "gold.orders_fact")
    got = {(r.source_product_id, r.valid_to, r.is_valid) for r in fact.where("order_id = 9").collect()}
    assert got == {(0, AS_OF, False), (10, D(2099, 12, 31), True)}
    assert fact.where("order_id = 4 and is_valid").count() == 1


def test_catch_up_equals_daily_runs(loaded, spark):
    wh, src, st = loaded
    stepwise = pipeline.run_daily(wh, pipeline.run_daily(wh, st, src, D(2024, 5, 16)),
                                  src, D(2024, 5, 17))
    other = Warehouse(spark, wh.root + "_caught_up")
    caught = pipeline.catch_up(other, pipeline.run_initial(other, src, AS_OF), src, D(2024, 5, 16), D(2024, 5, 17))
    for table in ("silver.customers", "gold.customers_dim", "gold.orders_fact"):
        assert as_set(other, caught, table) == as_set(wh, stepwise, table), table
    empty_day = pipeline.run_daily(wh, stepwise, src, D(2024, 5, 25))
    for table in ("silver.orders", "gold.orders_fact"):
        assert empty_day.tables[table] == stepwise.tables[table]


def test_incremental_fact_equals_full_comparison(loaded, spark, monkeypatch):
    wh, src, st = loaded
    inc = pipeline.run_daily(wh, pipeline.run_daily(wh, st, src, D(2024, 5, 17)), src,
                             D(2024, 5, 18))
    other = Warehouse(spark, wh.root + "_full")
    monkeypatch.setattr(pipeline, "INCREMENTAL_FACT", False)
    base = pipeline.run_initial(other, src, AS_OF)
    full = pipeline.run_daily(other, pipeline.run_daily(other, base, src, D(2024, 5, 17)), src,
                              D(2024, 5, 18))
    assert as_set(wh, inc, "gold.orders_fact") == as_set(other, full, "gold.orders_fact")
    assert pipeline.read(wh, inc, "gold.orders_fact").where("not is_valid").count() > 0


def test_rerun_after_a_stop_gives_the_same_state(spark, monkeypatch):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    src = write_sources(spark, folder / "src", base_tables())
    stopped = Warehouse(spark, str(folder / "stopped"))

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped before gold")

    with monkeypatch.context() as m:
        m.setattr(pipeline, "_gold", stop)
        with pytest.raises(RuntimeError):
            pipeline.run_initial(stopped, src, AS_OF)
    started = [p.name for p in (folder / "stopped" / "runs-0").iterdir()]
    assert len(started) == 1 and stopped.committed(started[0]) is None
    resumed = pipeline.run_initial(stopped, src, AS_OF)
    assert [resumed.run_id] == started
    clean_wh = Warehouse(spark, str(folder / "clean"))
    clean = pipeline.run_initial(clean_wh, src, AS_OF)
    for table in ("rejects.orders", "silver.orders", "gold.customers_dim", "gold.orders_fact"):
        assert as_set(stopped, resumed, table) == as_set(clean_wh, clean, table), table
