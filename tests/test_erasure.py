"""Erased customers leave no trace in any table, and later loads don't bring them back."""

from __future__ import annotations

import pyarrow.parquet as pq

from starloom.operators.erasure import PERSONAL
from starloom.plans import erasure, operations, pipeline
from starloom.sources.store import Warehouse
from tiny_sources import D, base_tables, customer, line, order, write_sources

START = D(2024, 5, 15)
SECRET = ("Alfreds", "Ship secret", "(1) 99")  # made-up values of the erased customer


def content(wh, state, table, drop=()):
    return sorted(map(repr, pipeline.read(wh, state, table).drop(*drop).collect()))


def test_erasure_reaches_all_history_and_later_loads(spark, scratch_dir):
    tables = base_tables()
    moved = list(order(60, customer="alfki", order_date=D(2024, 5, 16)))
    moved[8] = "Ship secret"
    tables["orders"].append(tuple(moved))
    tables["order_details"].append(line(60, 10))
    tables["customers"] += [customer("ALFKI"), customer("ALFKI", phone="(1) 99.1", last_update=D(2024, 5, 15)),
                            customer("ALFKI", phone="(1) 99.2", last_update=D(2024, 5, 17))]
    source = write_sources(spark, scratch_dir / "src", tables)
    wh = Warehouse(spark, str(scratch_dir / "wh"))
    operations.first_load(wh, source, D(2024, 5, 14))
    before = operations.load_until(wh, source, D(2024, 5, 17))
    after = operations.erase_customers(wh, ["Alfki", "nobody"])
    assert operations.erase_customers(wh, ["ALFKI"]).run_id == after.run_id == wh.head.run_id

    for table in before.tables:
        if table != "gold.date_dim":  # no key, date, amount or country changes, and no row is lost
            assert content(wh, before, table, PERSONAL) == content(wh, after, table, PERSONAL), table
    for table in erasure.TABLES:
        rows = pipeline.read(wh, after, table)
        personal = [c for c in rows.columns if c in PERSONAL]
        hit = rows.where("upper(customer_id) = 'ALFKI'").select(*personal).distinct().collect()
        assert all(set(r) == {"Erased"} for r in hit), table
        others = "upper(customer_id) != 'ALFKI' or customer_id is null"
        old = pipeline.read(wh, before, table).where(others)
        assert sorted(map(repr, old.collect())) == sorted(map(repr, rows.where(others).collect())), table
    assert pipeline.read(wh, after, "gold.customers_dim").where("customer_id = 'ALFKI'").count() > 1

    # a later change row of the customer is loaded without its personal data and opens no gold version
    versions = content(wh, after, "gold.customers_dim")
    later = operations.load_until(wh, source, D(2024, 5, 18))
    assert content(wh, later, "gold.customers_dim") == versions
    assert pipeline.read(wh, later, "silver.customers").where("customer_id = 'ALFKI' and valid_from = '2024-05-17'").count() == 1
    assert operations.roll_back(wh, D(2024, 5, 1)).run_id == after.run_id

    # every stored file with an old value is listed
    stale = {r.path.removeprefix("file:") for r in erasure.files_before_erasure(wh, wh.head).collect()}
    stored = {str(f) for f in (scratch_dir / "wh").rglob("*.parquet") if any(s in str(pq.ParquetFile(f).read().to_pylist()) for s in SECRET)}
    assert stored and stored <= stale
    used = pipeline.read(wh, wh.head, "silver.customers").inputFiles()
    assert not stale & {u.removeprefix("file://") for u in used}

    rebuilt = operations.rebuild(wh, source, D(2024, 5, 18))
    names = {r.customer_name for r in pipeline.read(wh, rebuilt, "gold.customers_dim").where("customer_id = 'ALFKI'").collect()}
    assert names == {"Erased"}


def test_the_job_erases_inactive_customers_unless_told_otherwise(spark, scratch_dir):
    tables = base_tables()
    tables["customers"].append(customer("IDLER"))
    source = write_sources(spark, scratch_dir, tables)
    days = {"as_of0": START, "last": D(2024, 5, 16)}

    def erased(**given):
        rows = erasure.customer_data_erasure(spark, source, **days, **given).collect()
        return {r.customer_id for r in rows if r.customer_name == "Erased"}

    assert erased() == {"IDLER"}
    assert erased(erase_ids=["bergs"]) == {"BERGS"} and erased(erase_ids=[]) == set()
