"""Reports over one load and over a chain of daily loads, against values worked out by hand."""

from __future__ import annotations

import tempfile
import threading
from decimal import Decimal
from pathlib import Path

import pytest

from starloom.plans import fact_reports
from tiny_sources import D, base_tables, customer, employee, line, order, write_sources

AS_OF, LAST = D(2024, 5, 15), D(2024, 5, 18)


@pytest.fixture(scope="module")
def source(spark):
    tables = base_tables()
    tables["orders"].append(order(8, employee=2))
    tables["order_details"] += [line(1, 11), line(8, 11), line(2, 10), line(5, 10)]
    tables["employees"] += [employee(2, reports_to=1), employee(3, reports_to=4), employee(4, reports_to=3)]
    tables["customers"] += [
        customer("BERGS", company="Berglunds", country="uk", region=None, phone=None),  # an exact copy
        customer("ALFKI", phone="(1) 99.99", last_update=D(2024, 5, 16)),
        customer("BERGS", company="Berglunds", phone="(1) 88.88", last_update=LAST),  # after the last batch
    ]
    return write_sources(spark, Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")), tables)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_cohorts_have_a_row_for_every_month(spark, source):
    got = found(fact_reports.customer_cohort_retention(spark, source, D(2024, 7, 15)))
    assert got == {(D(2024, 5, 1), 0, 2, 2, 1.0), (D(2024, 5, 1), 1, 2, 0, 0.0), (D(2024, 5, 1), 2, 2, 0, 0.0)}


def test_lift_of_products_that_share_an_order(spark, source):
    assert found(fact_reports.products_bought_together(spark, source, AS_OF)) == {(10, 11, 1, 4 / 6)}


def test_team_revenue_counts_each_member_once(spark, source):
    got = {r.employee_id: (r.own_revenue, r.team_size, r.team_revenue)
           for r in fact_reports.team_revenue_rollup(spark, source, AS_OF).collect()}
    assert got == {1: (Decimal("69.05"), 2, Decimal("79.05")), 2: (Decimal("10.00"), 1, Decimal("10.00")),
                   3: (0, 2, 0), 4: (0, 2, 0)}


def test_every_source_line_has_one_outcome(spark, source):
    assert found(fact_reports.revenue_reconciliation(spark, source, AS_OF)) == {
        ("In fact", 5, Decimal("79.05")), ("Duplicate line", 1, Decimal("50.00")),
        ("Unknown order", 1, Decimal("10.00")), ("Order rejected", 1, Decimal("10.00")),
        ("Unknown customer", 1, Decimal("10.00"))}


def test_rejected_record_lookup_ranks_only_repeated_rows(spark, source, monkeypatch):
    seen, pick = [], fact_reports.pick_survivors
    monkeypatch.setattr(fact_reports, "pick_survivors", lambda ranked, key: seen.append(ranked.count()) or pick(ranked, key))
    fact_reports.rejected_record_lookup(spark, source, AS_OF, table_name="src_order_details")
    assert seen == [2]


def test_rejected_records_show_exact_copies(spark, source):
    rows = fact_reports.rejected_record_lookup(spark, source, AS_OF).collect()
    got = {(r.table_name, r.natural_key): (r.logged_values, r.exact_copy) for r in rows}
    assert got == {
        ("src_order_details", "1,10"): (["10.00", "5", "0.00", "2024-05-10"], False),
        ("src_categories", "1"): (["Beverages", "Soft drinks"], False),
        ("src_customers", "BERGS"): (["Berglunds", "Maria", None, "uk"], True)}
    one = fact_reports.rejected_record_lookup(spark, source, AS_OF, table_name="src_customers", natural_key="ALFKI")
    assert one.count() == 0
