"""KPI definitions checked on hand-computed facts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom.plans import kpis
from starloom.sources.schemas import CUSTOMERS_DIM, LOW_DATE, ORDERS_FACT

D = dt.date
HIGH = D(2099, 12, 31)


def key(d: dt.date) -> int:
    return (d - LOW_DATE).days + 1


def fact_row(order_id, customer=1, order=D(2024, 5, 1), required=D(2024, 5, 10),
             shipped=D(2024, 5, 9), product=1, revenue="0.00", status=None, valid=True):
    status = status or ("On Time" if shipped <= required else
                        "Not Delivered" if shipped == HIGH else "Delayed")
    return (order_id, order_id, customer, 0, key(order), key(required), 1, key(shipped),
            Decimal("0.00"), None, product, product, Decimal("1.00"), 1, Decimal("0.00"),
            Decimal(revenue), status, order, HIGH, valid)


def fact(spark, rows):
    return spark.createDataFrame(rows, ORDERS_FACT)


def customers(spark, ids):
    return spark.createDataFrame(
        [(i, f"C{i}", None, None, None, None, None, None, None, None, None, None, D(2020, 1, 1),
          HIGH, True) for i in ids], CUSTOMERS_DIM)


def test_on_time_rate_rounds_before_scaling(spark):
    f = fact(spark, [fact_row(1), fact_row(2), fact_row(3, shipped=D(2024, 5, 12)),
                     fact_row(4, shipped=HIGH)])
    assert kpis.on_time_delivery_rate(f).first()[0] == Decimal("67.00")


def test_delay_counts_lines_over_orders(spark):
    rows = [fact_row(1, shipped=D(2024, 5, 12), product=p) for p in (1, 2, 3)]
    f = fact(spark, rows)
    assert kpis.average_delivery_delay(f).first()[0] == Decimal("6.00")
    report = kpis.late_order_report(f).first()
    assert (report.days_late, report.lines) == (2, 3)


def test_monthly_growth_cases(spark):
    f = fact(spark, [fact_row(1, order=D(2024, 4, 3), revenue="80.00"),
                     fact_row(2, order=D(2024, 5, 3), revenue="90.00")])
    assert kpis.monthly_growth_rate(f, D(2024, 5, 15)).first()[0] == "12.50%"
    only_april = fact(spark, [fact_row(1, order=D(2024, 4, 3), revenue="80.00")])
    assert kpis.monthly_growth_rate(only_april, D(2024, 5, 15)).count() == 0
    three = fact(spark, [fact_row(1, order=D(2024, 4, 3), revenue="80.00"),
                         fact_row(2, order=D(2024, 5, 3), revenue="90.00"),
                         fact_row(3, order=D(2024, 6, 3), revenue="70.00")])
    assert kpis.monthly_growth_rate(three, D(2024, 5, 15)).first()[0] == "0.00%"


def test_yearly_growth_uses_nearest_earlier_year(spark):
    f = fact(spark, [fact_row(1, order=D(2021, 3, 1), revenue="200.00"),
                     fact_row(2, order=D(2023, 3, 1), revenue="150.00")])
    assert kpis.yearly_growth_rate(f).first()[0] == "-25.00%"
    assert kpis.yearly_growth_rate(fact(spark, [fact_row(1)])).count() == 0


def test_segments_at_thresholds_are_loyal(spark):
    scores = spark.createDataFrame([("A", 10, 5, Decimal("100.00"))],
                                   "customer_id string, recency int, frequency long, "
                                   "monetary decimal(28,2)")
    th = kpis.rfm_thresholds(scores)
    assert tuple(th.first()) == (10, 5, 100)
    assert kpis.customer_segments(scores, th).first().segment_name == "Loyal Top Spenders"


def test_churn_counts_customers_who_never_ordered(spark):
    f = fact(spark, [fact_row(1, customer=1, order=D(2023, 5, 15)),
                     fact_row(2, customer=2, order=D(2023, 5, 16))])
    c = customers(spark, [1, 2, 3])
    assert kpis.churn_rate(f, c, D(2024, 5, 15)).first()[0] == "33.33%"
    status = {r.customer_id: r.churn_status for r in
              kpis.customer_churn_status(f, c, D(2024, 5, 15)).collect()}
    assert status == {"C1": "Churned", "C2": "Active"}


def test_average_order_value_counts_lineless_orders(spark):
    f = fact(spark, [fact_row(1, revenue="10.00"), fact_row(1, product=2, revenue="5.00"),
                     fact_row(2, product=0, revenue="0.00"),
                     fact_row(3, revenue="99.00", valid=False)])
    assert kpis.average_order_value(f).first()[0] == Decimal("7.50")
    assert kpis.average_order_value(fact(spark, [])).first()[0] is None
