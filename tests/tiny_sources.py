"""Tiny made-up source extracts for pipeline tests, written as Parquet folders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from starloom.sources.schemas import ENTITIES

D = dt.date


def order(order_id, customer="ALFKI", employee=1, order_date=D(2024, 5, 10),
          required=D(2024, 5, 20), shipped=D(2024, 5, 12), ship_via=1, freight="3.50",
          country="UK", region=None):
    return (order_id, customer, employee, order_date, required, shipped, ship_via,
            Decimal(freight), "Ship", "1 Road", "Town", region, "N1", country)


def line(order_id, product_id, price="10.00", qty=1, disc="0.00", order_date=None):
    return (order_id, product_id, Decimal(price), qty, Decimal(disc), order_date)


def customer(cid, company="Alfreds", contact="Maria", title="Owner", country="UK",
             region="IncorrectRegion", phone="(1) 23.45", last_update=None):
    return (cid, company, contact, title, "Street 1", "Town", region, None, country, phone,
            None, last_update)


def employee(eid, reports_to=None, country="UK", last_update=None, title="Rep"):
    return (eid, "Smith", "Ann", title, "Ms.", D(1980, 1, 1), D(2010, 1, 1), "Addr", "Town",
            None, "N1", country, "555", "12", None, "notes", reports_to, "p.png", last_update)


def base_tables() -> dict[str, list[tuple]]:
    """A small, deliberately dirty extract; run date 2024-05-15."""
    return {
        "orders": [
            order(1), order(1), order(1),                      # three exact copies
            order(2, order_date=D(2024, 5, 16), shipped=None),  # future and unshipped
            order(3, order_date=D(2024, 5, 15), shipped=None),  # unshipped, kept
            order(4, employee=None),                            # no lines, no employee
            order(5, customer="ZZZZZ"),                         # unknown customer
            order(6, required=None),                            # no required date
            order(7, customer="BERGS", country="uk"),
        ],
        "order_details": [
            line(1, 10, qty=5), line(1, 10, qty=2),             # same key, two quantities
            line(3, 10, price="10.05", qty=1, disc="0.10"),
            line(7, 10, qty=3), line(99, 10, order_date=D(2024, 5, 1)),
        ],
        "customers": [
            customer("ALFKI"),
            customer("BERGS", company="Berglunds", country="uk", region=None, phone=None),
        ],
        "employees": [employee(1)],
        "shippers": [(1, "Speedy", "(503) 555.9831", None)],
        "products": [(10, "Chai", 1, 1, "10 boxes", Decimal("10.00"), 5, 0, 1, 0, None)],
        "suppliers": [(1, "Exotic", "Charlotte", "Buyer", "49 Gilbert", "London", None, "EC1",
                       "UK", "(171) 555.2222", None, None, None)],
        "categories": [(1, "Beverages", "Drinks", None), (1, "Beverages", "Soft drinks", None)],
    }


def write_sources(spark, folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet folder per source table; missing tables are written empty."""
    for name, spec in ENTITIES.items():
        rows = tables.get(name, [])
        (spark.createDataFrame(rows, spec.schema).coalesce(1).write.mode("overwrite")
         .parquet(str(folder / f"{spec.source}.parquet")))
    return str(folder)
