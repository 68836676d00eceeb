"""Declared schemas and per-entity load specifications.

Every table of the warehouse has an explicit ``StructType``; nothing is
inferred.  The eight source (bronze) layouts follow the order-management
extract; silver adds validity columns, gold is the surrogate-keyed star.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Sentinel dates: HIGH closes an open version and marks "not shipped";
# LOW is the default start of a version with no known change date.
HIGH_DATE = dt.date(2099, 12, 31)
LOW_DATE = dt.date(1937, 1, 1)
# The calendar runs from LOW_DATE to this day, both ends included.
CALENDAR_END = dt.date(2100, 1, 1)

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
BIN = T.BinaryType()
MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(4, 2)
REVENUE = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- source / bronze layouts -------------------------------------------------

ORDERS = struct(
    ("order_id", L), ("customer_id", S), ("employee_id", L), ("order_date", D),
    ("required_date", D), ("shipped_date", D), ("ship_via", L), ("freight", MONEY),
    ("ship_name", S), ("ship_address", S), ("ship_city", S), ("ship_region", S),
    ("ship_postal_code", S), ("ship_country", S),
)
ORDER_DETAILS = struct(
    ("order_id", L), ("product_id", L), ("unit_price", MONEY), ("quantity", I),
    ("discount", RATE), ("order_date", D),
)
CUSTOMERS = struct(
    ("customer_id", S), ("company_name", S), ("contact_name", S), ("contact_title", S),
    ("address", S), ("city", S), ("region", S), ("postal_code", S), ("country", S),
    ("phone", S), ("fax", S), ("last_update", D),
)
PRODUCTS = struct(
    ("product_id", L), ("product_name", S), ("supplier_id", L), ("category_id", L),
    ("quantity_per_unit", S), ("unit_price", MONEY), ("units_in_stock", I),
    ("units_on_order", I), ("reorder_level", I), ("discontinued", I), ("last_update", D),
)
SUPPLIERS = struct(
    ("supplier_id", L), ("company_name", S), ("contact_name", S), ("contact_title", S),
    ("address", S), ("city", S), ("region", S), ("postal_code", S), ("country", S),
    ("phone", S), ("fax", S), ("homepage", S), ("last_update", D),
)
EMPLOYEES = struct(
    ("employee_id", L), ("last_name", S), ("first_name", S), ("title", S),
    ("title_of_courtesy", S), ("birth_date", D), ("hire_date", D), ("address", S),
    ("city", S), ("region", S), ("postal_code", S), ("country", S), ("home_phone", S),
    ("extension", S), ("photo", BIN), ("notes", S), ("reports_to", L), ("photo_path", S),
    ("last_update", D),
)
SHIPPERS = struct(("shipper_id", L), ("company_name", S), ("phone", S), ("last_update", D))
CATEGORIES = struct(
    ("category_id", L), ("category_name", S), ("description", S), ("picture", BIN),
)

VALIDITY = (("valid_from", D), ("valid_to", D), ("valid_flag", B))
REJECT_AUDIT = (("rejection_reason", S), ("rejection_timestamp", TS))


def _drop(schema: T.StructType, *names: str) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields if f.name not in names]


def silver_schema(source: T.StructType, history: bool = True) -> T.StructType:
    """Silver layout: the source without ``last_update``, plus validity columns."""
    cols = _drop(source, "last_update")
    return struct(*cols, *(VALIDITY if history else ()))


# --- declared constraints of the source layouts (audited, not enforced) ------

# Columns declared NOT NULL in the bronze layouts, per table.
NOT_NULL = {
    "src_orders": ("order_id",),
    "src_order_details": ("order_id", "product_id", "unit_price", "quantity", "discount"),
    "src_products": ("product_id", "product_name", "discontinued"),
    "src_customers": ("customer_id", "company_name"),
    "src_categories": ("category_id", "category_name"),
    "src_employees": ("employee_id", "last_name", "first_name"),
    "src_shippers": ("shipper_id", "company_name"),
    "src_suppliers": ("supplier_id", "company_name"),
}

# Declared maximum text lengths (characters) of the bronze layouts.
MAX_LENGTH = {
    "src_orders": {
        "customer_id": 5, "ship_name": 40, "ship_address": 60, "ship_city": 15,
        "ship_region": 15, "ship_postal_code": 10, "ship_country": 15,
    },
    "src_order_details": {},
    "src_products": {"product_name": 40, "quantity_per_unit": 20},
    "src_customers": {
        "customer_id": 5, "company_name": 40, "contact_name": 30, "contact_title": 30,
        "address": 60, "city": 15, "region": 15, "postal_code": 10, "country": 15,
        "phone": 24, "fax": 24,
    },
    "src_categories": {"category_name": 15},
    "src_employees": {
        "last_name": 20, "first_name": 10, "title": 30, "title_of_courtesy": 25,
        "address": 60, "city": 15, "region": 15, "postal_code": 10, "country": 15,
        "home_phone": 24, "extension": 4, "photo_path": 255,
    },
    "src_shippers": {"company_name": 40, "phone": 24},
    "src_suppliers": {
        "company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60,
        "city": 15, "region": 15, "postal_code": 10, "country": 15, "phone": 24, "fax": 24,
    },
}


# --- per-entity specifications ----------------------------------------------

@dataclass(frozen=True)
class Entity:
    """How one source entity is landed, deduplicated, cleansed and versioned.

    ``order`` lists the survivor ordering as (column, descending) pairs; NULLs
    always sort last.  ``extract_date`` is the column a daily extract filters
    on (None: always extracted whole).  ``arrival_filter`` marks master data
    whose rows dated after the run date are not yet in the source.
    """

    name: str
    source: str
    schema: T.StructType
    key: tuple[str, ...]
    reason: str
    reject_cols: tuple[str, ...]
    order: tuple[tuple[str, bool], ...]
    extract_date: str | None
    history: bool = True
    arrival_filter: bool = False
    silver: T.StructType = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "silver", silver_schema(self.schema, self.history))

    @property
    def reject_schema(self) -> T.StructType:
        types = {f.name: f.dataType for f in self.schema.fields}
        cols = [(c, types[c]) for c in (*self.key, *self.reject_cols)]
        return struct(*cols, *REJECT_AUDIT)


def _asc(*cols: str) -> tuple[tuple[str, bool], ...]:
    return tuple((c, False) for c in cols)


def _others(schema: T.StructType, *skip: str) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if f.name not in skip)


def _master_order(schema: T.StructType, key: str) -> tuple[tuple[str, bool], ...]:
    # Latest change first (a NULL change date is the oldest), then the other
    # columns in table order.
    return (("last_update", True),) + _asc(*_others(schema, key, "last_update"))


ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        Entity("orders", "src_orders", ORDERS, ("order_id",), "Duplicated Order",
               ("customer_id", "employee_id", "order_date", "shipped_date"),
               _asc(*_others(ORDERS, "order_id")), "order_date"),
        Entity("order_details", "src_order_details", ORDER_DETAILS, ("order_id", "product_id"),
               "Duplicated Order", ("unit_price", "quantity", "discount", "order_date"),
               _asc("unit_price", "quantity", "discount", "order_date"), "order_date"),
        Entity("customers", "src_customers", CUSTOMERS, ("customer_id",), "Duplicated Customer",
               ("company_name", "contact_name", "phone", "country"),
               _master_order(CUSTOMERS, "customer_id"), "last_update", arrival_filter=True),
        Entity("employees", "src_employees", EMPLOYEES, ("employee_id",), "Duplicated Employee",
               ("last_name", "first_name", "title", "hire_date", "country", "home_phone"),
               _master_order(EMPLOYEES, "employee_id"), "last_update", arrival_filter=True),
        Entity("categories", "src_categories", CATEGORIES, ("category_id",), "Duplicated Category",
               ("category_name", "description"),
               _asc("category_name", "description", "picture"), None, history=False),
        Entity("products", "src_products", PRODUCTS, ("product_id",), "Duplicated Product",
               ("product_name", "supplier_id", "category_id"),
               _master_order(PRODUCTS, "product_id"), "last_update", arrival_filter=True),
        Entity("shippers", "src_shippers", SHIPPERS, ("shipper_id",), "Duplicated Shipper",
               ("company_name", "phone"),
               _master_order(SHIPPERS, "shipper_id"), "last_update", arrival_filter=True),
        Entity("suppliers", "src_suppliers", SUPPLIERS, ("supplier_id",), "Duplicated Supplier",
               ("company_name", "contact_name", "contact_title", "postal_code", "phone"),
               _master_order(SUPPLIERS, "supplier_id"), "last_update", arrival_filter=True),
    )
}

SOURCE_TABLES = tuple(e.source for e in ENTITIES.values())


# --- gold layouts -------------------------------------------------------------

COUNTRY_DIM = struct(("country_dim_key", L), ("country_name", S))
DATE_DIM = struct(
    ("dwh_date_key", L), ("full_date", D), ("week_day", S), ("week_of_month", I),
    ("month", S), ("quarter", S), ("year", I),
)
CUSTOMERS_DIM = struct(
    ("dwh_cust_key", L), ("customer_id", S), ("customer_name", S), ("customer_title", S),
    ("customer_company", S), ("address", S), ("city", S), ("country_id", L), ("region", S),
    ("phone", S), ("fax", S), ("postal_code", S), *VALIDITY,
)
EMPLOYEES_DIM = struct(
    ("dwh_emp_key", L), ("employee_id", L), ("emp_name", S), ("title", S),
    ("birth_date", L), ("hire_date", L), ("address", S), ("city", S), ("country_id", L),
    ("region", S), ("postal_code", S), ("phone", S), ("extension", S), ("manager", L),
    *VALIDITY,
)
SUPPLIERS_DIM = struct(
    ("dwh_sup_key", L), ("supplier_id", L), ("supplier_name", S), ("supplier_company", S),
    ("supplier_title", S), ("address", S), ("city", S), ("region", S), ("country_id", L),
    ("postal_code", S), ("phone", S), ("fax", S), *VALIDITY,
)
PRODUCTS_DIM = struct(
    ("dwh_pro_key", L), ("product_id", L), ("product_name", S), ("supplier_id", L),
    ("quantity_per_unit", S), ("unit_price", MONEY), ("units_in_stock", I),
    ("units_on_order", I), ("reorder_level", I), ("discontinued", I), ("category_id", L),
    ("category_name", S), *VALIDITY,
)
SHIPPERS_DIM = struct(
    ("dwh_ship_key", L), ("shipper_id", L), ("company_name", S), ("phone", S), *VALIDITY,
)
ORDERS_FACT = struct(
    ("dwh_order_key", L), ("order_id", L), ("customer_id", L), ("employee_id", L),
    ("order_date", L), ("required_date", L), ("shipper_id", L), ("shipped_date", L),
    ("shipping_cost", MONEY), ("country_id", L), ("product_id", L), ("source_product_id", L),
    ("unit_price", MONEY), ("quantity", I), ("discount", RATE), ("revenue", REVENUE),
    ("delivery_status", S), ("valid_from", D), ("valid_to", D), ("is_valid", B),
)
CUSTSEGMENT_DIM = struct(("dwh_custseg_key", L), ("customerid", S), ("segmentname", S))


@dataclass(frozen=True)
class Dimension:
    """A versioned gold dimension: surrogate, natural key and tracked columns."""

    name: str
    schema: T.StructType
    surrogate: str
    key: tuple[str, ...]
    tracked: tuple[str, ...]
    flag: str = "valid_flag"


def _between(schema: T.StructType, first: str, last: str) -> tuple[str, ...]:
    names = [f.name for f in schema.fields]
    return tuple(names[names.index(first): names.index(last) + 1])


DIMENSIONS: dict[str, Dimension] = {
    d.name: d
    for d in (
        Dimension("customers_dim", CUSTOMERS_DIM, "dwh_cust_key", ("customer_id",),
                  ("customer_name", "customer_title", "customer_company", "address", "city",
                   "country_id", "region", "phone", "fax", "postal_code")),
        Dimension("employees_dim", EMPLOYEES_DIM, "dwh_emp_key", ("employee_id",),
                  _between(EMPLOYEES_DIM, "emp_name", "extension")),
        Dimension("suppliers_dim", SUPPLIERS_DIM, "dwh_sup_key", ("supplier_id",),
                  ("supplier_name", "supplier_company", "supplier_title", "address", "city",
                   "region", "country_id", "postal_code", "phone", "fax")),
        Dimension("products_dim", PRODUCTS_DIM, "dwh_pro_key", ("product_id",),
                  _between(PRODUCTS_DIM, "product_name", "category_name")),
        Dimension("shippers_dim", SHIPPERS_DIM, "dwh_ship_key", ("shipper_id",),
                  ("company_name", "phone")),
        Dimension("orders_fact", ORDERS_FACT, "dwh_order_key", ("order_id", "source_product_id"),
                  ("customer_id", "employee_id", "shipper_id", "order_date", "required_date",
                   "shipped_date", "shipping_cost", "unit_price", "quantity", "discount",
                   "product_id"),
                  flag="is_valid"),
    )
}
