"""Erasing the personal data of chosen customers from rows, without changing keys, dates or figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import sized_broadcast

ERASED = "Erased"
# Columns that tell who a customer is or where an order went, in any table of
# customers or orders. Countries stay, as reports count by them.
PERSONAL = frozenset((
    "company_name", "contact_name", "contact_title", "address", "city", "region", "postal_code", "phone", "fax",
    "customer_company", "customer_name", "customer_title",
    "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code",
))


def erase_personal_data(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of customers or orders, with the given customers' personal data replaced.

    ``customers`` holds distinct upper-case customer ids; ids match regardless
    of case. NULLs and placeholders are replaced too, so that they tell nothing.
    """
    chosen = sized_broadcast(customers.select(F.col("customer_id").alias("_chosen")))
    joined = rows.join(chosen, F.upper(rows["customer_id"]) == F.col("_chosen"), "left")
    return joined.select(*[
        F.when(F.col("_chosen").isNotNull(), ERASED).otherwise(F.col(c)).alias(c) if c in PERSONAL else F.col(c)
        for c in rows.columns])
