"""Gold: the star schema's dimension and fact sources, built from live silver rows.

Each function returns rows in its table's layout without the surrogate key;
the pipeline versions them against the previous gold state and issues keys.
Calendar lookups are computed (a date's key is its day offset from the
calendar start), which equals an inner join with the date dimension but
needs no join over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import (
    date_key, date_lit, delivery_status, line_revenue, padded_month, padded_weekday,
    week_of_month,
)
from starloom.operators.joins import counted, sized_broadcast
from starloom.operators.keys import lookup_key
from starloom.sources.schemas import (
    CALENDAR_END, CUSTOMERS_DIM, DATE_DIM, EMPLOYEES_DIM, HIGH_DATE, LOW_DATE, ORDERS_FACT,
    PRODUCTS_DIM, SHIPPERS_DIM, SUPPLIERS_DIM,
)

def _layout(df: DataFrame, schema, skip: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields if f.name not in skip])


def date_dim(spark: SparkSession) -> DataFrame:
    """One row per calendar day from the calendar start to its end, both included."""
    days = (CALENDAR_END - LOW_DATE).days + 1
    d = F.date_add(date_lit(LOW_DATE), F.col("id").cast("int"))
    df = spark.range(0, days, numPartitions=4).select(
        (F.col("id") + 1).alias("dwh_date_key"), d.alias("full_date"))
    return _layout(df.select(
        "dwh_date_key", "full_date",
        padded_weekday("full_date").alias("week_day"),
        week_of_month("full_date").alias("week_of_month"),
        padded_month("full_date").alias("month"),
        F.date_format("full_date", "Q").alias("quarter"),
        F.year("full_date").alias("year")), DATE_DIM)


def country_groups(customers: DataFrame, employees: DataFrame, suppliers: DataFrame,
                   orders: DataFrame) -> DataFrame:
    """Distinct countries grouped by upper case: (country_upper, country_name).

    The name of a group is its smallest spelling; white space is significant.
    """
    names = (customers.select(F.col("country").alias("c"))
             .unionByName(employees.select(F.col("country").alias("c")))
             .unionByName(suppliers.select(F.col("country").alias("c")))
             .unionByName(orders.select(F.col("ship_country").alias("c")))
             .where(F.col("c").isNotNull()))
    # Sorting is needed to find a smallest text, so each spelling is first kept once, by hashing.
    spellings = names.groupBy("c").count().where("count > 0")
    return spellings.groupBy(F.upper("c").alias("country_upper")).agg(F.min("c").alias("country_name"))


def _with_country(df: DataFrame, country_dim: DataFrame, column: str) -> DataFrame:
    """Inner lookup of the country key by upper-case name."""
    c = sized_broadcast(country_dim.select(
        F.upper("country_name").alias("_cu"), F.col("country_dim_key").alias("country_id")))
    return df.join(c, F.upper(F.col(column)) == c["_cu"], "inner").drop("_cu")


def customers_source(customers: DataFrame, country_dim: DataFrame) -> DataFrame:
    df = _with_country(customers, country_dim, "country").select(
        "customer_id", F.col("contact_name").alias("customer_name"),
        F.col("contact_title").alias("customer_title"),
        F.col("company_name").alias("customer_company"),
        "address", "city", "country_id", "region", "phone", "fax", "postal_code", "valid_from",
        date_lit(HIGH_DATE).alias("valid_to"), F.lit(True).alias("valid_flag"))
    return _layout(df, CUSTOMERS_DIM, ("dwh_cust_key",))


def employees_source(employees: DataFrame, country_dim: DataFrame) -> DataFrame:
    df = (_with_country(employees, country_dim, "country")
          .withColumn("_birth", date_key("birth_date"))
          .withColumn("_hire", date_key("hire_date"))
          .where(F.col("_birth").isNotNull() & F.col("_hire").isNotNull()))
    df = df.select(
        "employee_id",
        F.concat_ws("", "first_name", F.lit(" "), "last_name").alias("emp_name"),
        "title", F.col("_birth").alias("birth_date"), F.col("_hire").alias("hire_date"),
        "address", "city", "country_id", "region", "postal_code",
        F.col("home_phone").alias("phone"), "extension",
        F.coalesce("reports_to", F.lit(0)).alias("manager"), "valid_from",
        date_lit(HIGH_DATE).alias("valid_to"), F.lit(True).alias("valid_flag"))
    return _layout(df, EMPLOYEES_DIM, ("dwh_emp_key",))


def suppliers_source(suppliers: DataFrame, country_dim: DataFrame) -> DataFrame:
    df = _with_country(suppliers, country_dim, "country").select(
        "supplier_id", F.col("contact_name").alias("supplier_name"),
        F.col("company_name").alias("supplier_company"),
        F.col("contact_title").alias("supplier_title"),
        "address", "city", "region", "country_id", "postal_code", "phone", "fax", "valid_from",
        date_lit(HIGH_DATE).alias("valid_to"), F.lit(True).alias("valid_flag"))
    return _layout(df, SUPPLIERS_DIM, ("dwh_sup_key",))


def products_source(products: DataFrame, categories: DataFrame,
                    suppliers_dim_live: DataFrame) -> DataFrame:
    """Products of live suppliers (natural id), with the category folded in."""
    sup = suppliers_dim_live.select(F.col("supplier_id").alias("_sid")).distinct()
    cat = sized_broadcast(categories.select(
        F.col("category_id").alias("_cid"), F.col("category_name").alias("_cname")))
    df = (products.join(sized_broadcast(sup), products["supplier_id"] == sup["_sid"], "inner")
          .join(cat, F.col("category_id") == cat["_cid"], "left"))
    hit = F.col("_cid").isNotNull()
    df = df.select(
        "product_id", "product_name", "supplier_id", "quantity_per_unit", "unit_price",
        "units_in_stock", "units_on_order", "reorder_level", "discontinued",
        F.when(hit, F.col("_cid")).otherwise(F.lit(0)).alias("category_id"),
        F.when(hit, F.col("_cname")).otherwise(F.lit("No Category")).alias("category_name"),
        "valid_from", date_lit(HIGH_DATE).alias("valid_to"), F.lit(True).alias("valid_flag"))
    return _layout(df, PRODUCTS_DIM, ("dwh_pro_key",))


def shippers_source(shippers: DataFrame) -> DataFrame:
    df = shippers.select("shipper_id", "company_name", "phone", "valid_from",
                         date_lit(HIGH_DATE).alias("valid_to"), F.lit(True).alias("valid_flag"))
    return _layout(df, SHIPPERS_DIM, ("dwh_ship_key",))


def fact_source(orders: DataFrame, lines: DataFrame, customers_dim_live: DataFrame,
                employees_dim_live: DataFrame, shippers_dim_live: DataFrame,
                products_dim_live: DataFrame, country_dim: DataFrame) -> DataFrame:
    """One row per live order and line, with surrogate keys, revenue and status.

    Order-level lookups run before the lines are joined, so the widest
    relation meets only the product lookup.
    """
    known = fact_orders(orders, customers_dim_live, employees_dim_live, shippers_dim_live, country_dim)
    return fact_rows(known, lines, products_dim_live)


def fact_orders(orders: DataFrame, customers_dim_live: DataFrame, employees_dim_live: DataFrame,
                shippers_dim_live: DataFrame, country_dim: DataFrame) -> DataFrame:
    """The orders that reach the fact, with their surrogate keys.

    Orders with an unknown customer or shipper, or without a required date, are dropped.
    """
    dims = {"cust": customers_dim_live, "ship": shippers_dim_live, "emp": employees_dim_live,
            "ctry": country_dim}
    sizes = counted(dims)

    o = orders.where(date_key("order_date").isNotNull() & date_key("required_date").isNotNull())
    o = lookup_key(o, dims["cust"], F.col("customer_id"), F.col("customer_id"), "dwh_cust_key",
                   "_cust_key", required=True, rows=sizes["cust"])
    o = lookup_key(o, dims["ship"], F.col("ship_via"), F.col("shipper_id"), "dwh_ship_key",
                   "_ship_key", required=True, rows=sizes["ship"])
    o = lookup_key(o, dims["emp"], F.col("employee_id"), F.col("employee_id"), "dwh_emp_key",
                   "_emp_key", required=False, default=0, rows=sizes["emp"])
    o = lookup_key(o, dims["ctry"], F.upper(F.col("ship_country")), F.upper("country_name"),
                   "country_dim_key", "_country_key", required=False, rows=sizes["ctry"])
    return o.select(
        "order_id", "_cust_key", "_emp_key", "_ship_key", "freight",
        "_country_key", "order_date", "required_date", "shipped_date", "valid_from")


def fact_rows(o: DataFrame, lines: DataFrame, products_dim_live: DataFrame) -> DataFrame:
    """One row per line of the orders from fact_orders(); one zero-valued row for an order without lines."""
    ln = lines.select(F.col("order_id").alias("_l_order"), F.col("product_id").alias("_l_prod"),
                      F.col("unit_price").alias("_l_price"), F.col("quantity").alias("_l_qty"),
                      F.col("discount").alias("_l_disc"), F.lit(True).alias("_l_hit"))
    j = o.join(ln, o["order_id"] == ln["_l_order"], "left")
    j = lookup_key(j, products_dim_live, F.col("_l_prod"), F.col("product_id"), "dwh_pro_key",
                   "_prod_key", required=False, default=0)
    has_line = F.col("_l_hit").isNotNull()
    zero_money = F.lit(0).cast("decimal(12,2)")
    df = j.select(
        "order_id",
        F.col("_cust_key").alias("customer_id"),
        F.col("_emp_key").alias("employee_id"),
        date_key("order_date").alias("order_date"), date_key("required_date").alias("required_date"),
        F.col("_ship_key").alias("shipper_id"),
        F.coalesce(date_key("shipped_date"), date_key(date_lit(HIGH_DATE))).alias("shipped_date"),
        F.col("freight").alias("shipping_cost"), F.col("_country_key").alias("country_id"),
        F.col("_prod_key").alias("product_id"),
        F.when(has_line, F.col("_l_prod")).otherwise(F.lit(0)).alias("source_product_id"),
        F.when(has_line, F.col("_l_price")).otherwise(zero_money).alias("unit_price"),
        F.when(has_line, F.col("_l_qty")).otherwise(F.lit(0)).alias("quantity"),
        F.when(has_line, F.col("_l_disc")).otherwise(F.lit(0).cast("decimal(4,2)")).alias("discount"),
        F.when(has_line, line_revenue("_l_price", "_l_qty", "_l_disc"))
        .otherwise(F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        delivery_status("order_date", "required_date", "shipped_date").alias("delivery_status"),
        "valid_from", date_lit(HIGH_DATE).alias("valid_to"), F.lit(True).alias("is_valid"))
    return _layout(df, ORDERS_FACT, ("dwh_order_key",))
