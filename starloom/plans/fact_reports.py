"""Reports that follow customers, products, teams and lost revenue through one warehouse load."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import key_date, line_revenue
from starloom.operators.dedup import RANK, by_repetition, pick_survivors, rank_rows, split_duplicates
from starloom.operators.graph import reachable
from starloom.operators.joins import sized_broadcast
from starloom.plans import bronze
from starloom.plans.jobs import FIRST_LOAD, orders_missing_from_fact
from starloom.plans.pipeline import default_run_ts, read, repeated_in, run_initial
from starloom.sources.schemas import ENTITIES
from starloom.sources.store import State, Warehouse
from starloom.sources.tables import read_source, read_table


def _load(spark: SparkSession, source_dir: str, as_of: dt.date) -> tuple[Warehouse, State]:
    wh = Warehouse.for_sources(spark, source_dir)
    return wh, run_initial(wh, source_dir, as_of)


def _current_fact(wh: Warehouse, st: State) -> DataFrame:
    return read(wh, st, "gold.orders_fact", "current").where("is_valid")


def customer_cohort_retention(spark: SparkSession, source_dir: str,
                              as_of: dt.date = FIRST_LOAD) -> DataFrame:
    """Share of each month's new customers that order again in every later month."""
    wh, st = _load(spark, source_dir, as_of)
    customers = read(wh, st, "gold.customers_dim").select(
        F.col("dwh_cust_key").alias("customer_id"), F.col("customer_id").alias("customer"))
    month = F.trunc(key_date("order_date"), "month").alias("month")
    active = (_current_fact(wh, st).select("customer_id", month).distinct()
              .join(customers, "customer_id").select("customer", "month").distinct())
    # One row per customer, then one per cohort and month.
    months = active.groupBy("customer").agg(F.min("month").alias("cohort_month"),
                                            F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = (months.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("_active")))
    last = F.months_between(F.lit(as_of.replace(day=1)), "cohort_month").cast("int")
    grid = (months.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
            .withColumn("months_since", F.explode(F.sequence(F.lit(0), last))))
    found = F.coalesce("_active", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", found.alias("active_customers"),
        (found / F.col("cohort_size")).alias("retention"))


def products_bought_together(spark: SparkSession, source_dir: str,
                             as_of: dt.date = FIRST_LOAD) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    Lines meet only within their order, so the work grows with the lines and
    the square of an order's length, never with a product's popularity.
    """
    wh, st = _load(spark, source_dir, as_of)
    lines = (_current_fact(wh, st).where("source_product_id <> 0")
             .select("order_id", F.col("source_product_id").alias("product")).distinct())
    total = lines.agg(F.count_distinct("order_id").alias("all_orders"))
    single = lines.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (lines.withColumnRenamed("product", "product_a")
             .join(lines.withColumnRenamed("product", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF(f"product_{side}", f"n_{side}"), f"product_{side}")
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together",
        (F.col("orders_together").cast("double") * F.col("all_orders") / expected).alias("lift"))


def team_revenue_rollup(spark: SparkSession, source_dir: str,
                        as_of: dt.date = FIRST_LOAD) -> DataFrame:
    """Revenue of each employee and of everyone who reports to them, directly or not."""
    wh, st = _load(spark, source_dir, as_of)
    staff = read(wh, st, "silver.employees", "current").select("employee_id", "reports_to")
    revenue = (_current_fact(wh, st).where("employee_id <> 0").groupBy("employee_id")
               .agg(F.sum("revenue").alias("_revenue")).withColumnRenamed("employee_id", "dwh_emp_key"))
    dim = read(wh, st, "gold.employees_dim").select("dwh_emp_key", "employee_id")
    sold = dim.join(revenue, "dwh_emp_key").groupBy("employee_id").agg(F.sum("_revenue").alias("_revenue"))
    own = staff.select("employee_id").join(sold, "employee_id", "left").select(
        F.col("employee_id").alias("member"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)").alias("own_revenue"))
    teams = reachable(staff, "employee_id", "reports_to").toDF("member", "employee_id")
    totals = teams.join(own, "member").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("team_size"), F.sum("own_revenue").cast("decimal(28,2)").alias("team_revenue"))
    return own.withColumnRenamed("member", "employee_id").join(totals, "employee_id")


def revenue_reconciliation(spark: SparkSession, source_dir: str,
                           as_of: dt.date = FIRST_LOAD) -> DataFrame:
    """Lines and revenue of the source that reach the fact, or where they are lost."""
    wh, st = _load(spark, source_dir, as_of)
    sent = read_source(spark, source_dir, "orders")
    spec = ENTITIES["order_details"]
    again = repeated_in(wh, st, "order_details")
    once, several = by_repetition(read_source(spark, source_dir, "order_details", with_row_id=True), spec.key, again)
    # An order's date only tells which copy of a line is kept.
    dated = sent.join(sized_broadcast(again.select("order_id").distinct()), "order_id", "left_semi")
    kept, repeated = split_duplicates(bronze.backfill_order_dates(several, dated), spec.key, spec.order, again)
    silver = read(wh, st, "silver.orders", "current").select("order_id", F.lit(True).alias("_silver"))
    fate = (sent.select("order_id").distinct().join(silver, "order_id", "left")
            .join(orders_missing_from_fact(spark, source_dir, as_of), "order_id", "left")
            .select("order_id", F.when(F.col("_silver").isNull(), "Order rejected")
                    .otherwise(F.coalesce("reason", F.lit("In fact"))).alias("_fate")))
    worth = line_revenue("unit_price", "quantity", "discount").alias("worth")
    totals = (F.count(F.lit(1)).alias("lines"), F.sum("worth").alias("revenue"))
    per_order = once.select("order_id", worth).unionByName(kept.select("order_id", worth)).groupBy("order_id").agg(*totals)
    per_order = per_order.join(fate, "order_id", "left").select(
        F.coalesce("_fate", F.lit("Unknown order")).alias("outcome"), "lines", "revenue")
    copies = repeated.select(F.lit("Duplicate line").alias("outcome"), worth).groupBy("outcome").agg(*totals)
    return (per_order.unionByName(copies).groupBy("outcome")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def rejected_record_lookup(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_LOAD,
                           run_ts: dt.datetime | None = None, table_name: str | None = None,
                           natural_key: str | None = None, reason: str | None = None) -> DataFrame:
    """Quarantined order lines and master rows, and whether each equals the row that was kept."""
    wh, st = _load(spark, source_dir, as_of)
    parts = []
    for name, spec in ENTITIES.items():
        if name == "orders" or table_name not in (None, spec.source):
            continue
        landed = read_table(spark, st.tables[f"bronze.{name}"].current[0], spec.schema, with_row_id=True)
        _, ranked = by_repetition(rank_rows(landed, spec.order), spec.key, repeated_in(wh, st, name))
        kept = pick_survivors(ranked, spec.key).select(
            *[F.col(k).alias(f"_{k}") for k in spec.key], F.col(RANK).alias("_kept"))
        copies = ranked.join(kept, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in spec.key]).where(
            F.col(RANK) != F.col("_kept"))
        parts.append(copies.select(
            F.lit(spec.source).alias("table_name"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in spec.key]).alias("natural_key"),
            F.array(*[F.col(c).cast("string") for c in spec.reject_cols]).alias("logged_values"),
            # the ordering covers every column but the key
            (F.col(f"{RANK}.k") == F.col("_kept.k")).alias("exact_copy"),
            F.lit(spec.reason).alias("rejection_reason"),
            F.lit(run_ts or default_run_ts(as_of)).cast("timestamp_ntz").alias("rejection_timestamp")))
    if not parts:
        raise ValueError(f"no reject log for table {table_name}")
    found = reduce(DataFrame.unionByName, parts)
    for column, value in (("natural_key", natural_key), ("rejection_reason", reason)):
        if value is not None:
            found = found.where(F.col(column) == value)
    return found


def _price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """List prices with the days they were known: product_id, list_price, since, until (exclusive).

    NULL stands for an open end; a product's first version is undated.
    """
    spec = ENTITIES["products"]
    known = pick_survivors(rank_rows(read_source(spark, source_dir, "products", with_row_id=True), spec.order),
                           ["product_id", "last_update"])
    following = F.lead("last_update").over(Window.partitionBy("product_id").orderBy("last_update"))
    return known.select("product_id", F.col("unit_price").alias("list_price"), F.col("last_update").alias("since"),
                        following.alias("until"))


def list_price_variance(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_LOAD) -> DataFrame:
    """What each product's order lines were charged, beside its list price on the order date.

    Lines are summed by product and day first, so a product in a large
    share of all lines meets its prices in one row per day.
    """
    wh, st = _load(spark, source_dir, as_of)
    lines = _current_fact(wh, st).where("source_product_id != 0")
    days = (lines.groupBy(F.col("source_product_id").alias("product_id"), key_date("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity").cast("long")).alias("quantity"),
                 F.sum(F.col("unit_price") * F.col("quantity")).alias("charged"), F.sum("revenue").alias("revenue")))
    prices = _price_periods(spark, source_dir).withColumnRenamed("product_id", "_product")
    at_day = ((F.col("product_id") == F.col("_product")) & (F.col("since").isNull() | (F.col("day") >= F.col("since")))
              & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    priced = F.col("list_price").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(priced, value)), F.lit(0)).cast("decimal(28,2)")

    return (days.join(prices, at_day, "left").groupBy("product_id")
            .agg(F.sum("n").alias("lines"), F.sum(F.when(priced, 0).otherwise(F.col("n"))).alias("unpriced_lines"),
                 total(F.col("list_price") * F.col("quantity")).alias("list_value"),
                 total(F.col("charged")).alias("charged_value"), total(F.col("revenue")).alias("revenue")))
