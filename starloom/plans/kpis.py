"""Business questions over the star schema.

Every function takes gold tables as DataFrames and returns a DataFrame; all
aggregates are built-in and computed partially before their shuffle.
Calendar attributes of the fact's date keys are computed from the key (the
date dimension is a dense day sequence), so no KPI joins the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import ceil_ratio, date_lit, key_date, percent_text, rounded_ratio
from starloom.operators.history import current_rows

MONEY_SUM = "decimal(28,2)"


def _valid(fact: DataFrame) -> DataFrame:
    return current_rows(fact, "is_valid")


def _cents(c: Column) -> Column:
    """A 2-place money amount as a whole number of cents."""
    return (c * 100).cast("decimal(38,0)")


def order_kpis(fact: DataFrame) -> DataFrame:
    """Average order value, on-time rate and average delay in one row, from one pass.

    The fact is reduced to one row per order first, so counting distinct orders
    of each kind needs no further shuffle.
    """
    status = F.col("delivery_status")
    orders = _valid(fact).groupBy("order_id").agg(
        F.sum("revenue").alias("_revenue"),
        F.bool_or(status == "On Time").alias("_on_time"),
        F.bool_or(status != "Not Delivered").alias("_delivered"),
        F.bool_or(status == "Delayed").alias("_delayed"),
        F.sum(F.when(status == "Delayed", _days_late())).alias("_days_late"))
    value = rounded_ratio(_cents(F.sum("_revenue").cast(MONEY_SUM)), F.count("order_id") * 100)
    on_time = rounded_ratio(F.count_if("_on_time"), F.count_if("_delivered")) * 100
    delay = rounded_ratio(F.sum("_days_late"), F.count_if("_delayed"))
    return orders.agg(value.cast("decimal(38,2)").alias("average_order_value"),
                      on_time.cast("decimal(10,2)").alias("on_time_delivery_rate"),
                      delay.cast("decimal(20,2)").alias("average_delivery_delay"))


def average_order_value(fact: DataFrame) -> DataFrame:
    """Valid revenue / distinct valid orders, 2 places; line-less orders count."""
    return order_kpis(fact).select("average_order_value")


def customer_lifetime_value(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Valid revenue per customer surrogate, largest first."""
    per = _valid(fact).groupBy(F.col("customer_id").alias("customer_key")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("lifetime_value"))
    names = customers_dim.select(F.col("dwh_cust_key").alias("customer_key"), "customer_id")
    return (per.join(names, "customer_key", "left")
            .select("customer_key", "customer_id", "lifetime_value")
            .orderBy(F.desc_nulls_first("lifetime_value")))


def on_time_delivery_rate(fact: DataFrame) -> DataFrame:
    """round(on-time orders / delivered orders, 2) x 100."""
    return order_kpis(fact).select("on_time_delivery_rate")


def _days_late() -> Column:
    return F.datediff(key_date("shipped_date"), key_date("required_date"))


def average_delivery_delay(fact: DataFrame) -> DataFrame:
    """Days late summed over delayed lines / distinct delayed orders, 2 places."""
    delayed = fact.where(F.col("delivery_status") == "Delayed")
    return order_kpis(delayed).select("average_delivery_delay")


def late_order_report(fact: DataFrame) -> DataFrame:
    """Per delayed order: days late and the number of its valid delayed rows."""
    d = _valid(fact).where(F.col("delivery_status") == "Delayed")
    return d.groupBy("order_id").agg(F.max(_days_late()).cast("int").alias("days_late"),
                                     F.count(F.lit(1)).alias("lines"))


def delivery_status_summary(fact: DataFrame) -> DataFrame:
    return _valid(fact).groupBy("delivery_status").agg(
        F.count_distinct("order_id").alias("orders"))


def revenue_by_country(fact: DataFrame, country_dim: DataFrame) -> DataFrame:
    per = (_valid(fact).where(F.col("country_id").isNotNull())
           .groupBy("country_id").agg(F.sum("revenue").alias("revenue")))
    names = country_dim.select(F.col("country_dim_key").alias("country_id"), "country_name")
    return (per.join(names, "country_id")
            .groupBy("country_name").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def revenue_by_product(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    per = _valid(fact).groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    prods = current_rows(products_dim).select(
        F.col("dwh_pro_key").alias("product_id"), "product_name")
    return (per.join(prods, "product_id")
            .groupBy("product_name").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def _with_calendar(fact: DataFrame) -> DataFrame:
    d = key_date("order_date")
    return fact.withColumn("year", F.year(d)).withColumn("month", F.month(d))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (year, month) of order date over all fact rows."""
    return (_with_calendar(fact).groupBy("year", "month")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def yearly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per year, summed from the months so that reports with both share one scan."""
    return (monthly_revenue(fact).groupBy("year")
            .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def _newest_first(periods: DataFrame, period: Column) -> DataFrame:
    """One row with all periods and their revenue; a calendar has few of them."""
    pairs = F.collect_list(F.struct(period.alias("period"), "revenue"))
    return periods.agg(F.sort_array(pairs, asc=False).alias("newest"))


def _growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100 as 2-place percent text."""
    return percent_text(rounded_ratio(_cents(current - previous) * 100, _cents(previous)))


def monthly_growth_rate(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Growth of as_of's month in the latest year against the second-latest month.

    The series has one row per month with data. No row is returned when either
    month has none.
    """
    series = _newest_first(monthly_revenue(fact), F.col("year") * 12 + F.col("month") - 1)
    latest = F.get("newest", F.lit(0))["period"]
    wanted = latest - latest % 12 + as_of.month - 1
    chosen = series.select(
        F.get(F.filter("newest", lambda m: m["period"] == wanted), F.lit(0)).alias("current"),
        F.get("newest", F.lit(1)).alias("previous"))
    return _growth_row(chosen, "monthly_growth_rate")


def yearly_growth_rate(fact: DataFrame) -> DataFrame:
    """Growth of the latest year against the nearest earlier year with data."""
    chosen = _newest_first(yearly_revenue(fact), F.col("year")).select(
        F.get("newest", F.lit(0)).alias("current"), F.get("newest", F.lit(1)).alias("previous"))
    return _growth_row(chosen, "yearly_growth_rate")


def _growth_row(chosen: DataFrame, name: str) -> DataFrame:
    return (chosen.where("current is not null and previous is not null")
            .select(_growth(F.col("current.revenue"), F.col("previous.revenue")).alias(name)))


def _live_customers(customers_dim: DataFrame) -> DataFrame:
    return current_rows(customers_dim).select(
        F.col("dwh_cust_key").alias("_ck"), "customer_id")


def _per_customer(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Valid fact rows pre-aggregated per surrogate, then labelled by natural id."""
    per = _valid(fact).groupBy(F.col("customer_id").alias("_ck")).agg(
        F.max("order_date").alias("_last_key"), F.count(F.lit(1)).alias("_rows"),
        F.sum("revenue").alias("_rev"))
    return per.join(_live_customers(customers_dim), "_ck")


def rfm_scores(fact: DataFrame, customers_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency (days since last order), frequency (rows) and monetary per customer."""
    per = _per_customer(fact, customers_dim)
    return per.groupBy("customer_id").agg(
        F.datediff(date_lit(as_of), key_date(F.max("_last_key"))).cast("int").alias("recency"),
        F.sum("_rows").cast("long").alias("frequency"),
        F.sum("_rev").cast(MONEY_SUM).alias("monetary"))


def rfm_thresholds(scores: DataFrame) -> DataFrame:
    """Ceilings of the exact means of the three scores."""
    return scores.agg(
        ceil_ratio(F.sum("recency"), F.count("recency")).cast("long").alias("recency_limit"),
        ceil_ratio(F.sum("frequency"), F.count("frequency")).cast("long").alias("frequency_limit"),
        ceil_ratio(_cents(F.sum("monetary")), F.count("monetary") * 100).cast("long")
        .alias("monetary_limit"))


def segment_label(recent: Column, frequent: Column, high: Column) -> Column:
    """The segment rules, first match wins."""
    return (F.when(recent & frequent & high, F.lit("Loyal Top Spenders"))
            .when(~recent & frequent & ~high, F.lit("Frequent Buyers"))
            .when(~recent & ~frequent & ~high, F.lit("Occasional Buyers"))
            .when(~recent, F.lit("Dormant Customers"))
            .otherwise(F.lit("Other")))


def customer_segments(scores: DataFrame, thresholds: DataFrame, *kept: str) -> DataFrame:
    t = F.broadcast(thresholds)
    j = scores.crossJoin(t)
    label = segment_label(F.col("recency") <= F.col("recency_limit"),
                          F.col("frequency") >= F.col("frequency_limit"),
                          F.col("monetary") >= F.col("monetary_limit"))
    return j.select("customer_id", label.alias("segment_name"), *kept)


def revenue_by_segment(fact: DataFrame, customers_dim: DataFrame,
                       segments: DataFrame) -> DataFrame:
    per = _valid(fact).groupBy(F.col("customer_id").alias("_ck")).agg(
        F.sum("revenue").alias("_rev"))
    j = (per.join(_live_customers(customers_dim), "_ck")
         .join(segments.select(F.col("customerid").alias("customer_id"), "segmentname"),
               "customer_id"))
    return j.groupBy("segmentname").agg(F.sum("_rev").cast(MONEY_SUM).alias("revenue"))


def customer_churn_status(fact: DataFrame, customers_dim: DataFrame,
                          as_of: dt.date) -> DataFrame:
    per = _per_customer(fact, customers_dim).groupBy("customer_id").agg(
        key_date(F.max("_last_key")).alias("last_order_date"))
    return per.select("customer_id", "last_order_date", _churn_status(as_of).alias("churn_status"))


def _churn_status(as_of: dt.date) -> Column:
    """Customers without an order in twelve months have churned."""
    churned = F.col("last_order_date") <= F.add_months(date_lit(as_of), -12)
    return F.when(churned, F.lit("Churned")).otherwise(F.lit("Active"))


def customer_profiles(fact: DataFrame, customers_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Value, orders, churn status and segment of each customer with orders, from one aggregate."""
    last = key_date(F.max("order_date"))
    per = _valid(fact).groupBy(F.col("customer_id").alias("_ck")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("monetary"), F.count(F.lit(1)).alias("frequency"),
        F.count_distinct("order_id").alias("orders"), last.alias("last_order_date"))
    scores = per.join(_live_customers(customers_dim), "_ck").withColumn(
        "recency", F.datediff(date_lit(as_of), F.col("last_order_date")))
    segments = customer_segments(scores, rfm_thresholds(scores), "monetary", "orders", "last_order_date")
    return segments.withColumnRenamed("monetary", "lifetime_value").withColumn(
        "churn_status", _churn_status(as_of))


def churn_rate(fact: DataFrame, customers_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """Churned customers x 100 / all live customers, as percent text."""
    churned = (customer_churn_status(fact, customers_dim, as_of)
               .agg(F.count_if(F.col("churn_status") == "Churned").alias("_churned")))
    everyone = _live_customers(customers_dim).agg(F.count_distinct("customer_id").alias("_all"))
    return churned.crossJoin(everyone).select(
        percent_text(rounded_ratio(F.col("_churned") * 100, F.col("_all"))).alias("churn_rate"))


def approx_monthly_active_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per order month (valid rows)."""
    return (_with_calendar(_valid(fact)).groupBy("year", "month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("active_customers")))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of order value per order year (valid rows)."""
    orders = (_with_calendar(_valid(fact)).groupBy("year", "order_id")
              .agg(F.sum("revenue").cast("double").alias("_value")))
    q = F.percentile_approx("_value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("year").agg(q.alias("_q"))
            .select("year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
