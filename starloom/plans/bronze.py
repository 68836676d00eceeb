"""Bronze: land source extracts unchanged.

A first load lands every source row (master rows dated after the run date
were not yet in the source); a daily load lands the rows dated the day
before the run.  Order lines carry their order's date, copied from the order
that survives de-duplication, so lines can be extracted by day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import date_lit, sort_key
from starloom.operators.joins import sized_broadcast
from starloom.sources.schemas import ENTITIES
from starloom.sources.tables import read_source, read_table, source_path


def survivor_order_dates(orders: DataFrame) -> DataFrame:
    """(order_id, order_date) of the order row that survives de-duplication."""
    spec = ENTITIES["orders"]
    best = orders.groupBy("order_id").agg(
        F.min(F.struct(sort_key(spec.order).alias("k"), F.col("order_date").alias("d"))).alias("m"))
    return best.select("order_id", F.col("m.d").alias("order_date"))


def order_dates(orders: DataFrame, repeated: DataFrame) -> DataFrame:
    """survivor_order_dates(), ranking only the rows of the ``repeated`` order ids."""
    again = sized_broadcast(repeated)
    single = orders.join(again, "order_id", "left_anti").select("order_id", "order_date")
    return single.unionByName(survivor_order_dates(orders.join(again, "order_id", "left_semi")))


def backfill_order_dates(lines: DataFrame, orders: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Copy each order's date onto its lines; lines of unknown orders keep theirs.

    A known order's date replaces the line's even when it is NULL.  The row
    count equals that of ``lines``.  ``repeated`` takes the ids of more than one
    order row where they are stored already; then only those rows are ranked.
    """
    dates = (survivor_order_dates(orders) if repeated is None else order_dates(orders, repeated)).select(
        F.col("order_id").alias("_o_id"), F.col("order_date").alias("_o_date"),
        F.lit(True).alias("_o_hit"))
    joined = lines.join(dates, lines["order_id"] == dates["_o_id"], "left")
    return joined.select(
        *[F.when(F.col("_o_hit"), F.col("_o_date")).otherwise(F.col(c)).alias(c)
          if c == "order_date" else F.col(c) for c in lines.columns])


def _arrived(df: DataFrame, as_of: dt.date) -> DataFrame:
    # A change row dated d enters the source on day d.
    return df.where(F.col("last_update").isNull() | (F.col("last_update") <= date_lit(as_of)))


def full_extract(spark: SparkSession, source_dir: str, as_of: dt.date, repeated: DataFrame | None = None,
                 names: Collection[str] = tuple(ENTITIES)) -> dict[str, DataFrame]:
    """Every source row present on ``as_of``, repeats included, per entity of ``names``.

    ``repeated`` is passed on to backfill_order_dates().
    """
    out = {}
    orders = read_source(spark, source_dir, "orders")
    for name in names:
        spec = ENTITIES[name]
        df = read_source(spark, source_dir, name)
        if name == "order_details":
            df = backfill_order_dates(df, orders, repeated)
        elif spec.arrival_filter:
            df = _arrived(df, as_of)
        out[name] = df
    return out


def lines_of_day(lines: DataFrame, orders: DataFrame, day: dt.date) -> DataFrame:
    """Lines whose backfilled order date is ``day``, without shuffling every line or order.

    Equal to ``backfill_order_dates(lines, orders)`` filtered on ``day``: lines
    of orders whose surviving date is ``day`` take that date; lines of unknown
    orders qualify on their own date. Survivors are picked only among orders
    with a row of that day, and only the ids of the day's lines are looked up.
    """
    dated = F.col("order_date") == date_lit(day)
    ids = sized_broadcast(orders.where(dated).select("order_id").distinct())
    dates = survivor_order_dates(orders.join(ids, "order_id", "left_semi"))
    day_orders = sized_broadcast(dates.where(dated).select("order_id"))
    known = lines.join(day_orders, "order_id", "left_semi").withColumn("order_date", date_lit(day))
    own = lines.where(dated)
    own_ids = sized_broadcast(own.select("order_id").distinct())
    on_file = sized_broadcast(orders.join(own_ids, "order_id", "left_semi").select("order_id").distinct())
    return known.unionByName(own.join(on_file, "order_id", "left_anti")).select(*lines.columns)


def daily_extract(spark: SparkSession, source_dir: str, as_of: dt.date,
                  names: Collection[str] = tuple(ENTITIES)) -> dict[str, DataFrame]:
    """Rows dated exactly ``as_of - 1`` (categories whole), repeats included."""
    day = as_of - dt.timedelta(days=1)
    out = {}
    orders = read_source(spark, source_dir, "orders")
    for name in names:
        spec = ENTITIES[name]
        df = read_source(spark, source_dir, name)
        if name == "order_details":
            df = lines_of_day(df, orders, day)
        elif spec.extract_date is not None:
            df = df.where(F.col(spec.extract_date) == date_lit(day))
        out[name] = df
    return out


# Rows that reached the source after their day's batch, with the day they came.
LATE_TABLES = {"customers": "src_late_customers", "orders": "src_late_orders", "order_details": "src_late_order_details"}


def late_extract(spark: SparkSession, source_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    """The daily extract, and every row of the records that late rows belong to.

    Takes the late rows that arrived before ``as_of``. A record is late if such
    a row has its key; a late order makes its lines late. Late records come with
    all their rows that a full load on the day before would see, late ones
    included, so that the load can settle them as a whole.
    """
    day = as_of - dt.timedelta(days=1)
    out = daily_extract(spark, source_dir, as_of)
    late, every = {}, {}
    for name, table in LATE_TABLES.items():
        spec = ENTITIES[name]
        schema = T.StructType([*spec.schema.fields, T.StructField("arrival_date", T.DateType())])
        rows = read_table(spark, source_path(source_dir, table), schema)
        late[name] = rows.where(F.col("arrival_date") < date_lit(as_of)).select(*spec.schema.names)
        main = read_source(spark, source_dir, name)
        every[name] = (_arrived(main, day) if spec.arrival_filter else main).unionByName(late[name])
    order_ids = sized_broadcast(late["orders"].select("order_id").distinct())
    keys = {"customers": late["customers"].select("customer_id").distinct(), "orders": order_ids}
    of_late_orders = every["order_details"].join(order_ids, "order_id", "left_semi")
    keys["order_details"] = of_late_orders.unionByName(late["order_details"]).select("order_id", "product_id").distinct()
    for name, late_keys in keys.items():
        key = list(ENTITIES[name].key)
        late_keys = sized_broadcast(late_keys)
        rows = every[name].join(late_keys, key, "left_semi").select(*every[name].columns)
        if name == "order_details":
            line_orders = sized_broadcast(rows.select("order_id").distinct())
            rows = backfill_order_dates(rows, every["orders"].join(line_orders, "order_id", "left_semi"))
        out[name] = out[name].join(late_keys, key, "left_anti").select(*out[name].columns).unionByName(rows)
    return out


def future_order_dates(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Source orders dated after the run date (NULL dates are not listed)."""
    return orders.where(F.col("order_date") > date_lit(as_of)).select("order_id", "order_date")
