"""Running monthly revenue over order lines arriving as a stream.

Lines are dated from the order table (held fixed) and de-duplicated per
(order, product) with the batch load's survivor rule.  Each micro-batch
updates the monthly table by the change it causes: the contribution of every
new survivor is added and that of the survivor it displaces is subtracted,
so the monthly table never has to be rebuilt from all lines.  Survivors are
kept in hash buckets, and a batch rewrites only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import line_revenue
from starloom.operators.dedup import pick_survivors, rank_rows
from starloom.plans.bronze import survivor_order_dates
from starloom.sources.schemas import ENTITIES
from starloom.sources.store import Warehouse, stable_id
from starloom.sources.tables import read_source
from starloom.streaming.batches import BatchSnapshots, BucketedState, file_stream

MONTHLY = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("revenue", T.DecimalType(28, 2)), T.StructField("lines", T.LongType()),
])


def _dated(lines: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Stream-static join: a known order's date replaces the line's own."""
    d = order_dates.select(F.col("order_id").alias("_oid"), F.col("order_date").alias("_od"),
                           F.lit(True).alias("_hit"))
    j = lines.join(d, lines["order_id"] == d["_oid"], "left")
    return j.withColumn("order_date", F.when(F.col("_hit"), F.col("_od"))
                        .otherwise(F.col("order_date"))).drop("_oid", "_od", "_hit")


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    dated = df.where(F.col("order_date").isNotNull())
    return dated.select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        (line_revenue("unit_price", "quantity", "discount") * sign).alias("revenue"),
        F.lit(sign).cast("long").alias("lines"))


def process_line_batch(snap: BatchSnapshots, batch: DataFrame, batch_id: int) -> None:
    spark = snap.spark
    spec = ENTITIES["order_details"]
    keys = list(spec.key)
    ranked = rank_rows(batch, spec.order)
    state = BucketedState(snap, "survivors", keys)
    prev_id = snap.last_before(batch_id)
    touched = ranked.select(*keys).distinct()
    buckets = state.touched(touched)
    prev = state.read(prev_id, ranked.schema, buckets)
    old = prev.join(touched, keys, "left_semi")
    winners_path = snap.write(pick_survivors(old.unionByName(ranked), keys), "winners", batch_id)
    winners = spark.read.schema(ranked.schema).parquet(winners_path)
    delta = (_contribution(winners, 1).unionByName(_contribution(old, -1))
             .groupBy("year", "month").agg(F.sum("revenue").alias("_dr"),
                                           F.sum("lines").alias("_dl")))
    monthly = snap.read("monthly", prev_id, MONTHLY)
    merged = (monthly.join(delta, ["year", "month"], "full_outer")
              .select("year", "month",
                      (F.coalesce("revenue", F.lit(0)) + F.coalesce("_dr", F.lit(0)))
                      .cast("decimal(28,2)").alias("revenue"),
                      (F.coalesce("lines", F.lit(0)) + F.coalesce("_dl", F.lit(0)))
                      .cast("long").alias("lines"))
              .where(F.col("lines") != 0))
    snap.write(merged, "monthly", batch_id)
    state.write(prev.join(touched, keys, "left_anti").unionByName(winners), batch_id, prev_id,
                buckets)
    snap.mark(batch_id)


def streaming_monthly_revenue(spark: SparkSession, source_dir: str,
                              file_glob: str = "src_order_details.parquet",
                              max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the line stream over every available file; return the monthly table."""
    wh = Warehouse.for_sources(spark, source_dir)
    root = f"{wh.root}/streams/monthly-revenue-{stable_id(source_dir, file_glob)}"
    snap = BatchSnapshots(spark, root)
    order_dates = snap.write_once(
        survivor_order_dates(read_source(spark, source_dir, "orders")), "order_dates")
    lines = file_stream(spark, source_dir, file_glob, ENTITIES["order_details"].schema,
                        max_files_per_trigger)
    query = (_dated(lines, order_dates).writeStream
             .foreachBatch(lambda df, bid: process_line_batch(snap, df, bid))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return snap.read("monthly", snap.latest(), MONTHLY)
