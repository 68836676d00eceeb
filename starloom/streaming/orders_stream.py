"""Orders as a stream: continuous quarantine and the silver order table.

Each micro-batch is merged with the survivors kept so far: for every order
id of several rows, the smallest row (the same rule as the batch load) survives
and every other row is logged as a duplicate.  A survivor displaced by a
later, smaller row is logged when it is displaced.  The invalid-order log and
silver orders are derived from the survivors after each batch, so after the
whole stream they equal the batch results, whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedup import (
    RANK, by_repetition, pick_survivors, rank_rows, reject_rows, rejected_copies, repeated_keys,
)
from starloom.plans import silver
from starloom.plans.pipeline import default_run_ts
from starloom.sources.schemas import ENTITIES
from starloom.sources.store import Warehouse, stable_id
from starloom.sources.tables import ROW_ID
from starloom.streaming.batches import BatchSnapshots, BucketedState, file_stream

FIRST_LOAD = dt.date(2024, 12, 31)


def process_order_batch(snap: BatchSnapshots, batch: DataFrame, batch_id: int,
                        as_of: dt.date, run_ts: dt.datetime) -> None:
    """Merge one micro-batch of order rows into the kept survivors.

    Only the hash buckets the batch's order ids fall in are read and
    rewritten; the invalid-order log and silver orders of those buckets are
    derived again from their survivors.
    """
    spec = ENTITIES["orders"]
    survivors_state = BucketedState(snap, "survivors", ["order_id"])
    invalid_state = BucketedState(snap, "invalid_rejects", ["order_id"])
    silver_state = BucketedState(snap, "silver_orders", ["order_id"])
    prev_id = snap.last_before(batch_id)
    buckets = survivors_state.touched(batch)
    rows = survivors_state.read(prev_id, batch.schema, buckets).unionByName(batch)
    # Most ids have one row, which survives as it is. Only ids are shuffled to find the others.
    again = snap.spark.read.parquet(snap.write(repeated_keys(rows, spec.key), "repeated", batch_id))
    once, several = by_repetition(rank_rows(rows, spec.order), spec.key, again)
    winners = pick_survivors(several, spec.key)
    losers = rejected_copies(several, winners, spec.key)
    snap.write(reject_rows(losers, spec.key, spec.reject_cols, spec.reason, run_ts),
               "duplicate_rejects", batch_id)
    kept = once.unionByName(winners).withColumn(ROW_ID, F.col(f"{RANK}.id")).select(*batch.columns)
    survivors_state.write(kept, batch_id, prev_id, buckets)
    payload = survivors_state.read(batch_id, batch.schema, buckets).drop(ROW_ID)
    invalid_state.write(silver.invalid_orders(payload, as_of, run_ts), batch_id, prev_id, buckets)
    silver_state.write(silver.cleanse("orders", payload, as_of), batch_id, prev_id, buckets)
    snap.mark(batch_id)


def _snapshots(spark: SparkSession, source_dir: str, file_glob: str, as_of: dt.date, run_ts: dt.datetime) -> BatchSnapshots:
    """Where a stream keeps its progress and tables; the number changes with their layout."""
    wh = Warehouse.for_sources(spark, source_dir)
    return BatchSnapshots(spark, f"{wh.root}/streams/orders-2-{stable_id(source_dir, file_glob, as_of, run_ts)}")


def order_stream_to_silver(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_LOAD,
                           run_ts: dt.datetime | None = None, file_glob: str = "src_orders.parquet",
                           max_files_per_trigger: int = 1000) -> DataFrame:
    """Run the order stream over every available file; return the silver orders.

    Progress is checkpointed in the shared store; calling again resumes after
    the last committed micro-batch.
    """
    run_ts = run_ts or default_run_ts(as_of)
    snap = _snapshots(spark, source_dir, file_glob, as_of, run_ts)
    stream = file_stream(spark, source_dir, file_glob, ENTITIES["orders"].schema,
                         max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_order_batch(snap, df, bid, as_of, run_ts))
             .option("checkpointLocation", f"{snap.root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return BucketedState(snap, "silver_orders", ["order_id"]).read(
        snap.latest(), ENTITIES["orders"].silver)


def stream_rejects(spark: SparkSession, source_dir: str, as_of: dt.date = FIRST_LOAD,
                   run_ts: dt.datetime | None = None,
                   file_glob: str = "src_orders.parquet") -> DataFrame:
    """All order reject rows of the stream so far: duplicates as logged, plus invalid orders."""
    run_ts = run_ts or default_run_ts(as_of)
    snap = _snapshots(spark, source_dir, file_glob, as_of, run_ts)
    schema = ENTITIES["orders"].reject_schema
    done = snap.marked()
    dups = [snap.read("duplicate_rejects", b, schema) for b in done]
    out = BucketedState(snap, "invalid_rejects", ["order_id"]).read(snap.latest(), schema)
    for d in dups:
        out = out.unionByName(d)
    return out.select(*[F.col(f.name) for f in schema.fields])
