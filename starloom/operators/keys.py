"""Surrogate keys, placeholders and key lookups.

Surrogates are unique increasing integers.  A global ``row_number`` would
pull every new row into one task, so new rows are range-partitioned by their
natural key and sorted, materialised once (range bounds are sampled, so the
partition contents must be fixed before they are counted), counted per
partition, and numbered as ``first free key + rows in earlier partitions +
position in the partition``.  Only one count per partition reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import sized_broadcast
from starloom.sources.store import Warehouse

_PART, _POS = "_kpart", "_kpos"


def assign_surrogate_keys(wh: Warehouse, rows: DataFrame, natural_key: Sequence[str],
                          surrogate: str, first_key: int, stage_path: str,
                          out_path: str, schema: T.StructType,
                          partition_by: list[str] | None = None) -> tuple[str | None, int]:
    """Write ``rows`` with fresh surrogates from ``first_key``; return (path, next free key).

    With no rows nothing is written and the path is None.
    """
    spark = wh.spark
    payload = [f.name for f in schema.fields if f.name != surrogate]
    payload += [c for c in (partition_by or []) if c not in schema.fieldNames()]
    # Range partitions are sized at run time (adaptive coalescing keeps them
    # contiguous, so partition order is still key order).
    staged = (rows.select(*payload)
              .repartitionByRange(*natural_key)
              .sortWithinPartitions(*natural_key)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.col(_PART).cast("long") * F.lit(1 << 33)))
    wh.write(staged, stage_path)
    staged = spark.read.parquet(stage_path)
    counts = sorted((r[_PART], r["count"]) for r in staged.groupBy(_PART).count().collect())
    if not counts:
        return None, first_key
    offsets, running = [], first_key
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(offsets, f"{_PART} int, _offset long")
    keyed = (staged.join(F.broadcast(offset_df), _PART)
             .withColumn(surrogate, F.col("_offset") + F.col(_POS)))
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    extra = [F.col(c) for c in payload if c not in schema.fieldNames()]
    wh.write(keyed.select(*cols, *extra), out_path, partition_by)
    return out_path, running


def first_keys(wh: Warehouse, groups: DataFrame, key: str, size: str, first_key: int,
               stage_path: str) -> tuple[DataFrame, int]:
    """The first surrogate of each group, (``key``, ``_start``), and the next free key.

    Groups of ``size`` rows, at least one, are numbered in the order of ``key``. Only one
    short row per group is shuffled, where assign_surrogate_keys() shuffles all rows whole.
    """
    staged = (groups.select(key, size).repartitionByRange(key).sortWithinPartitions(key)
              .withColumn(_PART, F.spark_partition_id()))
    # With one entry per row of each group, a group's first entry stands after the rows of all earlier ones.
    entries = staged.select("*", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_entry"))
    position = F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33)
    staged = entries.withColumn(_POS, position).where("_entry = 1").drop("_entry")
    staged = wh.spark.read.parquet(wh.write(staged, stage_path))
    offsets, running = [], first_key
    for part, rows in sorted(staged.groupBy(_PART).agg(F.sum(size)).collect()):
        offsets.append((part, running))
        running += rows
    offset_df = wh.spark.createDataFrame(offsets, f"{_PART} int, _offset long")
    start = F.col("_offset") + F.col(_POS)
    return staged.join(F.broadcast(offset_df), _PART).select(key, start.alias("_start")), running


def placeholder_row(spark: SparkSession, schema: T.StructType, values: dict) -> DataFrame:
    """A one-row placeholder member: given values, every other column NULL."""
    row = tuple(values.get(f.name) for f in schema.fields)
    return spark.createDataFrame([row], schema)


def lookup_key(df: DataFrame, dim: DataFrame, left_on: Column, natural: Column, key: str,
               alias: str, required: bool, default: object = None,
               rows: int | None = None) -> DataFrame:
    """Swap a natural key (or any matching expression) for a surrogate.

    ``dim`` holds one row per ``natural`` value.  A required lookup drops
    rows without a match; an optional one gives ``default`` (or NULL).  The
    dimension side is broadcast when its counted size (``rows``) allows.
    """
    side = dim.select(natural.alias(f"_lk_{alias}"), F.col(key).alias(f"_lv_{alias}"))
    side = sized_broadcast(side, rows=rows)
    out = df.join(side, left_on == side[f"_lk_{alias}"], "inner" if required else "left")
    value = F.col(f"_lv_{alias}")
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return out.withColumn(alias, value.cast("long")).drop(f"_lk_{alias}", f"_lv_{alias}")
