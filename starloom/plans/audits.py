"""Audits over source extracts: declared constraints, orphan keys, row counts.

The source tables enforce no keys, so the constraints their layouts declare
are checked here as jobs that count violations, instead of at write time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.schemas import ENTITIES, MAX_LENGTH, NOT_NULL


def _stack(rows: list[tuple[str, str, Column]], table: str, df: DataFrame) -> DataFrame:
    """One aggregate pass over ``df``, unpivoted to (table, column, rule, violations)."""
    agg = df.agg(*[c.cast("long").alias(f"_v{i}") for i, (_, _, c) in enumerate(rows)])
    pairs = ", ".join(f"'{col}', '{rule}', _v{i}" for i, (col, rule, _) in enumerate(rows))
    return agg.selectExpr(f"stack({len(rows)}, {pairs}) as (column_name, rule, violations)") \
        .select(F.lit(table).alias("table_name"), "column_name", "rule", "violations")


def constraint_violations(sources: dict[str, DataFrame]) -> DataFrame:
    """Count NOT NULL, length-limit and key-uniqueness violations per table and column.

    ``sources`` maps entity name to its source frame.  Lengths are in
    characters; a NULL never violates a length rule.  The key rule counts
    every row beyond the first with the same non-NULL key.
    """
    frames = []
    for name, df in sources.items():
        spec = ENTITIES[name]
        rows = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in NOT_NULL[spec.source]]
        rows += [(c, "max_length", F.count_if(F.length(c) > n))
                 for c, n in MAX_LENGTH[spec.source].items()]
        keys = [F.col(k) for k in spec.key]
        all_set = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
        rows.append((",".join(spec.key), "primary_key",
                     F.count_if(all_set) - F.count_distinct(*keys)))
        frames.append(_stack(rows, spec.source, df))
    return reduce(DataFrame.unionByName, frames)


# (child entity, child column, parent entity, parent column) of each relationship.
RELATIONS = (
    ("order_details", "order_id", "orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("products", "category_id", "categories", "category_id"),
    ("orders", "employee_id", "employees", "employee_id"),
    ("employees", "reports_to", "employees", "employee_id"),
    ("orders", "ship_via", "shippers", "shipper_id"),
    ("orders", "customer_id", "customers", "customer_id"),
)


def orphan_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign-key values with no parent row, with the rows carrying each.

    Child values are counted first (partial aggregation), so only one row
    per distinct value meets the anti join with the parent keys.
    """
    frames = []
    for child, ccol, parent, pcol in RELATIONS:
        counts = (sources[child].where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("child_rows")))
        parents = sources[parent].select(F.col(pcol).alias("_p")).distinct()
        orphans = counts.join(parents, counts["_v"] == parents["_p"], "left_anti")
        frames.append(orphans.select(
            F.lit(f"{ENTITIES[child].source}.{ccol}").alias("relation"),
            F.col("_v").cast("string").alias("child_key"), "child_rows"))
    return reduce(DataFrame.unionByName, frames)


def row_counts(spark: SparkSession, frames: dict[str, DataFrame], label: str = "rows") -> DataFrame:
    """One row per named frame with its row count, as a distributed union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias(label)).select(F.lit(name).alias("table_name"), label)
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)
