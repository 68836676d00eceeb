"""Silver: cleansing rules per entity, and the invalid-order check.

Each entity's batch is de-duplicated (one survivor per key), then cleansed by
one rule set that applies to first and later versions alike, and stamped
with its version start.  Merging into the previous state is done by the
pipeline with the history operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import date_lit, normalize_phone, replace_invalid
from starloom.operators.dedup import reject_rows
from starloom.sources.schemas import ENTITIES, HIGH_DATE, LOW_DATE


def _rules(entity: str, as_of: dt.date) -> tuple[dict[str, Column], Column | None, Column | None]:
    """(column replacements, version start, row filter) of one entity."""
    low = date_lit(LOW_DATE)
    if entity == "orders":
        return ({"shipped_date": F.coalesce("shipped_date", date_lit(HIGH_DATE)),
                 "ship_region": F.coalesce("ship_region", F.lit("NA"))},
                F.col("order_date"),
                F.col("order_date") <= date_lit(as_of))
    if entity == "order_details":
        return ({"discount": F.coalesce("discount", F.lit(0).cast("decimal(4,2)"))},
                F.col("order_date"), None)
    if entity == "customers":
        return ({"region": replace_invalid("region", ["IncorrectRegion"], "NA"),
                 "postal_code": F.coalesce("postal_code", F.lit("NA")),
                 "phone": normalize_phone("phone"), "fax": normalize_phone("fax")},
                F.coalesce("last_update", low), None)
    if entity == "employees":
        return ({"region": F.coalesce("region", F.lit("NA"))},
                F.coalesce("last_update", "hire_date"), None)
    if entity == "suppliers":
        return ({"region": F.coalesce("region", F.lit("NA")),
                 "homepage": F.coalesce("homepage", F.lit("NA")),
                 "phone": normalize_phone("phone"), "fax": normalize_phone("fax")},
                F.coalesce("last_update", low), None)
    if entity in ("products", "shippers"):
        return {}, F.coalesce("last_update", low), None
    if entity == "categories":
        return {}, None, None
    raise KeyError(entity)


def cleanse(entity: str, survivors: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply the entity's rules; return rows in the silver layout."""
    spec = ENTITIES[entity]
    repl, start, keep = _rules(entity, as_of)
    df = survivors.where(keep) if keep is not None else survivors
    cols = []
    for f in spec.silver.fields:
        if f.name == "valid_from":
            v = start
        elif f.name == "valid_to":
            v = date_lit(HIGH_DATE)
        elif f.name == "valid_flag":
            v = F.lit(True)
        else:
            v = repl.get(f.name, F.col(f.name))
        cols.append(v.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def invalid_orders(survivors: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Reject log rows for future-dated or unshipped orders, first reason wins.

    A NULL order date counts as not future.
    """
    spec = ENTITIES["orders"]
    reason = (F.when(F.col("order_date") > date_lit(as_of), F.lit("Invalid future date"))
              .when(F.col("shipped_date").isNull(), F.lit("Uncompleted Order")))
    flagged = survivors.withColumn("_reason", reason).where(F.col("_reason").isNotNull())
    return reject_rows(flagged, spec.key, spec.reject_cols, F.col("_reason"), run_ts)
