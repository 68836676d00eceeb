"""History merges expressed as joins that classify rows.

Parquet tables cannot be updated in place, so each merge is a pure function
that labels every affected row with a class; the caller writes the labelled
frame once, partitioned by class, and the classes become segments of the next
table state:

* ``keep``  - a live row that stays as it is;
* ``close`` - a live row that ends with this run (moves to closed history);
* ``open``  - a new live row (a new version or a new key).

Closed history never enters a merge: only live rows are compared, and rows
that stay need not be written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import date_lit, differs
from starloom.sources.schemas import HIGH_DATE
from starloom.sources.store import CLASS_COL


def current_rows(df: DataFrame, flag: str = "valid_flag") -> DataFrame:
    """The live version of each key (placeholders, whose flag is NULL, excluded)."""
    return df.where(F.col(flag))


def _side(df: DataFrame, alias: str, marker: str) -> DataFrame:
    return df.withColumn(marker, F.lit(True)).alias(alias)


def _struct_of(alias: str, schema: T.StructType, overrides: dict[str, Column], cls: Column) -> Column:
    fields = [overrides.get(f.name, F.col(f"{alias}.{f.name}")).cast(f.dataType).alias(f.name)
              for f in schema.fields]
    return F.struct(*fields, cls.alias(CLASS_COL))


def _explode(joined: DataFrame, options: list[Column], schema: T.StructType) -> DataFrame:
    out = joined.select(F.explode(F.array(*options)).alias("_r")).where(F.col("_r").isNotNull())
    return out.select(*[F.col(f"_r.{f.name}") for f in schema.fields], F.col(f"_r.{CLASS_COL}"))


def scd2_on_arrival(live: DataFrame, batch: DataFrame, key: Sequence[str],
                    schema: T.StructType) -> DataFrame:
    """Version live rows by arriving batch rows, each effective from its ``valid_from``.

    ``live`` needs to hold only the live rows whose key is in the batch.  A
    batch row equal to its live version in every column gives nothing; a
    differing one closes the live version the day before the batch row's
    ``valid_from`` (class ``close``) and opens the batch row (``open``); a
    batch row with no live version opens.  Live rows the batch does not
    touch are not returned: they stay where they are.
    """
    payload = [f.name for f in schema.fields]
    b = _side(batch.select(*payload), "b", "_b")
    c = _side(live.select(*payload), "c", "_c")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key]
    joined = b.join(c, cond, "left")
    has_live = F.col("c._c").isNotNull()
    changed = has_live & differs("c", "b", [p for p in payload if p not in key])
    close = {"valid_to": F.date_sub(F.col("b.valid_from"), 1), "valid_flag": F.lit(False)}
    closed = F.when(changed, _struct_of("c", schema, close, F.lit("close")))
    opened = F.when(~has_live | changed, _struct_of("b", schema, {}, F.lit("open")))
    return _explode(joined, [closed, opened], schema)


def end_absent(live: DataFrame, batch: DataFrame, key: Sequence[str], last_day: dt.date) -> DataFrame:
    """Live rows whose key the batch lacks, ended on ``last_day`` (class ``close``)."""
    b = batch.select(*[F.col(k).alias(f"_b_{k}") for k in key])
    ended = live.join(b, [live[k].eqNullSafe(b[f"_b_{k}"]) for k in key], "left_anti")
    return ended.withColumns({"valid_to": date_lit(last_day), "valid_flag": F.lit(False), CLASS_COL: F.lit("close")})


def scd2_on_change(current: DataFrame, source: DataFrame, key: Sequence[str],
                   tracked: Sequence[str], schema: T.StructType, as_of: dt.date,
                   surrogate: str, flag: str = "valid_flag") -> DataFrame:
    """Compare a rebuilt source with the live rows of a dimension.

    * a null-safe change in a tracked column closes the live row on
      ``as_of - 1`` and opens the source row on ``as_of`` (class ``open``,
      surrogate left NULL for key assignment);
    * a new key opens with the source's own ``valid_from``;
    * unchanged keys and keys absent from the source stay (``keep``).
    """
    payload = [f.name for f in schema.fields if f.name != surrogate]
    c = _side(current.select(*[f.name for f in schema.fields]), "c", "_c")
    s = _side(source.select(*payload), "s", "_s")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in key]
    joined = c.join(s, cond, "full_outer")
    has_c, has_s = F.col("c._c").isNotNull(), F.col("s._s").isNotNull()
    changed = has_c & has_s & differs("c", "s", tracked)
    close = {"valid_to": date_lit(as_of - dt.timedelta(days=1)), flag: F.lit(False)}
    live = F.when(has_c, F.when(changed, _struct_of("c", schema, close, F.lit("close")))
                  .otherwise(_struct_of("c", schema, {}, F.lit("keep"))))
    src_over = {surrogate: F.lit(None), "valid_to": date_lit(HIGH_DATE), flag: F.lit(True)}
    opened = F.when(changed, _struct_of("s", schema, {**src_over, "valid_from": date_lit(as_of)},
                                        F.lit("open"))) \
        .when(has_s & ~has_c, _struct_of("s", schema, src_over, F.lit("open")))
    return _explode(joined, [live, opened], schema)


def scd1_upsert(target: DataFrame, source: DataFrame, key: Sequence[str],
                schema: T.StructType, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Overwrite matching keys (NULLs included), insert new ones, keep absent ones.

    ``keep_cols`` (such as a surrogate) keep the target's value for matched keys.
    Classes: ``keep`` for untouched target rows, ``open`` for written rows.
    """
    names = [f.name for f in schema.fields]
    t = _side(target.select(*names), "t", "_t")
    s = _side(source.select(*[n for n in names if n not in keep_cols]), "s", "_s")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in key]
    joined = t.join(s, cond, "full_outer")
    has_s = F.col("s._s").isNotNull()
    fields = []
    for f in schema.fields:
        if f.name in keep_cols:
            v = F.col(f"t.{f.name}")
        else:
            v = F.when(has_s, F.col(f"s.{f.name}")).otherwise(F.col(f"t.{f.name}"))
        fields.append(v.cast(f.dataType).alias(f.name))
    cls = F.when(has_s, F.lit("open")).otherwise(F.lit("keep")).alias(CLASS_COL)
    return joined.select(*fields, cls)


def insert_missing(target: DataFrame, source: DataFrame, match_target: Column,
                   match_source: Column) -> DataFrame:
    """Source rows with no target row matching on an expression (anti join)."""
    t = target.select(match_target.alias("_m"))
    return source.join(t, match_source == t["_m"], "left_anti")
