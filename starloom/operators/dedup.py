"""Splitting duplicates into one survivor per key and the rejected copies.

The survivor of a key is the smallest row by the entity's ordering (NULLs
last), with the row identity as the final tie-break so exact copies are told
apart.  It is found with ``groupBy(key).agg(min(struct))``: the aggregate is
computed partially on the map side, so a key holding a large share of all rows
is reduced to one row per input partition before anything is shuffled.  The
rejected copies are the rows whose ordering struct is not the survivor's; the
join that finds them has one row per key on its build side, so a hot key can
be split across tasks by adaptive skew handling.  Where most keys occur once,
``split_duplicates`` ranks and joins only the rows of the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import sort_key
from starloom.operators.joins import sized_broadcast
from starloom.sources.tables import ROW_ID, with_row_identity

RANK = "_rank"
REPEATED = "_repeated"


def rank_rows(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Add a struct that totally orders rows: the entity ordering, then row identity."""
    df = with_row_identity(df)
    return (df.withColumn(RANK, F.struct(sort_key(order).alias("k"), F.col(ROW_ID).alias("id")))
            .drop(ROW_ID))


def pick_survivors(ranked: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, the smallest by rank; keeps the rank column."""
    others = [c for c in ranked.columns if c not in key and c != RANK]
    best = ranked.groupBy(*key).agg(
        F.min(F.struct(F.col(RANK), *[F.col(c) for c in others])).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in (RANK, *others)])


def rejected_copies(ranked: DataFrame, survivors: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every ranked row that is not its key's survivor."""
    best = survivors.select(*[F.col(k).alias(f"_b_{k}") for k in key],
                            F.col(RANK).alias("_best_rank"))
    cond = [ranked[k].eqNullSafe(best[f"_b_{k}"]) for k in key]
    return (ranked.join(best, cond, "inner")
            .where(F.col(RANK) != F.col("_best_rank"))
            .select(*[c for c in ranked.columns if c != RANK]))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys of more than one row. Only keys are shuffled, counted on the map side first."""
    return df.groupBy(*key).count().where("count > 1").select(*key)


def mark_repeated(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows with a flag, REPEATED, that tells whether their key has more than one row.

    Rows that a join has just brought together by a part of the key are not shuffled again.
    """
    return df.withColumn(REPEATED, F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1)


def by_repetition(df: DataFrame, key: Sequence[str],
                  repeated: DataFrame | Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows whose key occurs once, and the rows of all other keys.

    ``repeated`` takes the keys of repeated_keys() where they are stored already,
    or the flag of mark_repeated(), which needs no join.
    """
    if isinstance(repeated, Column):
        return df.where(~repeated), df.where(repeated)
    again = sized_broadcast((repeated_keys(df, key) if repeated is None else repeated).select(*[F.col(k).alias(f"_r_{k}") for k in key]))
    same = [df[k].eqNullSafe(again[f"_r_{k}"]) for k in key]
    return df.join(again, same, "left_anti"), df.join(again, same, "left_semi")


def split_duplicates(df: DataFrame, key: Sequence[str], order: Sequence[tuple[str, bool]],
                     repeated: DataFrame | Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (survivors, rejected copies); both keep the input's columns.

    A key group of n rows gives one survivor and n - 1 rejected rows. Rows whose
    key occurs once survive as they are; only the others are ranked and joined.
    ``repeated`` is passed on to by_repetition().
    """
    ranked = rank_rows(df, order)
    payload = [c for c in ranked.columns if c != RANK]
    single, several = by_repetition(ranked, key, repeated)
    survivors = pick_survivors(several, key)
    return single.select(*payload).unionByName(survivors.select(*payload)), rejected_copies(several, survivors, key)


def reject_rows(rejected: DataFrame, key: Sequence[str], cols: Sequence[str], reason: str | object,
                run_ts: dt.datetime) -> DataFrame:
    """Shape rejected rows for a reject log: key, logged columns, reason, timestamp."""
    reason_col = reason if not isinstance(reason, str) else F.lit(reason)
    return rejected.select(
        *key, *cols,
        reason_col.cast("string").alias("rejection_reason"),
        F.lit(run_ts).cast("timestamp_ntz").alias("rejection_timestamp"),
    )
