"""Row numbers, running totals and list ranks that no single task or key has to carry alone."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import Scratch

_WITHIN = 33  # bits of monotonically_increasing_id() that count the rows of a partition


def number_rows(rows: DataFrame, order: Sequence[str | Column], scratch: Scratch, name: str) -> DataFrame:
    """Number rows 0, 1, 2, ... in sorted order, as column `at`.

    Sorts by ranges of the order and numbers each range on its own; one row per
    range then gives the offsets. An order without ties gives the same numbers
    in every run.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    saved = scratch.save(placed, name).withColumn("_range", F.shiftright("_place", _WITHIN))
    sizes = saved.groupBy("_range").count()
    before = F.sum("count").over(Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))  # one row per range, so it can be broadcast
    within = F.col("_place").bitwiseAND((1 << _WITHIN) - 1)
    return saved.join(F.broadcast(offsets), "_range").select(*rows.columns, (F.col("_offset") + within).alias("at"))


_KINDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))),
    "max": (F.max, F.greatest),
}


def running(rows: DataFrame, at: str, totals: dict[str, tuple[str, str]], length: int, group: str | None = None) -> DataFrame:
    """Add running totals in the order of `at`, which numbers the rows (of each group) 0, 1, 2, ...

    totals: new column -> (column, "sum", "xor" or "max"); nulls count as
    nothing. length: about how many rows the longest group has. Blocks of its
    square root are totalled side by side, then the blocks' totals.
    """
    size = max(1024, isqrt(length))
    keys = [group] if group else []
    blocked = rows.withColumn("_block", F.floor(F.col(at) / size).cast("long"))
    inside = Window.partitionBy(*keys, "_block").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = blocked.groupBy(*keys, "_block").agg(*[_KINDS[kind][0](column).alias(f"_{new}") for new, (column, kind) in totals.items()])
    carried = whole.select(*keys, "_block", *[_KINDS[kind][0](f"_{new}").over(earlier).alias(f"_{new}") for new, (_, kind) in totals.items()])
    partly = blocked.withColumns({new: _KINDS[kind][0](column).over(inside) for new, (column, kind) in totals.items()})
    joined = partly.join(carried.where("_block > 0"), [*keys, "_block"], "left")
    return joined.select(*rows.columns, *[_KINDS[kind][1](F.col(f"_{new}"), F.col(new)).alias(new) for new, (_, kind) in totals.items()])


def rank_list(links: DataFrame, head: int, scratch: Scratch, name: str = "list", base: int = 20_000) -> DataFrame:
    """Position of every element of a linked list.

    links: id, next (longs; null ends the list), starting at `head`. Returns id
    and rank, which counts from 0.

    Each round, chance picks about a quarter of the elements, no two of them in
    a row, and the element before takes them over. The list shrinks until at
    most `base` elements are left, which one task walks; then the elements taken
    over get their ranks back, round by round. All rounds together handle about
    eight times the elements, each time in one even shuffle.
    """
    rest = scratch.save(links.select("id", "next", F.lit(1).cast("long").alias("step")), f"{name}-0")
    rounds: list[DataFrame] = []
    while rest.count() > base:
        chance = lambda c: F.pmod(F.xxhash64(c, F.lit(len(rounds))), F.lit(2)) == 1
        takes = chance("id") & F.coalesce(~chance("next"), F.lit(False)) & F.col("next").isNotNull()
        sent = rest.select(
            F.when(takes, F.col("next")).otherwise(F.col("id")).alias("id"),
            F.when(takes, F.col("id")).alias("taker"), F.when(takes, F.col("step")).alias("before"),
            F.when(~takes, F.struct("next", "step")).alias("own"),
        )
        met = scratch.save(sent.groupBy("id").agg(F.max("taker").alias("taker"), F.max("before").alias("before"), F.max("own").alias("own")), f"{name}-{len(rounds) + 1}")
        rounds.append(met.where("taker is not null").select("id", "taker", "before"))
        rest = met.select(F.coalesce("taker", "id").alias("id"), "own.next", (F.coalesce("before", F.lit(0)) + F.col("own.step")).alias("step"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        left = pd.concat(parts)
        after = dict(zip(left["id"].tolist(), zip(left["next"].tolist(), left["step"].tolist())))
        ids, ranks, here, rank = [], [], head, 0
        while here in after:
            ids.append(here)
            ranks.append(rank)
            here, step = after[here]
            rank += step
        yield pd.DataFrame({"id": ids, "rank": ranks}, dtype="int64")

    filled = rest.select("id", F.coalesce("next", F.lit(-1)).alias("next"), "step")  # ids are not negative
    ranks = scratch.save(filled.repartition(1).mapInPandas(walk, "id long, rank long"), f"{name}-ranks")
    for no, taken in reversed(list(enumerate(rounds))):
        back = taken.join(ranks.withColumnRenamed("id", "taker"), "taker").select("id", (F.col("rank") + F.col("before")).alias("rank"))
        ranks = scratch.save(ranks.unionByName(back), f"{name}-ranks-{no}")
    return ranks
