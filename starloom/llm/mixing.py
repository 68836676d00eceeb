"""Mixing of document sources to target weights by whole repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from starloom.llm.storage import Scratch

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Words that each source should contribute, one row per source.

    sizes: source, source_size. The sources take the weights in turn, ordered
    by code point with null last, and share the total size. A target stops at
    `most_repeats` times the source's size; what is left over goes to the other
    sources by weight. That fixed point gives each source
    min(most_repeats * size, level * weight), so the sources are ordered by the
    level at which they stop. Running sums give the level that would follow if
    all before a source had stopped; it rises up to the true one and falls
    after it. The windows see one row per source.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    stop = F.col("source_size") * float(most_repeats)
    weighed = weighed.withColumn("stop", stop).withColumn("stops_at", F.col("stop") / F.col("weight"))
    before = W.orderBy("stops_at", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    total = W.partitionBy()
    level = (F.sum("source_size").over(total) - F.coalesce(F.sum("stop").over(before), F.lit(0.0))) / (
        F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    reached = weighed.withColumn("level", level).withColumn("level", F.max("level").over(total))
    return reached.select("source", "source_size", F.least("stop", F.col("level") * F.col("weight")).alias("target"))


def repetition_rates(sized: DataFrame, weights: Sequence[float], most_repeats: int, seeds: int, scratch: Scratch) -> DataFrame:
    """from_source, source_size, target, rate and hash seed of each source.

    sized: doc_id, source, size. Among `seeds` hash seeds each source uses the
    one whose documents come nearest to its target; all are tried in one
    aggregation, so the choice is the same in every run.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = scratch.save(targets.withColumn("rate", rate), "rates").withColumnRenamed("source", "from_source")

    placed = sized.join(rates, F.col("source").eqNullSafe(F.col("from_source")))
    sums = [F.sum(F.when(_draw(F.lit(s)) < _fraction(), F.col("size")).otherwise(0)).alias(f"s{s}") for s in range(seeds)]
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    by_seed = placed.groupBy("from_source", "source_size", "target", "rate").agg(*sums)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{s}") - missing).alias("off"), F.lit(s).alias("seed")) for s in range(seeds)]))
    return scratch.save(by_seed.select("from_source", "source_size", "target", "rate", nearest["seed"].alias("seed")), "seeds")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seeds: int = 64) -> DataFrame:
    """How often each document enters the mix.

    docs: doc_id, text, source. Returns doc_id, source, size (words),
    source_size, target (words wanted from the source), copies and taken
    (copies * size). A source's repetition rate is target / source_size. Each
    document is taken floor(rate) times, plus once more when its seeded hash
    falls under the rate's fraction.

    A null text has size 0. Null sources form a source of their own. Sources
    without any word have target 0 and give no copies. Repeated rows are
    decided alike. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    sized = scratch.save(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    rates = repetition_rates(sized, weights, most_repeats, seeds, scratch)
    placed = sized.join(rates, F.col("source").eqNullSafe(F.col("from_source"))).withColumn("copies", _copies())
    return placed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seeds: int = 64) -> DataFrame:
    """The mixed corpus: every row of docs as often as mix_sources() takes it, with its number as `copy`.

    All columns stay, whatever their names; only an earlier `copy` is replaced.
    """
    scratch = Scratch(docs.sparkSession)
    sized = scratch.save(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    rates = repetition_rates(sized, weights, most_repeats, seeds, scratch).select("from_source", "rate", "seed")
    packed = docs.select("doc_id", "source", F.struct(*[c for c in docs.columns if c != "copy"]).alias("doc"))  # keeps its names apart
    placed = packed.join(rates, F.col("source").eqNullSafe(F.col("from_source"))).withColumn("copies", _copies()).where("copies > 0")
    return placed.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def _fraction() -> Column:
    return F.col("rate") - F.floor("rate")


def _copies() -> Column:
    return F.floor("rate") + (_draw(F.col("seed")) < _fraction()).cast("long")


def _draw(seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64("doc_id", seed), F.lit(2**40)) / float(2**40)
