"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes (spark, docs, folder), with the whole table that the stage
before it kept, and returns a DataFrame. `folder` holds the labels and the
benchmark. All stages but the last keep the columns of documents, further ones
included.

Documents with a null or empty text hold nothing a stage looks for, so all
stages keep them, though a mix takes no words from them. Rows that repeat a
doc_id are one document: near-duplicate removal leaves one of them. Empty
tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, minhash, mixing, personal_data, toxicity
from starloom.llm.storage import Scratch, read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under 0.5."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"))
    return _without(docs, toxicity.score_toxicity(docs, lexicon).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    copies = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    kept = _without(docs, Scratch(spark).save(copies, "copies"))  # found once, used twice
    repeated = docs.groupBy("doc_id").count().where("count > 1")  # rare, so the other rows needn't be shuffled
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them, numbered by copy."""
    return mixing.repeat_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    scratch = Scratch(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
    return docs
