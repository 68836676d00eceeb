"""Jobs over the text tables of an input folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, embeddings, fill_in_middle, license_scan, minhash, mixing, personal_data, quality, toxicity
from starloom.llm.labels import held_out
from starloom.llm.storage import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of 0.8 or more."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), minhash.NearDuplicateRule(width=4))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document."""
    return personal_data.span_report(personal_data.find_personal_data(read_table(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is held out from learning."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    apart = held_out("doc_id", 5, 0)
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels.where(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix that weighs its sources 5, 2, 1 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labelled documents is held out from learning."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    apart = held_out("doc_id", 3, 1)
    scored = quality.score_quality(docs, quality.train_quality(docs, labels.where(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def middle_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at two line ends for fill-in-the-middle training, with digests of the result."""
    framed = fill_in_middle.frame_texts(read_table(spark, folder, "documents"))
    return fill_in_middle.middle_digests(fill_in_middle.fill_in_middle(framed))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.license_report(license_scan.scan_licenses(read_table(spark, folder, "documents")))
