"""The corpus pipeline over a small corpus that is made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate int, copies int, seed int, from_source string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark, and the documents' texts by id."""
    rng = np.random.default_rng(6)
    prose = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 3000, n))
    item = "".join(rng.choice(list("abcdefghijklmnop"), 160))
    texts = {i: prose(60) for i in range(40)}
    texts |= {40: None, 41: "", 42: texts[3], 43: texts[4] + " end", 44: f"{prose(30)} {item} {prose(30)}", 45: "you idiot moron scum " + prose(5), 46: "mail ann@host.com " + prose(20)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), 1, 2, 3, "clash") for i, t in texts.items()]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[7]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


DROPPED = {"toxicity": {45}, "near_duplicates": {42, 43}, "benchmark_leaks": {44}, "personal_data": set()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_drops_only_what_it_looks_for(spark, corpus, name, stage):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    assert stage(spark, docs.limit(0), folder).count() == 0
    if name == "source_mix":
        assert result.columns == [*docs.columns, "copy"] and {r.rate for r in result.collect()} == {1}
        return
    assert result.columns == docs.columns
    found = result.collect()
    assert {r.doc_id for r in found} == set(texts) - DROPPED[name]
    assert len(found) == len(texts) - len(DROPPED[name]) + (name != "near_duplicates")  # document 7 is there twice
    if name == "personal_data":
        changed = {r.doc_id: r.text for r in found if r.text != texts[r.doc_id]}
        assert changed == {46: texts[46].replace("ann@host.com", "[email]")}


def test_the_whole_run(spark, corpus):
    folder, texts = corpus
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(texts) - {42, 43, 44, 45} and len(mixed) > 20
    assert len({(r.doc_id, r.copy) for r in mixed}) == len(mixed)
