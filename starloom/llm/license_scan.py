r"""Licence notices in documents, by an exact set-similarity join of text blocks and templates.

Everything here runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import Scratch


@dataclass(frozen=True)
class Template:
    """A licence wording. A phrase must stand word for word; other texts may differ and be reordered."""

    label: str
    text: str
    phrase: bool = False


#: Wordings looked for unless others are given, in lower case.
TEMPLATES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at www apache org"),
    Template("gpl", "licensed under the gnu general public license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("lgpl", "licensed under the gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    Template("all-rights-reserved", "no part of this publication may be reproduced without the prior written permission of the publisher"),
)


def words_of(text: Column) -> Column:
    r"""Lower-case words: runs of ASCII letters, digits and characters beyond ASCII."""
    # the only two characters whose lower case would bring in an ASCII letter
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(plain), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _width(words: int) -> int:
    """Half the length of the blocks that templates of so many words are compared with."""
    return max(8, 1 << (words - 1).bit_length())


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, percent: int = 90) -> DataFrame:
    """Licence notices of every document.

    docs: doc_id, text. A document is cut into overlapping blocks of twice a
    template's length, so that every passage of that length lies whole in one.
    A template is found in a block that holds `percent` of its distinct words;
    a phrase also needs its words to stand there one after the other.

    Returns one row per row of docs: doc_id, n_words, n_places (places where a
    phrase starts), first_word and last_word (the smallest and largest of them,
    counted from 0), phrase_labels and labels (phrases, and all; distinct and
    sorted) and score (the largest share of a template's words found). Null and
    empty texts hold nothing. Whole texts are read.

    Words are ranked by how many documents hold them, rarest first. A template
    can only reach its share if one of its first words in that order is in the
    block, so blocks without one are dropped before any join. The join on these
    words is followed by a length and a position filter and the exact count.
    The templates are part of the plan and are meant to number a few thousand
    at most.
    """
    scratch = Scratch(docs.sparkSession)
    wordings = [t.text.split() for t in templates]
    vocabulary = sorted({w for wording in wordings for w in wording})
    held = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), _strings(vocabulary))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}  # one row per template word at most
    ranked = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(ranked)}

    rules, first_words = [], {}
    for no, (template, wording) in enumerate(zip(templates, wordings)):
        tokens = sorted(set(wording), key=rank.get)
        needed, width = -(-percent * len(tokens) // 100), _width(len(wording))
        for word in tokens[: len(tokens) - needed + 1]:
            first_words.setdefault(width, set()).add(word)
            rules.append(F.struct(
                F.lit(no).alias("template"), F.lit(width).alias("width"), F.lit(word).alias("word"), _strings(tokens).alias("tokens"), F.lit(needed).alias("needed"),
                F.lit(template.label).alias("label"), F.lit(template.phrase).alias("phrase"), _strings(wording).alias("wording"),
            ))

    # one pass over the texts keeps the blocks that any template can match, and numbers the rows for good
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    size = F.size("words")

    def blocks(width: int, rare: set[str]) -> Column:
        starts = F.when(F.arrays_overlap("words", _strings(sorted(rare))), F.sequence(F.lit(0), size - 1, F.lit(width)))
        cut = F.transform(starts, lambda s: F.struct(F.lit(width).alias("width"), s.alias("start"), F.slice("words", s + 1, 2 * width).alias("words")))
        return F.coalesce(F.filter(cut, lambda b: F.arrays_overlap(b["words"], _strings(sorted(rare)))), F.array().cast("array<struct<width:int,start:int,words:array<string>>>"))

    kept = F.concat(*[blocks(w, rare) for w, rare in sorted(first_words.items())]) if first_words else F.array().cast("array<struct<width:int,start:int,words:array<string>>>")
    marked = scratch.save(words.select(F.monotonically_increasing_id().alias("row"), "doc_id", size.cast("long").alias("n_words"), kept.alias("blocks")), "blocks")
    found = _found_notices(marked, rules, ranked) if rules else None

    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    empty = [none("n_places", "long"), none("first_word", "long"), none("last_word", "long"), none("phrases", "array<string>"), none("every", "array<string>"), none("score", "double")]
    rows = marked.select("row", "doc_id", "n_words")
    joined = rows.join(found, "row", "left") if found is not None else rows.select("*", *empty)
    text = lambda name: F.coalesce(F.array_join(F.array_sort(name), ","), F.lit(""))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_places", F.lit(0).cast("long")).alias("n_places"), "first_word", "last_word",
        text("phrases").alias("phrase_labels"), text("every").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _found_notices(marked: DataFrame, rules: list[Column], ranked: list[str]) -> DataFrame:
    """Join blocks and templates on their rare words; one row per document with a notice."""
    postings = marked.sparkSession.range(1).select(F.inline(F.array(*rules)))
    blocks = marked.select("row", F.inline("blocks")).withColumn("held", F.array_intersect(_strings(ranked), "words"))  # rarest first
    pairs = blocks.withColumn("word", F.explode("held")).join(F.broadcast(postings), ["width", "word"])  # as many rows as template words
    common = F.array_intersect("tokens", "held")
    left = lambda of: F.size(of) - F.array_position(of, F.col("word")).cast("int") + 1
    likely = (F.size("held") >= F.col("needed")) & (F.least(left("tokens"), left("held")) >= F.col("needed"))
    matched = pairs.where(likely).withColumn("common", common).where((F.size("common") >= F.col("needed")) & (F.col("common")[0] == F.col("word")))
    # a phrase belongs to the block in whose first half it starts
    offsets = F.sequence(F.lit(0), F.least("width", F.size("words")) - 1)
    places = F.when(F.col("phrase"), F.filter(offsets, lambda p: F.slice("words", p + 1, F.size("wording")) == F.col("wording")))
    placed = matched.withColumn("places", places).where("not phrase or size(places) > 0")
    return placed.groupBy("row").agg(
        F.coalesce(F.sum(F.when(F.col("phrase"), F.size("places")).cast("long")), F.lit(0)).alias("n_places"),
        F.min(F.col("start") + F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.col("start") + F.array_max("places")).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("phrases"),
        F.collect_set("label").alias("every"),
        F.max(F.size("common") / F.size("tokens")).alias("score"),
    )


def license_report(found: DataFrame) -> DataFrame:
    """The result of scan_licenses() under the names of the licence report."""
    return found.withColumnsRenamed({"n_places": "n_base", "phrase_labels": "base_labels"})
