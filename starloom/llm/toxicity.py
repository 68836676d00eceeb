"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.labels import fit_logistic, training_sample

#: Look-alike Cyrillic and Greek letters, and digits and signs that stand for letters.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁɡαεικνορτυχ013457@$", "abekmhopctyxijsdgaeiknoptuxoieastas")
#: Abusive words that need no training, all of weight 3.
BASE_WORDS = ("idiot", "moron", "stupid", "scum", "worthless", "pathetic", "disgusting", "loser", "trash", "clown")
#: Harmless phrases that hold a word of the lexicon.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "class clown", "sore loser", "pond scum")
PREFIXES = range(4, 9)  # lengths of the word beginnings that can enter a learned lexicon


@dataclass
class Lexicon:
    """Weighted patterns and exception phrases, with the calibration of their sums.

    A pattern starts with a space, so it matches at the start of a word. One
    that also ends with a space matches the whole word only.
    """

    weights: Mapping[str, float] = field(default_factory=lambda: {f" {w} ": 3.0 for w in BASE_WORDS})
    exceptions: tuple[str, ...] = EXCEPTIONS
    calibration: np.ndarray = field(default_factory=lambda: np.array([2.0, -1.0]))

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            machine.add_word(pattern, (len(pattern), weight))
        for phrase in self.exceptions:
            machine.add_word(f" {phrase} ", (len(phrase) + 2, None))
        machine.make_automaton()
        return machine


def fold(text: str | None) -> str:
    """Lower-case words with look-alikes and digit substitutions undone, one space around each.

    Digits are letters only inside words that also hold letters.
    """
    plain = unicodedata.normalize("NFKC", text or "").lower()
    words = re.findall(r"[^\W_](?:[\w@$]*[^\W_])?|[@$]\w+", plain)
    return f" {' '.join(w.translate(LOOKALIKES) if not (w.isascii() and w.isalpha()) and not w.isdigit() else w for w in words)} "


def density(folded: str, machine: ahocorasick.Automaton) -> float:
    """Weight of the matched words, divided by a slowly growing function of the text's length.

    Each word counts once, with its heaviest pattern. Words inside an exception
    phrase don't count.
    """
    heaviest: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in machine.iter(folded):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        elif weight > heaviest.get(start, 0.0):
            heaviest[start] = weight
    total, reach, phrases = 0.0, 0, iter(sorted(excused) + [(len(folded), 0)])
    begin, stop = next(phrases)
    for start, weight in sorted(heaviest.items()):
        while begin <= start:  # phrases that begin before the word; `reach` is where the longest ends
            reach = max(reach, stop)
            begin, stop = next(phrases)
        total += weight if start >= reach else 0.0
    return total / np.log2(2 + folded.count(" ") / 50)


def _learn_weights(sample: DataFrame, least_evidence: float, least_weight: float) -> dict[str, float]:
    """Log odds of the word beginnings and words that mark toxic documents.

    The evidence of a pattern is the log-likelihood ratio of its toxic and
    clean document counts against the shares of the whole sample.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = set(fold(text).split())
                found[label].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n})
                found[label][""] += 1
        both = found[0].keys() | found[1].keys()
        yield pd.DataFrame({"pattern": list(both), "toxic": [found[1][k] for k in both], "clean": [found[0][k] for k in both]})

    counts = sample.mapInPandas(count, "pattern string, toxic long, clean long").groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = counts.where("pattern = ''").first()
    toxic, clean = (totals.toxic, totals.clean) if totals else (0, 0)
    if not toxic or not clean:
        return {}
    share = lambda part, whole: F.when(F.col(part) > 0, F.col(part) * F.log(F.col(part) / (F.col("toxic") + F.col("clean")) / whole)).otherwise(0.0)
    evidence = share("toxic", toxic / (toxic + clean)) + share("clean", clean / (toxic + clean))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    kept = counts.where("pattern <> ''").select("pattern", weight.alias("weight"), evidence.alias("evidence"))
    # the sample is bounded, and so are the patterns that pass
    return {r.pattern: r.weight for r in kept.where((F.col("weight") >= least_weight) & (F.col("evidence") >= least_evidence)).collect()}


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = 10_000, least_evidence: float = 13.0, least_weight: float = 3.0) -> Lexicon:
    """Extend the base lexicon from labelled documents and calibrate its sums.

    labels: doc_id, toxic (0/1). Fits on at most `rows` labelled documents. A
    pattern enters when its log odds reach `least_weight` and its evidence
    `least_evidence`; the default holds chance finds among 100,000 patterns off. Without labelled documents the base lexicon and
    its default calibration stay.
    """
    sample = training_sample(docs, labels, "toxic", rows)
    base = Lexicon()
    lexicon = Lexicon(_learn_weights(sample, least_evidence, least_weight) | base.weights)
    measured = _densities(sample, lexicon, "label").toPandas()  # at most `rows` rows of two numbers
    if measured["label"].nunique() == 2:
        lexicon.calibration = fit_logistic(measured[["density"]].to_numpy(), measured["label"].to_numpy(), balanced=True)
    return lexicon


def _densities(docs: DataFrame, lexicon: Lexicon, *columns: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in batches:
            values = [density(fold(t.as_py()), machine) for t in batch.column("text")]
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(values, pa.float64())], names=[*columns, "density"])

    kinds = dict(docs.dtypes)
    return docs.select(*columns, "text").mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in columns), "density double"]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, density (normalised lexicon weight) and score (0 to 1) of every document.

    docs: doc_id, text. Only the text enters the score. Null and empty texts
    match nothing and get the score of a clean text. Repeated rows are scored
    alike; an empty table gives no rows.
    """
    slope, shift = map(float, lexicon.calibration)
    return _densities(docs, lexicon, "doc_id").withColumn("score", 1 / (1 + F.exp(-(slope * F.col("density") + shift))))
