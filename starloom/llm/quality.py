"""Text quality from how well dictionaries of good and bad text compress it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.labels import fit_logistic, logistic, training_sample

LEVEL = 3
BLOCK = 4096  # bytes compressed at once, so a long text leans on the dictionary as much as a short one


@dataclass
class CompressionModel:
    """Dictionaries trained on bad and good text, and the calibration of the size difference."""

    bad: bytes
    good: bytes
    calibration: np.ndarray

    def compressors(self) -> tuple[zstandard.ZstdCompressor, ...]:
        options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        return tuple(zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None, **options) for d in (self.bad, self.good))


def size_features(text: str | None, compressors: tuple[zstandard.ZstdCompressor, ...]) -> tuple[float, float]:
    """Compressed-size difference (bad minus good) and good size, each per byte of text."""
    data = (text or "").encode()
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]
    bad, good = (sum(len(c.compress(b)) for b in blocks) for c in compressors)
    return (bad - good) / (len(data) + 20), good / (len(data) + 20)


def _expand(features: np.ndarray) -> np.ndarray:
    """The size difference, and its products with the compressed size for calibration."""
    difference, size = features[:, 0] * 10, features[:, 1]
    return np.column_stack([difference, difference * size, size, size**2])


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 8_000, dictionary_bytes: int = 112_640, sample_bytes: int = 8_000_000) -> CompressionModel:
    """Fit the dictionaries and the calibration on at most `rows` labelled documents.

    labels: doc_id, quality (0/1). Half of the sample trains the dictionaries,
    with whole texts up to `sample_bytes` per class, the other half the
    calibration. A class with too little text for a dictionary does without.
    """
    sample = training_sample(docs, labels, "quality", rows).withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    texts: tuple[list[bytes], list[bytes]] = ([], [])
    room = [sample_bytes, sample_bytes]
    for row in sample.where("half = 0 and text <> ''").toLocalIterator():
        data = row.text.encode()
        if len(data) <= room[row.label]:
            room[row.label] -= len(data)
            texts[row.label].append(data)
    model = CompressionModel(*(_dictionary(t, dictionary_bytes) for t in texts), np.zeros(5))
    measured = _sizes(sample.where("half = 1"), model, "label").toPandas()  # at most `rows` rows of three numbers
    model.calibration = fit_logistic(_expand(measured[["difference", "size"]].to_numpy()), measured["label"].to_numpy(), penalty=1e-4, balanced=True)
    return model


def _dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, texts)) // 8), texts, k=256, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few or too short texts
        return b""


def _sizes(docs: DataFrame, model: CompressionModel, column: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            pairs = np.array([size_features(t.as_py(), compressors) for t in batch.column("text")]).reshape(-1, 2)
            scores = logistic(_expand(pairs), model.calibration)
            yield pa.RecordBatch.from_arrays([batch.column(column), *map(pa.array, (*pairs.T, scores))], names=[column, "difference", "size", "score"])

    kind = dict(docs.dtypes)[column]
    return docs.select(column, "text").mapInArrow(run, f"{column} {kind}, difference double, size double, score double")


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """doc_id, difference (normalised size difference), size and score (0 to 1) of every document.

    docs: doc_id, text. Only the text enters the score. Null and empty texts
    have sizes like any other and get a score; repeated rows are scored alike.
    An empty table gives no rows.
    """
    return _sizes(docs, model, "doc_id")
