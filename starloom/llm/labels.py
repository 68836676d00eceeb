"""Bounded samples of labelled documents, and score calibration, for the learned scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` labelled documents (doc_id, text, label), the same ones in every run.

    labels: doc_id and the named 0/1 column; null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id", "label"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `rows` rows of two numbers


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, balanced: bool = False) -> np.ndarray:
    """Weights and intercept of a penalised logistic regression, by Newton's method.

    Labels of a single class give a constant score on that class's side.
    """
    x = np.column_stack([features, np.ones(len(features))]) if len(features) else np.zeros((0, features.shape[1] + 1))
    weights = np.zeros(x.shape[1])
    if len(set(labels.tolist())) < 2:
        weights[-1] = 3.0 if len(labels) and labels[0] else -3.0
        return weights
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) if balanced else np.ones(len(labels))
    ridge = penalty * len(labels) * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (p - labels)) + ridge @ weights
        curve = (x * (importance * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores between 0 and 1."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
