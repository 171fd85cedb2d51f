"""Bounded samples of labelled documents, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None,
                   most: int) -> DataFrame:
    """``doc_id, text, label`` of about ``most`` labelled documents, chosen by a hash of their ids.

    ``learn_from`` is a condition on ``doc_id`` that training rows must meet.
    Null labels and null texts are left out.  The ids chosen are at most
    ``most``, so they can be sent to every task that reads ``docs``.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    chosen = (usable.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression with few features, the intercept last (Newton's method)."""
    x = np.column_stack([features, np.ones(len(labels))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = logistic(x @ weights)
        slope = x.T @ (labels - chance) - penalty @ weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))
