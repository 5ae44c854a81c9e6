"""Shared helpers for model-based filters: training examples and probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import select_keyed_texts
from farelake.llm.scratch import materialize

# Each row is just an id and a label, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_LABELS = 5_000_000


def build_training_examples(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Materialize the distinct pairs of ``text`` and ``label`` (0 or 1).

    Duplicates are dropped because they add no information. Labels that are null, neither 0 nor 1,
    or have no matching ``doc_id`` are ignored. A text with both labels yields one example for each.
    Labels are broadcast if there are at most :data:`MAX_BROADCAST_LABELS`.
    """
    # Deduplicate labels to avoid join fan-out against duplicate document rows.
    valid_labels = (
        labels.filter(F.col(label_column).cast("double").isin(0, 1))
        .select("doc_id", F.col(label_column).cast("int").alias("label"))
        .distinct()
    )
    join_strategy = (
        "broadcast" if valid_labels.count() <= MAX_BROADCAST_LABELS else "shuffle_hash"
    )
    joined = select_keyed_texts(documents).join(
        valid_labels.hint(join_strategy), "doc_id"
    )
    return materialize(joined.select("text", "label").distinct())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


class Calibration(NamedTuple):
    """Platt scaling: the probability of label 1 is ``sigmoid(slope * margin + intercept)``."""

    slope: float
    intercept: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each margin."""
        return sigmoid(self.slope * margins.astype(np.float64) + self.intercept)

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
    ) -> Calibration:
        """Fit with Newton's method, using ``counts`` as frequency weights.

        With a single class, the model predicts its smoothed prior for every margin. With no
        examples, it predicts 0.5.
        """
        counts = np.ones(len(labels)) if counts is None else counts
        num_pos = counts[labels == 1].sum()
        num_neg = counts[labels == 0].sum()
        params = np.array([0, np.log((num_pos + 1) / (num_neg + 1))])
        if not num_pos or not num_neg or np.ptp(margins) < 1e-9:
            return cls(*params.tolist())
        # Label smoothing keeps the slope finite when the classes are separable.
        targets = np.where(
            labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        features = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(candidate_params: np.ndarray) -> float:
            logits = features @ candidate_params
            return counts @ (np.logaddexp(0, logits) - targets * logits)

        for _ in range(100):
            predicted = sigmoid(features @ params)
            hessian = (features.T * counts * predicted * (1 - predicted)) @ features
            step = (
                np.linalg.pinv(hessian) @ features.T @ (counts * (predicted - targets))
            )
            while log_loss(params - step) > log_loss(params):
                step /= 2
            params -= step
            if np.abs(step).max() < 1e-7:
                break
        return cls(*params.tolist())
