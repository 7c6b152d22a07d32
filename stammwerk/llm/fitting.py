"""Shared training utilities for model-based operators: bounded sampling, a fixed test fold and logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
NEWTON_STEPS = 50


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return true for the 20% of ids in the test fold, whose labels are excluded from training."""
    return F.crc32(F.col(id_column).cast("string")) % FOLDS == 0


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest key hashes. The sample does not depend on partitioning."""
    key_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 52))
    oversample_fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(oversample_fraction * (1 << 52)))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def sample_labels(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return `doc_id` and a boolean `label` for up to `max_rows` documents. Nulls are dropped; conflicts resolve to true."""
    non_null = labels.select(
        F.col("doc_id").cast("long"), (F.col(column).cast("int") != 0).alias("label")
    ).dropna()
    return bounded_sample(
        non_null.groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id",
        max_rows,
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def linear_log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the log-odds of a linear model. The last element of `weights` is the intercept."""
    return features @ weights[:-1] + weights[-1]


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    prior: Sequence[float] | None = None,
) -> np.ndarray:
    """Fit logistic regression weights for `linear_log_odds` using damped Newton steps.

    The `ridge` penalty shrinks the weights towards `prior`, which is returned unchanged if there are no rows.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    prior = np.zeros(design.shape[1]) if prior is None else np.asarray(prior, float)

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return (design @ weights.astype(design.dtype)).astype(float)

    def loss(weights: np.ndarray) -> float:
        logits = log_odds(weights)
        return np.sum(np.logaddexp(0, logits) - targets * logits) + ridge / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights, current_loss = prior, loss(prior)
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(log_odds(weights))
        gradient = design.T @ (probabilities - targets).astype(design.dtype) + ridge * (
            weights - prior
        )
        weighted_design = (
            design
            * np.sqrt(probabilities * (1 - probabilities) + 1e-12).astype(design.dtype)[
                :, None
            ]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + ridge * np.eye(len(prior)), gradient
        )
        while gradient @ step > 1e-3 and loss(weights - step) > current_loss:
            step /= 2
        if gradient @ step <= 1e-3:
            break
        weights = weights - step
        current_loss = loss(weights)
    return weights


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, prior: Sequence[float]
) -> np.ndarray:
    """Fit Platt scaling on one or more score columns. Label smoothing prevents overconfidence on separable classes."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    return fit_logistic(scores, targets, ridge=0.1, prior=prior)
