"""Size-limited training samples and logistic regression fitting."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.reshape import first_per_key

_HASH_RANGE = 1 << 40
_MAX_NEWTON_STEPS = 50


class LinearModel(NamedTuple):
    """Log odds as a linear function of features."""

    bias: float
    weights: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.bias + features @ self.weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: LinearModel | None = None,
) -> LinearModel:
    """Fit an L2-regularized logistic regression using Newton's method.

    ``penalty`` shrinks the coefficients towards ``prior``. Empty input yields the prior unchanged.
    """
    design = np.column_stack([np.ones(len(features)), features])
    prior_coefs = (
        np.zeros(design.shape[1]) if prior is None else np.r_[prior.bias, prior.weights]
    )

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return log_loss + penalty / 2 * ((coefs - prior_coefs) ** 2).sum()

    coefs = prior_coefs.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (probs - labels) + penalty * (coefs - prior_coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-5:
            break
    return LinearModel(float(coefs[0]), coefs[1:])


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``key`` hashes, regardless of partitioning."""
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), _HASH_RANGE)
    # Pre-filter by hash so that each task does not send ``max_rows`` rows.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def labelled_sample(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``df``, one per doc_id, with a binary label column.

    Labels other than 0 or 1 are ignored. Documents with conflicting labels count as unlabelled.
    """
    valid_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .where("label = highest")
        .drop("highest")
    )
    joined = df.join(
        F.broadcast(bounded_sample(valid_labels, "doc_id", max_rows)), "doc_id"
    )
    hashed = joined.withColumn("row_hash", F.xxhash64(*df.columns))
    return first_per_key(hashed, ["doc_id"], ["row_hash"]).drop("row_hash")
