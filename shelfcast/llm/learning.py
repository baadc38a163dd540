"""Shared classifier utilities for selecting labelled texts and calibrating scores into probabilities."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sigmoid
from shelfcast.llm.corpus import materialize_for_join, text_or_empty


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Join documents to `labels` (doc_id, label) and return doc_id, text and label.

    Labels other than 0 or 1 are ignored, and documents with conflicting labels are dropped. If `max_rows` is set,
    use a deterministic pseudo-random sample of that many labels.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", "label")
    )
    if max_rows is not None:
        valid_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_rows
        )
    return docs.select("doc_id", text_or_empty()).join(
        materialize_for_join(valid_labels, "labels"), "doc_id"
    )


def fit_logistic(
    model: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    prior: np.ndarray,
    l2_reg: float,
) -> np.ndarray:
    """Fit parameters by minimising log loss with L2 regularisation toward `prior`. With no labels, return `prior`.

    `model` returns each row's logit and its gradient. The fit uses Gauss-Newton with a backtracking line search,
    halving each step until the loss decreases.
    """

    def loss(params: np.ndarray) -> float:
        logits = model(params)[0]
        return (np.logaddexp(0, logits) - labels * logits).sum() + l2_reg / 2 * (
            (params - prior) ** 2
        ).sum()

    best_params = prior
    for _ in range(100):
        logits, jacobian = model(best_params)
        probs = sigmoid(logits)
        hessian = (jacobian.T * (probs * (1 - probs))) @ jacobian + l2_reg * np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, jacobian.T @ (labels - probs) - l2_reg * (best_params - prior)
        )
        step /= max(1.0, np.abs(step).max() / 4)
        while np.abs(step).max() > 1e-6 and loss(best_params + step) >= loss(
            best_params
        ):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        best_params = best_params + step
    return best_params
