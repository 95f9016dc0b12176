"""Sparse logistic regression on a bounded training sample."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format with `height` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of_sets(cls, index_lists: Sequence[Sequence[int]]) -> "Sparse":
        """Build a count matrix with one row per list of column indices."""
        rows = np.repeat(
            np.arange(len(index_lists)), [len(indices) for indices in index_lists]
        )
        columns = np.concatenate([[], *index_lists]).astype(np.intp)
        return cls(rows, columns, np.ones(len(rows)), len(index_lists))

    def plus(self, other: "Sparse", factor: float = 1.0) -> "Sparse":
        rows = np.r_[self.rows, other.rows]
        columns = np.r_[self.columns, other.columns]
        return Sparse(
            rows, columns, np.r_[self.values, factor * other.values], self.height
        )

    def transposed(self, n_columns: int) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, n_columns)

    def times(self, dense: np.ndarray) -> np.ndarray:
        products = [
            np.bincount(self.rows, self.values * column[self.columns], self.height)
            for column in dense.T
        ]
        return np.stack(products, axis=1).astype(float)


def log_probabilities(logits: np.ndarray) -> np.ndarray:
    """Return the row-wise log-softmax of `logits` after prepending a zero logit for the reference class 0."""
    all_logits = np.c_[np.zeros(len(logits)), logits]
    all_logits -= all_logits.max(axis=1, keepdims=True)
    return all_logits - np.log(np.exp(all_logits).sum(axis=1, keepdims=True))


def fit_logistic(
    features: Sparse,
    labels: np.ndarray,
    shape: tuple[int, int],
    l1: float,
    l2: float,
    pair_diffs: Sparse = Sparse.of_sets([]),
    non_negative: bool = False,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression by accelerated proximal gradient descent and return (weights, intercepts).

    The weights have the given `shape`: (features, classes excluding class 0). The objective is the sum of the log loss,
    an elastic-net penalty, and half the squared logits of `pair_diffs`, whose rows are differences between inputs that
    should score the same. Training stops when the objective's relative change over ten iterations is within
    `tolerance`.
    """
    n_features, n_outputs = shape
    # Append a constant feature whose weights are the intercepts.
    design = features.plus(Sparse.of_sets([[n_features]] * features.height))
    design_t = design.transposed(n_features + 1)
    pair_diffs_t = pair_diffs.transposed(n_features + 1)
    targets = np.eye(n_outputs + 1)[labels]
    # Diagonal preconditioning: scale steps per feature so that rare features converge as fast as frequent ones.
    squares = np.r_[design.values**2 / 4, pair_diffs.values**2]
    curvature = (
        np.bincount(np.r_[design.columns, pair_diffs.columns], squares, n_features + 1)
        + l2
    )[:, None]

    def compute_smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_probs = log_probabilities(design.times(params))
        logit_diffs = pair_diffs.times(params)
        return (
            ((logit_diffs**2).sum() + l2 * (params**2).sum()) / 2
            - (log_probs * targets).sum(),
            log_probs,
            logit_diffs,
        )

    def soft_threshold(params: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        weights = np.maximum(params - thresholds, 0) + (
            0 if non_negative else np.minimum(params + thresholds, 0)
        )
        return np.r_[weights[:-1], params[-1:]]

    previous = lookahead = np.zeros((n_features + 1, n_outputs))
    step, momentum, history = 1.0, 0, [np.inf] * 10
    while True:
        loss, log_probs, logit_diffs = compute_smooth_loss(lookahead)
        gradient = (
            design_t.times((np.exp(log_probs) - targets)[:, 1:])
            + pair_diffs_t.times(logit_diffs)
            + l2 * lookahead
        )
        while True:
            params = soft_threshold(
                lookahead - step * gradient / curvature, step * l1 / curvature
            )
            delta = params - lookahead
            new_loss = compute_smooth_loss(params)[0]
            if (
                new_loss
                <= loss
                + (gradient * delta + curvature * delta**2 / (2 * step)).sum()
                + 1e-9
            ):
                break
            step /= 2
        objective = new_loss + l1 * np.abs(params[:-1]).sum()
        if abs(history[-10] - objective) <= tolerance * objective:
            return params[:-1], params[-1]
        momentum = momentum + 1 if objective < history[-1] else 0
        previous, lookahead, step = (
            params,
            params + momentum / (momentum + 3) * (params - previous),
            step * 1.2,
        )
        history.append(objective)
