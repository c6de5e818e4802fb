"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

All grades share one weight vector, and ordered thresholds divide its score into grades:
``P(grade above the k-th) = sigmoid(score - threshold[k])``.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

FEATURE_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    @classmethod
    def of(cls, examples: Sequence[np.ndarray]) -> "SparseRows":
        """Build a matrix with one row per array of ``FEATURE_DTYPE`` records."""
        entries = np.concatenate([np.empty(0, FEATURE_DTYPE), *examples])
        rows = np.repeat(np.arange(len(examples)), list(map(len, examples)))
        return cls(rows, entries["column"], entries["value"], len(examples))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``, given one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def column_sums(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted column sums ``X.T @ weights``, given one weight per row."""
        return np.bincount(self.columns, self.values * weights[self.rows], n_columns)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, numerically stable for very large and infinite values."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    examples: Sequence[np.ndarray],
    levels: np.ndarray,
    most_weights: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model and return the selected columns, their weights and the thresholds.

    Each example is an array of ``FEATURE_DTYPE`` records with distinct columns. ``levels`` are the
    labels 0, 1, ..., all of which must occur. A sample has far fewer rows than a vocabulary has
    words, so only the ``most_weights`` columns most correlated with a split between two grades are
    selected. The weaker a column's correlation, the stronger its effective ridge ``penalty``.
    """
    columns, scales = _screen_features(examples, levels, most_weights)
    selected = SparseRows.of(
        [row[np.isin(row["column"], columns, True)] for row in examples]
    )
    indices = np.searchsorted(columns, selected.columns)
    scaled = selected._replace(
        columns=indices, values=selected.values * scales[indices]
    )
    n_features = len(columns)
    n_thresholds = levels.max()
    means = scaled.column_sums(np.full(len(levels), 1 / len(levels)), n_features)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Compute the thresholds, applying softplus to the gaps so that they stay ordered."""
        first = params[n_features : n_features + 1]
        gaps = params[n_features + 1 :]
        return np.cumsum([*first, *np.logaddexp(0, gaps)])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        scores = scaled.times(weights) - means @ weights
        edges = np.array([-np.inf, *compute_thresholds(params), np.inf])
        z_upper = scores - edges[levels + 1]
        z_lower = edges[levels] - scores
        gap_factor = np.maximum(-np.expm1(-np.diff(edges)), 1e-12)[levels]
        loss = np.sum(
            np.logaddexp(0, z_upper) + np.logaddexp(0, z_lower) - np.log(gap_factor)
        )

        gap_term = 1 / gap_factor - 1
        edge_grad = np.bincount(levels, sigmoid(z_lower) + gap_term, n_thresholds + 2)
        edge_grad -= np.bincount(
            levels + 1, sigmoid(z_upper) + gap_term, n_thresholds + 2
        )
        gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * [
            1,
            *sigmoid(params[n_features + 1 :]),
        ]
        score_grad = sigmoid(z_upper) - sigmoid(z_lower)
        weight_grad = (
            scaled.column_sums(score_grad, n_features) - means * score_grad.sum()
        )
        gradient = np.concatenate([weight_grad + penalty * weights, gap_grad])
        return loss + penalty * weights @ weights / 2, gradient

    fitted = _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + n_thresholds))
    return (
        columns,
        fitted[:n_features] * scales,
        compute_thresholds(fitted) + means @ fitted[:n_features],
    )


def _screen_features(
    examples: Sequence[np.ndarray], levels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most relevant columns, sorted by index, and a scale factor for each.

    Starting from the top, each grade is compared with all grades above it. A column's relevance is
    its highest squared correlation, and its scale is that divided by its standard deviation.
    """
    n_columns = 1 + max(example["column"].max(initial=0) for example in examples)
    (sums, sq_sums, relevance), count = np.zeros((3, n_columns)), 0
    for level in range(levels.max(), -1, -1):
        mean_above, n_above = sums / max(count, 1), count
        for row in np.flatnonzero(levels == level):
            columns = examples[row]["column"]
            values = examples[row]["value"].astype(np.float64)
            sums[columns] += values
            sq_sums[columns] += values**2
            count += 1
        variance = np.maximum(sq_sums / count - (sums / count) ** 2, 1e-12)
        r_squared = (
            (mean_above - sums / count) ** 2 / variance * n_above / (count - n_above)
        )
        np.maximum(relevance, r_squared, out=relevance)
    columns = np.sort(np.argsort(-relevance, kind="stable")[:max_features])
    columns = columns[relevance[columns] > 0]
    return columns, relevance[columns] / np.sqrt(variance[columns])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` from ``x`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history: deque = deque(maxlen=12)
    for _ in range(200):
        direction, alphas = gradient.copy(), []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction -= alphas[-1] * y
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += s * (alpha - y @ direction / (s @ y))

        for step in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(x - step * direction)
            if new_loss <= loss - 1e-4 * step * gradient @ direction:
                break
        if not new_loss < loss * (1 - 1e-5):
            break
        if direction @ (gradient - new_gradient) > 0:
            history.append((-step * direction, new_gradient - gradient))
        x = x - step * direction
        loss = new_loss
        gradient = new_gradient
    return x
