"""Logistic regression on a bounded sample of sparse rows."""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 100
# Additive smoothing: the number of uninformative pseudo-rows added to every feature.
_PRIOR_ROWS = 4
# Entries per batch. Bounds memory use, since NumPy upcasts indices and values to 64 bits.
_PART_ENTRIES = 2**19


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        total = np.zeros(self.height)
        for rows, columns, values in self._parts():
            total += np.bincount(rows, values * weights[columns], self.height)
        return total

    def transposed(self, width: int) -> "SparseRows":
        """Return the transpose, which has ``width`` rows."""
        return SparseRows(self.columns, self.rows, self.values, width)

    def pattern(self) -> "SparseRows":
        """Return the sparsity pattern, with every stored value replaced by 1."""
        return self._replace(values=np.broadcast_to(np.float32(1), len(self.values)))

    def _parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(self.values), _PART_ENTRIES):
            batch = slice(start, start + _PART_ENTRIES)
            yield self.rows[batch], self.columns[batch], self.values[batch]


class LinearModel(NamedTuple):
    """A linear model over sparse features and a few dense features."""

    sparse: np.ndarray
    dense: np.ndarray
    bias: float

    def probabilities(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        return _sigmoid(sparse.times(self.sparse) + dense @ self.dense + self.bias)


def fit_logistic(
    sparse: SparseRows,
    width: int,
    dense: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression to the rows labelled 0 or 1, ignoring NaN labels.

    The ridge penalty is adaptive: the more significant a sparse feature's association with the
    label, the less it is regularized. With far more words than rows, a uniform penalty would
    spread the weight over words that appear in the positive rows only by chance.
    """
    has_label = ~np.isnan(labels)
    target = np.nan_to_num(labels)
    num_positive = target.sum()
    num_labels = has_label.sum()
    if num_positive in (0, num_labels):
        odds = (
            (num_positive + 0.5) / (num_labels - num_positive + 0.5)
            if num_labels
            else 1e-6
        )
        return LinearModel(np.zeros(width), np.zeros(dense.shape[1]), np.log(odds))

    scales = (
        _log_ratio_lower_bound(sparse.transposed(width), has_label, target > 0) ** 3
    )
    active_features = np.flatnonzero(scales)
    mask = (scales > 0)[sparse.columns] & has_label[sparse.rows]
    columns = sparse.columns[mask]
    reindexed = (np.cumsum(scales > 0) - 1)[columns]
    values = sparse.values[mask] * scales[columns]
    scaled = SparseRows(
        sparse.rows[mask].astype(np.intp), reindexed, values, sparse.height
    )
    transposed = scaled.transposed(len(active_features))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = (
            scaled.times(weights) + dense @ weights[len(active_features) :] + params[-1]
        )
        loss = (np.logaddexp(0, logits) - target * logits) @ has_label
        loss += penalty * weights @ weights / 2
        error = (_sigmoid(logits) - target) * has_label
        gradient = (
            np.concatenate([transposed.times(error), error @ dense]) + penalty * weights
        )
        return loss, np.append(gradient, error.sum())

    solution = _minimize(
        loss_and_gradient, np.zeros(len(active_features) + dense.shape[1] + 1)
    )
    scales[active_features] *= solution[: len(active_features)]
    return LinearModel(scales, solution[len(active_features) : -1], solution[-1])


def _log_ratio_lower_bound(
    by_feature: SparseRows, has_label: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Return a lower confidence bound on each feature's positive-to-negative log frequency ratio.

    Frequencies use feature values rather than row counts, so a word that dominates a few positive
    rows scores highly even if it also appears occasionally in long negative rows. Features found
    in fewer than two positive rows score 0, as one row is insufficient evidence.
    """
    positive_sums, negative_sums = map(
        by_feature.times, (is_positive, has_label & ~is_positive)
    )
    positive_counts, total_counts = map(
        by_feature.pattern().times, (is_positive, has_label)
    )
    prior = _PRIOR_ROWS / (total_counts.sum() or 1)
    frequencies = [
        sums / (sums.sum() or 1) + prior for sums in (positive_sums, negative_sums)
    ]
    bound = np.log(frequencies[0] / frequencies[1]) - 2 / np.sqrt(positive_counts + 0.5)
    return np.maximum(bound, 0) * (positive_counts > 1)


def _minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize a convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta / (grad_delta @ grad_delta))
        else:
            step = step / max(np.linalg.norm(step), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )

        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        improvement = loss - trial[0]
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-5 * loss:
            break
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
