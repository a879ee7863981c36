"""Logistic regression on a bounded sample of sparse examples."""

from collections.abc import Sequence

import numpy as np

_STAGES = 10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    examples: Sequence[Sequence[int]],
    targets: np.ndarray,
    scales: np.ndarray,
    l1: float = 0.0,
    l2: float = 1.0,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit by accelerated proximal gradient descent and return (log-odds per feature, bias).

    Each example is a list of feature indices, and feature j has the value `scales[j]` wherever it
    occurs. Targets may be soft labels between 0 and 1. The bias has a prior of half an example per
    class, so it stays finite even if one class is missing.

    The `l1` penalty keeps most weights at zero. Each stage optimizes only the active set, which is
    recomputed from all features, so a large feature space is cheap and no feature is dropped
    permanently.
    """
    rows = np.repeat(np.arange(len(examples)), [len(example) for example in examples])
    columns = np.concatenate([[], *examples]).astype(np.intp)
    params = np.zeros(len(scales) + 1)
    n_stages = _STAGES if l1 else 1
    for _ in range(n_stages):
        logits = (
            np.bincount(rows, (params[:-1] * scales)[columns], len(targets))
            + params[-1]
        )
        gradient = (
            np.bincount(columns, (sigmoid(logits) - targets)[rows], len(scales))
            * scales
        )
        is_active = (params[:-1] != 0) | (np.abs(gradient) >= l1)
        entry_mask = is_active[columns]
        param_mask = np.append(is_active, True)
        coo_indices = rows[entry_mask], (np.cumsum(is_active) - 1)[columns[entry_mask]]
        subproblem = *coo_indices, targets, scales[is_active], l1, l2
        params[param_mask] = _proximal_gradient_descent(
            params[param_mask], *subproblem, steps // n_stages
        )
    return params[:-1] * scales, float(params[-1])


def _proximal_gradient_descent(
    params: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    targets: np.ndarray,
    scales: np.ndarray,
    l1: float,
    l2: float,
    steps: int,
) -> np.ndarray:
    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values[columns], len(targets))

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values[rows], len(scales))

    def compute_loss_and_residuals(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = sum_by_row(params[:-1] * scales) + params[-1]
        loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        bias_penalty = np.logaddexp(0, params[-1]) - params[-1] / 2
        return loss + bias_penalty, sigmoid(logits) - targets

    # The bias is the last coordinate. Each coordinate's step size is scaled by its own curvature.
    curvature = (
        np.append(sum_by_feature(np.ones(len(targets))) * scales**2, len(targets)) / 4
        + 1
    )
    penalty_mask = np.append(np.ones(len(scales)), 0)
    lookahead = params
    learning_rate = 1.0
    steps_since_restart = 0
    for _ in range(steps):
        loss, residuals = compute_loss_and_residuals(lookahead)
        gradient = np.append(
            sum_by_feature(residuals) * scales,
            residuals.sum() + sigmoid(lookahead[-1]) - 0.5,
        )
        while True:
            step_size = learning_rate / curvature
            updated = lookahead - step_size * gradient
            thresholded = np.maximum(np.abs(updated) - step_size * l1 * penalty_mask, 0)
            candidate = (
                np.sign(updated) * thresholded / (1 + step_size * l2 * penalty_mask)
            )
            delta = candidate - lookahead
            loss_bound = loss + gradient @ delta + delta @ (delta / step_size) / 2
            if compute_loss_and_residuals(candidate)[0] <= loss_bound + 1e-9 * abs(
                loss
            ):
                break
            learning_rate /= 2
        steps_since_restart = (
            0
            if (delta / step_size) @ (candidate - params) < 0
            else steps_since_restart + 1
        )
        params, lookahead = candidate, candidate + (
            candidate - params
        ) * steps_since_restart / (steps_since_restart + 3)
        learning_rate = min(learning_rate * 1.1, 1e3)
    return params
