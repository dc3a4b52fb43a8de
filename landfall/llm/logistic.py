"""Logistic regression and score calibration for a bounded sample of sparse feature vectors."""

from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import sum_segments

_GRADIENT_TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with ``width`` columns."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights[:-1] + weights[-1]``, where the last weight is the intercept."""
        return (
            sum_segments(weights.take(self.columns) * self.values, self.bounds)
            + weights[-1]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ residuals`` and append the sum of the residuals for the intercept."""
        weighted_values = np.repeat(residuals, np.diff(self.bounds)) * self.values
        return np.append(
            np.bincount(self.columns, weighted_values, self.width), residuals.sum()
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseRows, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return the weights, with the intercept last.

    The objective is the log loss plus ``penalty`` times half the squared norm of the weights, intercept included.
    Newton's method runs until the gradient norm is within tolerance or the line search fails to reduce the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.width + 1)
    while True:
        probs = sigmoid(features.times(weights))
        gradient = features.transposed_times(probs - targets) + penalty * weights
        if (
            np.linalg.norm(gradient)
            <= _GRADIENT_TOLERANCE * max(len(targets), 1) ** 0.5
        ):
            return weights
        step, current_loss = _solve_newton_step(
            features, probs * (1 - probs), penalty, gradient
        ), compute_loss(weights)
        candidates = (weights + step / 2**n_halvings for n_halvings in range(40))
        next_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < current_loss
            ),
            None,
        )
        if next_weights is None:
            return weights
        weights = next_weights


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to log odds (Platt, 1999).

    Labels are smoothed using the class counts to avoid overconfidence on small, perfectly separated samples.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = SparseRows(
        np.zeros(len(margins), np.int64), margins, np.arange(len(margins) + 1), 1
    )
    slope, intercept = fit_logistic(features, targets, penalty=1e-6)
    return float(slope), float(intercept)


def _solve_newton_step(
    features: SparseRows, curvature: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, until the residual norm is at most 10% of the gradient norm."""
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = -gradient
    while (residual_norm_sq := residual @ residual) > 0.01 * gradient @ gradient:
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return step
