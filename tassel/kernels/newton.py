"""Newton's method for regularized logistic regression, using sums additive across row blocks.

The objective matches MLlib's: mean log loss plus an elastic-net penalty on the weights of the
standardized features. Weight 0 is the intercept and is not penalized. The L1 term is handled as
in Friedman, Hastie and Tibshirani (2010), by coordinate descent on each quadratic approximation.
"""

from dataclasses import dataclass

import numpy as np

# Stop when the predicted decrease from the next step is below this fraction of the objective.
TOLERANCE = 1e-9
_MAX_SWEEPS = 10_000
_NEGLIGIBLE = 1e-13
# Held-out values can have arbitrarily large z-scores; above this limit, margins would overflow.
_MAX_MAGNITUDE = 2e307
_FLOAT_MAX = np.finfo(np.float64).max


@dataclass(frozen=True, eq=False)
class Scaling:
    """Feature standardization parameters. Constant features get a factor and coefficient of 0.

    Means and factors apply after dividing the features by ``units``, which prevents overflow.
    """

    units: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(
        cls,
        scales: np.ndarray,
        means: np.ndarray,
        stddevs: np.ndarray,
        has_variance: np.ndarray,
    ) -> "Scaling":
        """Build from the means and sample standard deviations of features divided by ``scales``."""
        is_usable = has_variance & (stddevs > 0)
        return cls(
            scales,
            means,
            np.divide(1.0, stddevs, out=np.zeros_like(means), where=is_usable),
        )

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: a row of ones, then each input feature row, standardized."""
        design = np.ones((len(features) + 1, features.shape[1]))
        with np.errstate(over="ignore"):
            scaled = np.clip(features / self.units[:, None], -_FLOAT_MAX, _FLOAT_MAX)
            standardized = (scaled - self.means[:, None]) * self.factors[:, None]
        np.clip(standardized, -_MAX_MAGNITUDE, _MAX_MAGNITUDE, out=design[1:])
        return design

    def raw_terms(self, weights: np.ndarray) -> list[float]:
        """Return the intercept and coefficients that give the same margins on unscaled features."""
        coefficients = weights[1:] * self.factors
        intercept = float(weights[0] - coefficients @ self.means)
        return [intercept, *(coefficients / self.units).tolist()]


def loss_sums(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and flattened Hessian, each summed over the examples."""
    margins = weights @ design
    exp_term = np.exp(-np.abs(margins))
    max_prob = 1.0 / (1.0 + exp_term)
    probabilities = 0.5 + np.copysign(max_prob - 0.5, margins)
    loss = (
        np.log1p(exp_term).sum() + np.maximum(margins * (1.0 - 2.0 * labels), 0.0).sum()
    )
    hessian = (design * (exp_term * max_prob * max_prob)) @ design.T
    return np.concatenate(([loss], design @ (probabilities - labels), hessian.ravel()))


class NewtonSolver:
    """Solver state for one fit. Call ``advance`` with ``loss_sums`` at ``trial`` until ``done``."""

    def __init__(
        self,
        rows: int,
        positives: int,
        num_features: int,
        penalty: float,
        l1_share: float,
    ):
        is_penalized = np.arange(num_features + 1) > 0
        self.rows = rows
        self.l1 = penalty * l1_share * is_penalized
        self.l2 = penalty * (1.0 - l1_share) * is_penalized
        positive_rate = np.clip(
            positives / rows, _NEGLIGIBLE / 10, 1 - _NEGLIGIBLE / 10
        )
        self.trial = np.where(
            is_penalized, 0.0, np.log(positive_rate / (1 - positive_rate))
        )
        self.best = self.trial
        self.objective = np.inf
        self.done = False

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial and compute the next Newton step, or backtrack by halving the step.

        The solver also stops when no step, however small, reduces the objective.
        """
        dim, means = len(self.trial), sums / self.rows
        objective = (
            means[0]
            + self.l1 @ np.abs(self.trial)
            + self.l2 @ np.square(self.trial) / 2
        )
        if not objective < self.objective:
            self.trial = (self.trial + self.best) / 2
            self.done = not TOLERANCE < np.abs(self.trial - self.best).max() < np.inf
            return
        self.best, self.objective = self.trial, float(objective)
        gradient = means[1 : dim + 1] + self.l2 * self.best
        hessian = means[dim + 1 :].reshape(dim, dim) + np.diag(self.l2 + _NEGLIGIBLE)
        self.trial = _minimize_quadratic(self.best, gradient, hessian, self.l1)
        l1_decrease = self.l1 @ (np.abs(self.best) - np.abs(self.trial))
        predicted_decrease = l1_decrease - gradient @ (self.trial - self.best)
        self.done = bool(predicted_decrease <= TOLERANCE * objective + _NEGLIGIBLE)


def _minimize_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    if not l1.any():
        return start - np.linalg.solve(hessian, gradient)
    weights = start.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for index, row in enumerate(hessian):
            residual = (
                row[index] * weights[index] - gradient[index] - row @ (weights - start)
            )
            weights[index] = (
                residual - min(max(residual, -l1[index]), l1[index])
            ) / row[index]
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights
