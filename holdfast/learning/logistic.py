"""Regularised logistic regression using Newton's method.

One-hot features are often nearly collinear, so MLlib's quasi-Newton solvers need hundreds of passes over the
data to converge to a tight tolerance. With few features the full Hessian is cheap to compute, and any number of
folds and penalties can be fitted together in fewer than ten passes.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np

from holdfast.learning.blocks import Block
from holdfast.learning.training_set import TrainingSet
from holdfast.models.base import sigmoid
from holdfast.models.linear import LinearModel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Logistic:
    """Hyperparameters for logistic regression.

    The objective is ``c`` times the weighted log loss plus either half the squared L2 norm or the L1 norm of the
    coefficients. ``balanced`` gives both classes the same total weight. The intercept is not penalised.
    """

    c: float = 1.0
    penalty: Literal["l2", "l1"] = "l2"
    balanced: bool = True
    tolerance: float = 1e-12
    max_passes: int = 100


@dataclass(frozen=True)
class FittedLogistic(LinearModel):
    """A fitted logistic regression model with its final objective value and convergence diagnostics."""

    objective: float
    converged: bool
    passes: int


def fit_logistic_models(
    data: TrainingSet, fits: Sequence[tuple[Logistic, Collection[int]]]
) -> list[FittedLogistic]:
    """Fit one model per ``(settings, held-out folds)`` pair, sharing each pass over the data across all models."""
    solvers = [
        _NewtonSolver(
            settings, held_out, data.exact.class_sizes(held_out), len(data.features)
        )
        for settings, held_out in fits
    ]
    return [solver.model() for solver in data.exact.finish(solvers)]


class _NewtonSolver:
    """Damped Newton solver. Index 0 of each coefficient vector is the intercept."""

    merge = np.add

    def __init__(
        self,
        settings: Logistic,
        held_out: Collection[int],
        class_sizes: np.ndarray,
        features: int,
    ) -> None:
        self.settings, self.held_out = settings, held_out
        self.class_weights = settings.c * (
            class_sizes.sum() / (2 * class_sizes) if settings.balanced else np.ones(2)
        )
        self.penalised = np.minimum(np.arange(features + 1), 1.0)
        self.best = self.trial = np.zeros(features + 1)
        self.objective = np.inf
        self.passes = 0
        self.converged = False
        self.measurement_bytes = 8 * (features + 2) ** 2

    @property
    def done(self) -> bool:
        return self.converged or self.passes >= self.settings.max_passes

    def measure(self, block: Block) -> np.ndarray:
        """Return the block's loss, gradient and Hessian at the trial coefficients as one flat array."""
        block = block.without(self.held_out)
        design = np.vstack([np.ones(len(block.label)), block.values])
        weight = block.count * self.class_weights[block.label]
        log_odds = self.trial @ design
        prob = sigmoid(log_odds)
        loss = weight @ np.logaddexp(0, np.where(block.label == 1, -log_odds, log_odds))
        scaled = design * np.sqrt(weight * prob * (1 - prob))
        return np.concatenate(
            [
                [loss],
                design @ (weight * (prob - block.label)),
                (scaled @ scaled.T).ravel(),
            ]
        )

    def decide(self, stats: np.ndarray) -> tuple[float, np.ndarray, float]:
        """Return the trial objective, the minimiser of its quadratic approximation, and the expected decrease."""
        size, coefs = len(self.trial), self.trial
        loss = stats[0]
        gradient = stats[1 : size + 1]
        hessian = stats[size + 1 :].reshape(size, size)
        # A small damping term keeps the Hessian invertible when features are perfectly collinear.
        hessian = hessian + np.diag(1e-10 * hessian.diagonal() + 1e-12)
        if self.settings.penalty == "l2":
            gradient = gradient + self.penalised * coefs
            step = -np.linalg.solve(hessian + np.diag(self.penalised), gradient)
            return loss + self.penalised @ coefs**2 / 2, coefs + step, -gradient @ step
        next_coefs = _minimise_with_l1(
            hessian, gradient - hessian @ coefs, self.penalised, coefs
        )
        expected_decrease = self.penalised @ (
            np.abs(coefs) - np.abs(next_coefs)
        ) - gradient @ (next_coefs - coefs)
        return loss + self.penalised @ np.abs(coefs), next_coefs, expected_decrease

    def apply(self, decision: tuple[float, np.ndarray, float]) -> None:
        objective, next_coefs, expected_decrease = decision
        self.passes += 1
        if objective <= self.objective:
            self.best, self.objective, self.trial = self.trial, objective, next_coefs
            self.converged = bool(
                expected_decrease <= self.settings.tolerance * objective
            )
        else:
            self.trial = (self.best + self.trial) / 2

    def model(self) -> FittedLogistic:
        if not self.converged:
            log.warning("%s did not converge in %d passes", self.settings, self.passes)
        intercept, *coefficients = self.best.tolist()
        return FittedLogistic(
            tuple(coefficients),
            intercept,
            float(self.objective),
            self.converged,
            self.passes,
        )


def _minimise_with_l1(
    quadratic: np.ndarray, linear: np.ndarray, penalty: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimise ``x'Qx / 2 + linear'x + penalty'|x|`` using active-set feature-sign search (Lee et al. 2007)."""
    x, sign = x0.copy(), np.sign(x0)
    for _ in range(20 * len(x)):
        active = (sign != 0) | (penalty == 0)
        candidate = np.zeros(len(x))
        candidate[active] = np.linalg.solve(
            quadratic[np.ix_(active, active)], -(linear + penalty * sign)[active]
        )
        zero_crossings = np.flatnonzero(penalty * sign * candidate < 0)
        if len(zero_crossings):
            step_sizes = x[zero_crossings] / (
                x[zero_crossings] - candidate[zero_crossings]
            )
            x += step_sizes.min() * (candidate - x)
            x[zero_crossings[step_sizes.argmin()]] = sign[
                zero_crossings[step_sizes.argmin()]
            ] = 0
            continue
        x = candidate
        gradient = linear + quadratic @ candidate
        kkt_violation = np.where(active, 0, np.abs(gradient) - penalty)
        if kkt_violation.max() <= 1e-6:
            break
        sign[kkt_violation.argmax()] = -np.sign(gradient[kkt_violation.argmax()])
    return x
