"""Newton optimizer whose losses, gradients and Hessian-vector products are aggregated in Spark.

Each optimizer is a generator: it yields an :class:`EvaluationRequest` whenever it needs a pass over
the samples and receives the result via ``send``, so several optimizers can share each pass.

An outlier sample with very large values has near-zero loss when classified correctly and huge loss
otherwise, which stalls plain descent. Often the other samples lead to weights that classify every
outlier correctly anyway. If not, the optimizer restarts as an interior-point method, applying a
logarithmic barrier to the outliers and gradually reducing it. :mod:`cohortflow.learning.walls`
keeps the number of passes per step from growing with the number of outliers.
"""

import math
from collections.abc import Generator
from typing import NamedTuple

import numpy as np

from cohortflow.learning.tasks.sums import EvaluationRequest
from cohortflow.learning.walls import (
    Solver,
    OutlierSamples,
    estimate_step_size,
    build_preconditioner,
)

_INITIAL_BARRIER = 0.1
_MAX_CG_ITERATIONS = 200
_MAX_LINE_SEARCH_STEPS = 40
_MAX_OUTLIER_TRIALS = 3

# An expected decrease below this is indistinguishable from rounding error in the objective.
_ROUNDING_TOLERANCE = 1e-14


class OptimizerState(NamedTuple):
    """The regularized mean loss and its derivatives at ``weights``.

    ``objective`` excludes the barrier; the other loss terms and derivatives include it. ``slack``
    is the part of the duality gap that can only be closed by reducing the barrier.
    """

    weights: np.ndarray
    count: int
    objective: float
    smoothed: float
    slack: float
    gradient: np.ndarray
    curvature: np.ndarray


OptimizerSteps = Generator[EvaluationRequest, np.ndarray, OptimizerState]


def minimise(
    n_features: int, mu: float, tolerance: float, outliers: OutlierSamples | None = None
) -> OptimizerSteps:
    """Iterate until the objective is within relative ``tolerance`` of its minimum.

    With regularization, the duality gap certifies convergence unless rounding error masks further
    improvement first. Without it, a minimum may not exist, so iteration stops when a step improves
    the objective by less than ``tolerance``.
    """
    initial_weights = np.zeros(n_features)
    if solution := (yield from _run_newton(initial_weights, None, mu, tolerance)):
        return solution
    state = yield from _run_newton(
        initial_weights, _INITIAL_BARRIER, mu, tolerance, outliers
    )
    # The barrier leaves small residual weights on features that occur only in zero-loss outliers.
    unsmoothed = yield from _evaluate_objective(
        EvaluationRequest(state.weights, 0.0), mu
    )
    is_active = unsmoothed.gradient != 2 * mu * unsmoothed.weights
    pruned = yield from _evaluate_objective(
        EvaluationRequest(np.where(is_active, unsmoothed.weights, 0.0), 0.0), mu
    )
    return (
        pruned if pruned.objective <= state.objective + _ROUNDING_TOLERANCE else state
    )


def _run_newton(
    initial_weights: np.ndarray,
    barrier: float | None,
    mu: float,
    tolerance: float,
    outliers: OutlierSamples | None = None,
) -> Generator[EvaluationRequest, np.ndarray, OptimizerState | None]:
    """Run Newton's method to convergence, or return None if outliers stall it with no barrier."""
    request = EvaluationRequest(
        initial_weights, barrier, held_above=outliers.above if outliers else math.inf
    )
    state, expected_decrease = (yield from _evaluate_objective(request, mu)), math.inf
    while state.count and not _has_converged(state, expected_decrease, mu, tolerance):
        hessian_request = request = request._replace(weights=state.weights)
        precondition = build_preconditioner(
            outliers, hessian_request, state.curvature, state.count
        )
        if state.slack > max(
            3 * expected_decrease, 0.1 * tolerance * min(state.objective, 1.0)
        ):
            if barrier is None:
                return None
            request = request._replace(barrier=request.barrier / 10)
            state = yield from _evaluate_objective(request, mu)
        step = yield from _newton_step(
            state.gradient, hessian_request, precondition, mu
        )
        expected_decrease = -step @ state.gradient
        if expected_decrease > 0:
            state = yield from _line_search(state, step, request, mu, outliers)
    return state


def _has_converged(
    state: OptimizerState, expected_decrease: float, mu: float, tolerance: float
) -> bool:
    if mu == 0:
        return state.slack + expected_decrease <= tolerance
    gradient_gap = (
        0.0
        if expected_decrease <= _ROUNDING_TOLERANCE
        else state.gradient @ state.gradient / (4 * mu)
    )
    return (
        state.slack + gradient_gap
        <= tolerance / (1 + tolerance) * state.objective
        < math.inf
    )


def _evaluate_objective(request: EvaluationRequest, mu: float) -> OptimizerSteps:
    weights, totals = request.weights, (yield request)
    means = totals[1:] / max(totals[0], 1)
    penalty = mu * weights @ weights
    (loss, smoothed, slack), (gradient, curvature) = means[:3], np.split(means[3:], 2)
    scale = np.where(curvature + mu > 0, curvature + 2 * mu, 1.0)
    metrics = loss + penalty, smoothed + penalty, slack
    return OptimizerState(
        weights, int(totals[0]), *metrics, gradient + 2 * mu * weights, scale
    )


def _newton_step(
    gradient: np.ndarray,
    hessian_request: EvaluationRequest,
    precondition: Solver,
    mu: float,
) -> Generator[EvaluationRequest, np.ndarray, np.ndarray]:
    """Compute the Newton step by preconditioned conjugate gradients, to a 0.1 relative residual."""
    step = np.zeros_like(gradient)
    residual = -gradient
    history = []
    initial_norm_sq = norm_sq = gradient @ precondition(gradient)
    while norm_sq > 1e-24 * initial_norm_sq and len(history) < min(
        _MAX_CG_ITERATIONS, len(step)
    ):
        direction = precondition(residual)
        # Outliers make the Hessian so ill-conditioned that the standard recurrence loses conjugacy
        # to rounding error, so reorthogonalize against all previous directions.
        for prev_direction, hessian_product in history:
            direction -= (hessian_product @ direction) * prev_direction
        totals = yield hessian_request._replace(direction=direction)
        hessian_product = totals[4 : 4 + len(step)] / totals[0] + 2 * mu * direction
        hessian_norm = math.sqrt(direction @ hessian_product)
        direction = direction / hessian_norm
        hessian_product = hessian_product / hessian_norm
        step_size = residual @ direction
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        history.append((direction, hessian_product))
        norm_sq = residual @ precondition(residual)
        expected_decrease = -step @ gradient
        if (
            norm_sq <= 0.01 * initial_norm_sq
            and _ROUNDING_TOLERANCE
            < expected_decrease
            > 3 * len(history) * step_size**2
        ):
            break
    return step


def _line_search(
    start: OptimizerState,
    step: np.ndarray,
    request: EvaluationRequest,
    mu: float,
    outliers: OutlierSamples | None,
) -> OptimizerSteps:
    """Find a point along ``step`` where the slope has halved, using bracketing and interpolation.

    The first step size estimates use the collected ``outliers``. If those fail, cubic interpolation
    narrows the bracket.
    """
    initial_slope = start.gradient @ step
    low = (0.0, start.smoothed, initial_slope)
    high = None
    step_size = 1.0
    best = start
    outlier_trials = _MAX_OUTLIER_TRIALS if outliers and outliers.copies.any() else 0
    for _ in range(outlier_trials + _MAX_LINE_SEARCH_STEPS):
        state = yield from _evaluate_objective(
            request._replace(weights=start.weights + step_size * step), mu
        )
        slope = state.gradient @ step
        is_nonincreasing = (
            slope <= 0 or state.smoothed <= start.smoothed + 100 * _ROUNDING_TOLERANCE
        )
        if is_nonincreasing and (
            abs(slope) <= -initial_slope / 2 or -initial_slope <= _ROUNDING_TOLERANCE
        ):
            return state
        if slope < 0:
            low = (step_size, state.smoothed, slope)
            best = state
        else:
            high = (step_size, state.smoothed, slope)
        if high and outlier_trials:
            step_size = estimate_step_size(
                outliers, request, step, start.count, low, high
            )
            outlier_trials = outlier_trials - 1
        else:
            step_size = _cubic_minimum(low, high) if high else 4 * step_size
    return best


def _cubic_minimum(low: tuple[float, ...], high: tuple[float, ...]) -> float:
    """Estimate the minimizer in a bracket by safeguarded cubic interpolation.

    Each endpoint is a (step size, value, slope) tuple. See Nocedal and Wright, equation 3.59.
    """
    (left, left_value, left_slope), (right, right_value, right_slope) = low, high
    d1 = 3 * (left_value - right_value) / (right - left) + left_slope + right_slope
    d2 = math.sqrt(d1**2 - left_slope * right_slope)
    fraction = 1 - (right_slope + d2 - d1) / (right_slope - left_slope + 2 * d2)
    return left + (right - left) * min(max(fraction, 0.02), 0.9)
