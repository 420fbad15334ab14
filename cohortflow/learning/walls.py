"""Preconditioning and line search that account for outliers (samples with very large values).

An outlier makes the Hessian ill-conditioned along a direction that is not axis-aligned. A diagonal
preconditioner cannot capture this, so each outlier would add one pass to every Newton step. A
bounded number of outliers is therefore collected to the driver. They only guide the search: losses,
gradients and Hessian-vector products are still aggregated in Spark over all samples, so the optimum
does not depend on which outliers are collected.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cohortflow.learning.tasks.sums import (
    OUTLIER_THRESHOLD,
    EvaluationRequest,
    list_walls,
    softplus_with_barrier,
)

_MAX_HELD = 4096

# Maximum number of elements in the dense outlier matrix factorised at each Newton step.
_MAX_CELLS = 12_000_000

# Outliers that add less relative curvature than this are approximated by the diagonal.
_STIFFNESS_THRESHOLD = 0.5

_BISECTION_STEPS = 60

Solver = Callable[[np.ndarray], np.ndarray]


class OutlierSamples(NamedTuple):
    """Distinct samples whose ``peak`` exceeds ``above``, with one model's counts in ``copies``.

    The signed entries are stored in coordinate (COO) format, where ``row`` is the sample index.
    """

    above: float
    row: np.ndarray
    idx: np.ndarray
    value: np.ndarray
    copies: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each outlier's negated margin, which is positive when it is misclassified."""
        return np.bincount(self.row, weights[self.idx] * self.value, len(self.copies))


def collect_top_outliers(blocks: DataFrame, n_models: int) -> list[OutlierSamples]:
    """Collect the largest distinct outliers to the driver, with their counts for each model."""
    schema = "peak double, idx array<int>, value array<double>, members array<boolean>"
    outliers = blocks.mapInArrow(list_walls, schema)
    outlier_counts = outliers.groupBy(outliers.columns).count()
    table = (
        outlier_counts.orderBy(desc("peak"), *outliers.columns[1:])
        .limit(_MAX_HELD + 1)
        .toArrow()
    )
    peaks = table["peak"].to_numpy()
    threshold = peaks.min() if len(table) > _MAX_HELD else OUTLIER_THRESHOLD
    table = table.filter(peaks > threshold)
    idx, value, members = (
        table[name].combine_chunks() for name in outliers.columns[1:]
    )
    row_ids = np.arange(len(table)).repeat(idx.value_lengths())
    membership = members.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_models)
    entries = idx.flatten().to_numpy(), value.flatten().to_numpy()
    return [
        OutlierSamples(threshold, row_ids, *entries, mask * table["count"].to_numpy())
        for mask in membership.T
    ]


def build_preconditioner(
    outliers: OutlierSamples | None,
    request: EvaluationRequest,
    diagonal: np.ndarray,
    n_samples: int,
) -> Solver:
    """Build a solver for ``diagonal`` plus the outliers' contribution to the mean Hessian."""
    if outliers is None or request.barrier is None:
        return lambda residual: residual / diagonal
    _, row_ids, idx, value, counts = outliers
    *_, curvature = softplus_with_barrier(
        outliers.times(request.weights), counts > 0, request.barrier
    )
    factor_values = np.sqrt(curvature * counts / n_samples)[row_ids] * value
    stiffness = np.bincount(row_ids, factor_values**2 / diagonal[idx], len(counts))
    rank = np.argsort(np.argsort(-stiffness, kind="stable"))[row_ids]
    is_dense = stiffness[row_ids] > _STIFFNESS_THRESHOLD
    is_dense &= (rank + 1) * len(np.unique(idx[is_dense])) <= _MAX_CELLS
    diagonal = diagonal + np.bincount(
        idx[~is_dense], factor_values[~is_dense] ** 2, len(diagonal)
    )
    if not is_dense.any():
        return lambda residual: residual / diagonal
    active_idx, factor_rows = np.unique(idx[is_dense], return_inverse=True)
    factor = np.zeros((len(active_idx), rank[is_dense].max() + 1))
    np.add.at(factor, (factor_rows, rank[is_dense]), factor_values[is_dense])
    return _build_low_rank_solver(diagonal, active_idx, factor)


def _build_low_rank_solver(
    diagonal: np.ndarray, active_idx: np.ndarray, factor: np.ndarray
) -> Solver:
    """Build a solver for ``diagonal`` plus ``factor @ factor.T`` on the ``active_idx`` features.

    Uses an orthogonal basis because the Woodbury identity loses stiff directions to rounding error.
    """
    scale = np.sqrt(diagonal[active_idx])
    basis, triangular = np.linalg.qr(factor / scale[:, None])
    inverse = np.linalg.inv(
        np.linalg.qr(np.vstack([triangular.T, np.eye(len(triangular))]), "r")
    )

    def solve(residual: np.ndarray) -> np.ndarray:
        solution = residual / diagonal
        scaled = residual[active_idx] / scale
        coeffs = scaled @ basis
        orthogonal = scaled - basis @ coeffs
        # Reorthogonalize, since rounding leaks the stiff directions into the orthogonal component.
        solution[active_idx] = (
            orthogonal + basis @ (inverse @ (coeffs @ inverse) - orthogonal @ basis)
        ) / scale
        return solution

    return solve


def estimate_step_size(
    outliers: OutlierSamples,
    request: EvaluationRequest,
    direction: np.ndarray,
    n_samples: int,
    *bracket: tuple[float, ...],
) -> float:
    """Bisect for zero slope along ``direction`` between two (step size, value, slope) points.

    Outliers make the slope jump, so their part is computed exactly and the rest is interpolated.
    """
    neg_margins = outliers.times(request.weights)
    margin_deltas = outliers.times(direction)

    def compute_outlier_slope(step_size: float) -> float:
        _, slope, _ = softplus_with_barrier(
            neg_margins + step_size * margin_deltas,
            outliers.copies > 0,
            request.barrier,
        )
        return (slope * outliers.copies) @ margin_deltas / n_samples

    left, right = endpoints = [step_size for step_size, _, _ in bracket]
    remaining_slopes = [
        slope - compute_outlier_slope(step_size) for step_size, _, slope in bracket
    ]
    for _ in range(_BISECTION_STEPS):
        midpoint = (left + right) / 2
        is_decreasing = (
            compute_outlier_slope(midpoint)
            + np.interp(midpoint, endpoints, remaining_slopes)
            < 0
        )
        left, right = (midpoint, right) if is_decreasing else (left, midpoint)
    return left
