"""Full-batch gradient-based training, with each pass distributed across all executors.

The driver collects only model-sized aggregates and, once per fit, a bounded number of unscaled
outlier samples; see :mod:`cohortflow.learning.walls`.
"""

import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from cohortflow import schemas
from cohortflow.defaults import ETA, MU, N_FEATURES
from cohortflow.learning.blocks import coalesce_blocks, packed, sum_partitions
from cohortflow.learning.optimizer import OptimizerState, OptimizerSteps, minimise
from cohortflow.learning.tasks.sums import (
    EvaluationRequest,
    answer_probes,
    loss_and_gradient,
)
from cohortflow.learning.walls import collect_top_outliers
from cohortflow.session import create_local_dataframe

log = logging.getLogger(__name__)

_FITTED_MODEL_SCHEMA = f"{schemas.MODELS}, objective double"


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


def batch_gradient_descent(
    samples: DataFrame, steps: int = 20, eta: float = 1.0, n_features: int = N_FEATURES
) -> DataFrame:
    """Train a single model (ID 0) with ``steps`` iterations of full-batch gradient descent.

    The ``objective`` column holds the final mean loss.
    """
    weights = np.zeros(n_features)
    with packed(samples, lit([0]), 1, n_features) as blocks:
        blocks = coalesce_blocks(blocks)
        totals = sum_partitions(blocks, loss_and_gradient, weights)
        n_samples = int(totals[0])
        for _ in range(steps if n_samples else 0):
            weights = weights - eta * totals[2:] / n_samples
            totals = sum_partitions(blocks, loss_and_gradient, weights)
    model = (
        0,
        eta,
        0.0,
        n_samples,
        weights,
        totals[1] / n_samples if n_samples else None,
    )
    return create_local_dataframe(samples.sparkSession, [model], _FITTED_MODEL_SCHEMA)


def train_logistic(
    samples: DataFrame,
    mu: float = MU,
    n_features: int = N_FEATURES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Train a single model (ID 0) by minimizing its ``objective``, mean loss + ``mu * |w|^2``."""
    return fit_logistic_models(samples, lit([0]), [mu], n_features, tolerance)


def fit_logistic_models(
    samples: DataFrame,
    members: Column,
    mus: Sequence[float],
    n_features: int = N_FEATURES,
    tolerance: float = 1e-6,
    max_passes: int = 20_000,
) -> DataFrame:
    """Fit one model per value in ``mus``, with IDs from 0, sharing each pass over the data.

    ``members`` is the array of model IDs that train on each sample. Raises
    :class:`ConvergenceError` unless each ``objective`` is within relative ``tolerance`` of its
    minimum. Scaled features take about fifty passes. Unscaled samples take a few hundred, or more
    if there are too many to collect to the driver.
    """
    if not mus or min(mus) < 0:
        raise ValueError(
            "a fit needs at least one penalty strength, and none may be negative"
        )
    with packed(samples, members, len(mus), n_features) as blocks:
        blocks = coalesce_blocks(blocks)
        model_outliers = collect_top_outliers(blocks, len(mus))
        states = run_optimizers(
            [
                minimise(n_features, mu, tolerance, outliers)
                for mu, outliers in zip(mus, model_outliers)
            ],
            lambda requests: sum_partitions(
                blocks, answer_probes, requests, n_features
            ),
            max_passes,
        )
    models = [
        (
            model_id,
            ETA,
            mu,
            state.count,
            state.weights,
            state.objective if state.count else None,
        )
        for model_id, (mu, state) in enumerate(zip(mus, states))
    ]
    return create_local_dataframe(samples.sparkSession, models, _FITTED_MODEL_SCHEMA)


def run_optimizers(
    optimizers: Sequence[OptimizerSteps],
    run_pass: Callable[[dict[int, EvaluationRequest]], np.ndarray],
    max_passes: int,
) -> list[OptimizerState]:
    """Run all ``optimizers`` to completion, batching pending requests into each ``run_pass``."""
    requests = {model_id: next(opt) for model_id, opt in enumerate(optimizers)}
    results = {}
    for pass_index in range(max_passes):
        log.info("pass %d, with %d fits still open", pass_index + 1, len(requests))
        for model_id, totals in zip(
            list(requests), np.split(run_pass(requests).ravel(), len(requests))
        ):
            try:
                requests[model_id] = optimizers[model_id].send(totals)
            except StopIteration as stop:
                results[model_id] = stop.value
                del requests[model_id]
        if not requests:
            return [results[model_id] for model_id in range(len(optimizers))]
    raise ConvergenceError(
        f"models {sorted(requests)} miss their optimum after {max_passes} passes"
    )
