"""Distributed SGD using iterative parameter mixing.

Samples are randomly partitioned into shards. In each round, every shard runs one SGD pass from the
same weights, and the updates are averaged (McDonald, Hall and Mann, 2010). Small shards give a
small average update, so an extra pass runs a line search over step sizes ranging from the mean to
the sum of the updates. The next round starts from the best candidate.
"""

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cohortflow import defaults, schemas
from cohortflow.functions.draws import hash_random_bits
from cohortflow.learning.blocks import packed, sum_partitions
from cohortflow.learning.relay import DEFAULT_SGD, SgdConfig
from cohortflow.learning.tasks.sums import losses_along, shard_moves
from cohortflow.session import create_local_dataframe

_NUM_STEP_SIZES = 8


def fit_averaged(
    samples: DataFrame,
    key: str,
    members: Column,
    n_models: int,
    sgd: SgdConfig = DEFAULT_SGD,
    shards: int = defaults.SHARDS,
    seed: int = defaults.SEED,
    min_gain: float = 0.01,
) -> DataFrame:
    """Train ``n_models`` new models in rounds until no model's loss improves.

    An improvement must exceed ``min_gain`` times the loss of an untrained model. ``members`` is the
    array of model IDs that train on each sample. Shards run in parallel and stream their samples,
    so they can be any size; use about one per core. Samples with magnitudes above ten are scaled
    down to ten, because their updates would otherwise dominate all the others.
    """
    if shards < 1 or min_gain <= 0:
        raise ValueError("shards and min_gain must be positive")
    shuffled = samples.withColumn("_ticket", hash_random_bits(seed, "order", col(key)))
    shuffled = shuffled.repartition(shards, "_ticket").sortWithinPartitions("_ticket")
    weights = np.zeros((n_models, sgd.n_features))
    step_sizes = np.array([0.0, *np.geomspace(1, shards, _NUM_STEP_SIZES)])
    with packed(shuffled, members, n_models, sgd.n_features) as blocks:
        improving = True
        while improving:
            totals = sum_partitions(blocks, shard_moves, weights, asdict(sgd)).reshape(
                n_models, -1
            )
            n_seen = np.maximum(totals[:, :1], 1)
            updates = totals[:, 1:] / n_seen
            candidates = weights[:, None] + step_sizes[:, None] * updates[:, None]
            losses = sum_partitions(blocks, losses_along, weights, updates, step_sizes)
            losses = losses.reshape(n_models, -1) / n_seen + sgd.mu * (
                candidates**2
            ).sum(axis=2)
            weights = candidates[np.arange(n_models), losses.argmin(axis=1)]
            improving = (losses[:, 0] - losses.min(axis=1) > min_gain * np.log(2)).any()
    models = [
        (k, sgd.eta, sgd.mu, int(totals[k, 0]), weights[k]) for k in range(n_models)
    ]
    return create_local_dataframe(samples.sparkSession, models, schemas.MODELS)


def train_averaged(
    samples: DataFrame,
    key: str,
    sgd: SgdConfig = DEFAULT_SGD,
    shards: int = defaults.SHARDS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Train a single model (ID 0) on all samples using :func:`fit_averaged`."""
    return fit_averaged(samples, key, lit([0]), 1, sgd, shards, seed)
