"""Single-pass stochastic gradient descent (SGD) for one model, one per group, or an ensemble.

An exact pass is sequential within each model; see :mod:`cohortflow.learning.relay`. If training
must scale with the cluster, use :mod:`cohortflow.learning.averaging`, or train to convergence with
:mod:`cohortflow.learning.gradient`.

The samples are read several times, so materialize them if they are expensive to compute.
"""

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit
from pyspark.sql.types import IntegralType

from cohortflow import defaults
from cohortflow.functions.draws import sample_model_ids, hash_uniform
from cohortflow.learning.averaging import fit_averaged
from cohortflow.learning.relay import (
    DEFAULT_SGD,
    SgdConfig,
    init_numbered_models,
    pack_samples,
    relay,
)
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.operators.sampling import compute_bagging_ratio


@dataclass(frozen=True)
class BaggingConfig:
    """Sampling settings for ensemble members; see :func:`sampling.bagging_sample`.

    If ``shards`` is set, each member is trained across that many tasks instead of in a single task.
    """

    members: int = defaults.ENSEMBLE_SIZE
    ratio: float = defaults.BAGGING_RATIO
    seed: int = defaults.SEED
    quantize: bool = False
    shards: int = 0


DEFAULT_BAGGING = BaggingConfig()


def fit_sgd(
    samples: DataFrame,
    members: Column,
    order_by: Sequence[str],
    models: DataFrame | None = None,
    sgd: SgdConfig = DEFAULT_SGD,
    drawn_order: bool = False,
) -> DataFrame:
    """Run :func:`relay` over all segments and return the final models."""
    segment_results = relay(
        _require_labels(samples),
        members,
        order_by,
        models,
        sgd,
        drawn_order=drawn_order,
    )
    (last_result,) = deque(segment_results, maxlen=1)
    return last_result.models


def fit_shuffled(
    samples: DataFrame,
    key: str,
    members: Column,
    n_models: int,
    sgd: SgdConfig,
    seed: int,
) -> DataFrame:
    """Train ``n_models`` new models, each on its own deterministic permutation of its samples.

    With a shared order, the members' random errors would be correlated and not average out.
    """
    initial_models = init_numbered_models(samples.sparkSession, n_models, sgd)
    assigned = samples.withColumns({"_key": col(key), "_members": members})
    packed = pack_samples(assigned, "_key", "_members", "label")
    model_samples = shuffle_per_model(packed, "_key", col("_members"), seed)
    return fit_sgd(
        model_samples,
        array("model_id"),
        ["turn"],
        initial_models,
        sgd,
        drawn_order=True,
    )


def shuffle_per_model(
    samples: DataFrame, key: str, members: Column, seed: int
) -> DataFrame:
    """Explode ``members`` to ``model_id`` and add a ``turn`` sort key hashed from it and ``key``."""
    exploded = samples.withColumn("model_id", explode(members))
    return exploded.withColumn(
        "turn", hash_uniform(seed, "order", col(key), col("model_id"))
    )


def train_sgd(
    samples: DataFrame, order_by: Sequence[str], sgd: SgdConfig = DEFAULT_SGD
) -> DataFrame:
    """Train a single model, with id 0, in one pass over all samples."""
    initial_model = init_numbered_models(samples.sparkSession, 1, sgd)
    return fit_sgd(samples, array(lit(0)), order_by, initial_model, sgd)


def train_sgd_by_group(
    samples: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    sgd: SgdConfig = DEFAULT_SGD,
) -> DataFrame:
    """Train one model per non-null ``group_key`` value and include that column in the result.

    Integer keys are used as model ids. Other keys are numbered from 0 in ascending order.
    """
    samples = samples.dropna(subset=group_key)
    if isinstance(samples.schema[group_key].dataType, IntegralType):
        return fit_sgd(samples, array(group_key), order_by, sgd=sgd).withColumn(
            group_key, col("model_id")
        )
    groups = add_row_numbers(
        samples.select(group_key).distinct(), [group_key], "model_id"
    )
    model_samples = lookup_join(samples, groups, group_key)
    return fit_sgd(model_samples, array("model_id"), order_by, sgd=sgd).join(
        groups, "model_id"
    )


def continue_training(
    samples: DataFrame, order_by: Sequence[str], models: DataFrame
) -> DataFrame:
    """Train each ensemble member for one more pass over all samples."""
    all_model_ids = lit(
        [model_id for (model_id,) in models.select("model_id").collect()]
    )
    return fit_sgd(samples, all_model_ids, order_by, models)


def train_ensemble(
    samples: DataFrame,
    key: str,
    bagging: BaggingConfig = DEFAULT_BAGGING,
    sgd: SgdConfig = DEFAULT_SGD,
) -> DataFrame:
    """Train a bagged ensemble with ids from 0. Members with no samples keep zero weights."""
    n_models, seed = bagging.members, bagging.seed
    sampling_ratio = compute_bagging_ratio(n_models, bagging.ratio, bagging.quantize)
    members = sample_model_ids(col(key), range(n_models), sampling_ratio, seed)
    if bagging.shards:
        return fit_averaged(samples, key, members, n_models, sgd, bagging.shards, seed)
    return fit_shuffled(samples, key, members, n_models, sgd, seed)


def _require_labels(samples: DataFrame) -> DataFrame:
    """Replace null labels with NaN so those samples fail validation instead of being scored."""
    return samples.withColumn(
        "label", coalesce(col("label").cast("double"), lit(math.nan))
    )
