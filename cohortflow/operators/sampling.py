"""Reproducible train/test splitting and bagging. ``key`` names the sample id column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from cohortflow.defaults import BAGGING_RATIO, ENSEMBLE_SIZE, SEED, TEST_FRACTION
from cohortflow.functions.draws import sample_model_ids, hash_uniform

TRAINING = "training"
TESTING = "testing"


def train_test_split(
    samples: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``testing`` with probability ``test_fraction`` per key, else ``training``."""
    if not 0 <= test_fraction <= 1:
        raise ValueError("test_fraction must lie between 0 and 1")
    is_held_out = hash_uniform(seed, "split", col(key)) < test_fraction
    return samples.withColumn("split", when(is_held_out, TESTING).otherwise(TRAINING))


def select_split(samples: DataFrame, split: str) -> DataFrame:
    """Filter the output of :func:`train_test_split` to the given ``split``."""
    return samples.filter(col("split") == split)


def compute_bagging_ratio(n_models: int, ratio: float, quantize: bool) -> float:
    """Return the sampling ``ratio``, rounded up to a multiple of 1/``n_models`` if ``quantize``."""
    return math.ceil(n_models * ratio) / n_models if quantize else ratio


def bagging_sample(
    samples: DataFrame,
    key: str,
    n_models: int = ENSEMBLE_SIZE,
    ratio: float = BAGGING_RATIO,
    seed: int = SEED,
    quantize: bool = False,
) -> DataFrame:
    """Draw an independent Bernoulli sample (without replacement) per zero-based ``model_id``."""
    probability = compute_bagging_ratio(n_models, ratio, quantize)
    model_ids = sample_model_ids(col(key), range(n_models), probability, seed)
    return samples.select(explode(model_ids).alias("model_id"), "*")
