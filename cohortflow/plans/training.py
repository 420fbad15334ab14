"""Jobs that train models on SVMLight files and save them.

Invalid lines are skipped and written to ``<model_path>.rejected`` with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.defaults import N_FEATURES, SHARDS
from cohortflow.learning.averaging import train_averaged
from cohortflow.learning.gradient import train_logistic
from cohortflow.learning.sgd import (
    DEFAULT_BAGGING,
    DEFAULT_SGD,
    BaggingConfig,
    SgdConfig,
    train_ensemble,
    train_sgd,
)
from cohortflow.sources.filesystem import Location, check_replaceable
from cohortflow.sources.parquet import save_models
from cohortflow.sources.scratch import clears_scratch
from cohortflow.sources.svmlight import load_samples
from cohortflow.sources.text import read_lines

METHODS = ("sgd", "averaged", "converged")


def infer_n_features(spark: SparkSession, training_path: str) -> int:
    """Return the size of the ``vocabulary`` next to ``training_path``, or ``N_FEATURES`` if absent."""
    vocabulary = Location(spark, training_path).sibling("vocabulary")
    return (
        read_lines(spark, vocabulary.path).count()
        if vocabulary.exists()
        else N_FEATURES
    )


@clears_scratch
def run_train_model(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    sgd: SgdConfig = DEFAULT_SGD,
    method: str = "sgd",
    shards: int = SHARDS,
) -> DataFrame:
    """Train, save and return one model.

    The ``sgd`` method runs one exact sequential pass in file order. The other methods distribute
    training across the cluster: ``averaged`` runs rounds of parameter averaging over ``shards``,
    and ``converged`` minimises the regularised loss.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    samples = _load_training_set(spark, training_path, model_path, sgd)
    if method == "converged":
        model = train_logistic(samples, sgd.mu, sgd.n_features)
    elif method == "averaged":
        model = train_averaged(samples, "line_id", sgd, shards)
    else:
        model = train_sgd(samples, ["line_id"], sgd)
    return save_models(model, model_path)


@clears_scratch
def run_train_ensemble(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    bagging: BaggingConfig = DEFAULT_BAGGING,
    sgd: SgdConfig = DEFAULT_SGD,
) -> DataFrame:
    """Train, save and return a bagging ensemble, fitting each member on its own subsample."""
    samples = _load_training_set(spark, training_path, model_path, sgd)
    return save_models(train_ensemble(samples, "line_id", bagging, sgd), model_path)


def _load_training_set(
    spark: SparkSession, training_path: str, model_path: str, sgd: SgdConfig
) -> DataFrame:
    check_replaceable(spark, model_path)
    return load_samples(
        spark, training_path, f"{model_path.rstrip('/')}.rejected", sgd.n_features
    )
