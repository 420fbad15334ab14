"""Jobs that evaluate saved models on SVMLight test files and save the ROC curves.

Lines that cannot be scored are skipped and written, with the rejection reason, to
``<result_path>.rejected``.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators.roc import roc_curve
from cohortflow.operators.scoring import Scorer
from cohortflow.sources.filesystem import check_replaceable
from cohortflow.sources.parquet import load_models, save_table
from cohortflow.sources.scratch import clears_scratch
from cohortflow.sources.svmlight import load_samples


@clears_scratch
def run_evaluate_models(
    spark: SparkSession, model_path: str, testing_path: str, result_path: str
) -> DataFrame:
    """Save and return the ROC curve and AUC of each saved model."""
    scorer = Scorer(load_models(spark, model_path))
    scores = scorer.predict_probability(
        _load_testing_set(spark, testing_path, result_path, scorer)
    )
    return save_table(roc_curve(scores, ["model_id"], scorer.models), result_path)


@clears_scratch
def run_evaluate_ensemble(
    spark: SparkSession, model_path: str, testing_path: str, result_path: str
) -> DataFrame:
    """Save and return the ROC curve and AUC of the saved models' mean probability."""
    scorer = Scorer(load_models(spark, model_path))
    scores = scorer.ensemble_probability(
        _load_testing_set(spark, testing_path, result_path, scorer)
    )
    return save_table(roc_curve(scores), result_path)


def _load_testing_set(
    spark: SparkSession, testing_path: str, result_path: str, scorer: Scorer
) -> DataFrame:
    check_replaceable(spark, result_path)
    rejected_path = f"{result_path.rstrip('/')}.rejected"
    return load_samples(
        spark, testing_path, rejected_path, scorer.n_features, numbered=False
    )
