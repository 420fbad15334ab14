"""Scoring and evaluation queries for the deployed ensemble."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import evaluation, feedback, roc, scoring
from cohortflow.operators.sampling import TESTING
from cohortflow.operators.scoring import Scorer
from cohortflow.plans.evaluation import run_evaluate_ensemble, run_evaluate_models
from cohortflow.plans.prediction import (
    run_backtest,
    run_patient_scoring,
    run_vector_scoring,
)
from cohortflow.sources.scratch import clears_scratch, output_path
from cohortflow.sources.warehouse import Warehouse


def predict_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a probability and label per model and valid vector, and report invalid vectors."""
    tables = Warehouse(spark, folder)
    return run_vector_scoring(
        tables.vectors, tables.models, output_path(spark, "invalid_vectors")
    )


def ensemble_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ensemble's probability and predicted label for each test sample."""
    scores = scoring.predict_label(_score_testing_set(Warehouse(spark, folder)))
    return scores.select("line_id", "label", "probability", "predicted")


def score_patients_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write each living patient's risk score from their event history."""
    tables = Warehouse(spark, folder)
    path = output_path(spark, "patient_scores")
    return run_patient_scoring(*tables.history, tables.vocabulary, tables.models, path)


def explain_patient_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three codes by positive risk contribution for each valid vector."""
    tables = Warehouse(spark, folder)
    vectors = feedback.deduplicate_vectors(
        feedback.filter_valid_vectors(tables.vectors)
    )
    return scoring.explain_risk(vectors, "vector_id", tables.models, tables.vocabulary)


@clears_scratch
def evaluate_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's ROC curve and AUC on the test set files."""
    tables = Warehouse(spark, folder)
    result_path = output_path(spark, "model_curves")
    return run_evaluate_models(
        spark, tables.models_path, tables.sample_files(TESTING), result_path
    )


@clears_scratch
def evaluate_ensemble_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved ensemble's ROC curve and AUC on the test set files."""
    tables = Warehouse(spark, folder)
    result_path = output_path(spark, "ensemble_curve")
    return run_evaluate_ensemble(
        spark, tables.models_path, tables.sample_files(TESTING), result_path
    )


def auc_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test AUC for each model and hospital site."""
    tables = Warehouse(spark, folder)
    scores = Scorer(tables.models).predict_probability(tables.samples(TESTING))
    return roc.roc_auc(scores, ["model_id", "site_id"])


def ensemble_versus_members(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test confusion matrix and AUC for each model and for the ensemble."""
    tables = Warehouse(spark, folder)
    return evaluation.compare_with_members(
        tables.samples(TESTING), Scorer(tables.models)
    )


def auc_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate standard errors of each model's test AUC and its difference from the ensemble's."""
    tables = Warehouse(spark, folder)
    return evaluation.auc_uncertainty(
        tables.samples(TESTING), "line_id", Scorer(tables.models)
    )


@clears_scratch
def backtest_risk_job(spark: SparkSession, folder: str, output: str = "") -> DataFrame:
    """Backtest the ensemble on every encounter date against 30-day mortality."""
    tables = Warehouse(spark, folder)
    output = output or output_path(spark, "backtest")
    return run_backtest(*tables.history, tables.vocabulary, tables.models, output)


def model_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the negative log-likelihood and its gradient norm per model and dataset."""
    tables = Warehouse(spark, folder)
    return evaluation.log_likelihood(tables.samples(), Scorer(tables.models), "dataset")


def operating_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the alert threshold that maximizes recall within each false positive rate limit."""
    return roc.find_operating_thresholds(_score_testing_set(Warehouse(spark, folder)))


def approx_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the ensemble's ROC curve to at most 1,001 points, with AUC error within 0.001."""
    return roc.downsample_roc_curve(
        roc.roc_curve(_score_testing_set(Warehouse(spark, folder)))
    )


def risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ensemble's predicted risk with physician feedback in ten calibration bins."""
    return evaluation.calibration(_score_labelled_vectors(Warehouse(spark, folder)))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ensemble's production ROC curve, using physician feedback as labels."""
    return roc.roc_curve(_score_labelled_vectors(Warehouse(spark, folder)))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ensemble's production AUC per site, using physician feedback as labels."""
    return roc.roc_auc(_score_labelled_vectors(Warehouse(spark, folder)), ["site_id"])


def _score_testing_set(tables: Warehouse) -> DataFrame:
    return Scorer(tables.models).ensemble_probability(tables.samples(TESTING))


def _score_labelled_vectors(tables: Warehouse) -> DataFrame:
    """Score valid vectors, deduplicate them and join their latest feedback.

    Scoring runs first so that the join shuffles scores rather than feature vectors.
    """
    scores = Scorer(tables.models).ensemble_probability(
        feedback.filter_valid_vectors(tables.vectors)
    )
    latest_feedback = feedback.get_latest_feedback(tables.feedback)
    return feedback.deduplicate_vectors(scores).join(latest_feedback, "vector_id")
