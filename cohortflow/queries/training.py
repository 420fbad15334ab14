"""Model training and hyperparameter tuning queries. Weights are returned one per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from cohortflow.defaults import CONVERGED_MU, SHARDS
from cohortflow.learning import gradient, selection
from cohortflow.learning.averaging import train_averaged
from cohortflow.learning.sgd import (
    BaggingConfig,
    SgdConfig,
    continue_training,
    train_ensemble,
    train_sgd_by_group,
)
from cohortflow.operators.feedback import label_vectors_from_feedback
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.operators.sampling import TESTING, TRAINING
from cohortflow.operators.scoring import explode_weights
from cohortflow.plans.prediction import run_mortality_prediction, run_train_from_history
from cohortflow.plans.selection import run_ensemble_versus_single, run_select_penalty
from cohortflow.plans.training import run_train_ensemble, run_train_model
from cohortflow.sources.parquet import save_models, save_table
from cohortflow.sources.scratch import clears_scratch, materialize, output_path
from cohortflow.sources.warehouse import Warehouse


@clears_scratch
def train_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model with one SGD pass over the training files, in file order."""
    files = Warehouse(spark, folder).sample_files(TRAINING, in_order=True)
    model = run_train_model(spark, files, output_path(spark, "model"))
    return explode_weights(model).select("idx", "weight", "n_seen")


@clears_scratch
def train_ensemble_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save five models, each on its own 40% subsample of the training lines."""
    files = Warehouse(spark, folder).sample_files(TRAINING, in_order=True)
    models = run_train_ensemble(spark, files, output_path(spark, "ensemble"))
    return explode_weights(models).select("model_id", "idx", "weight", "n_seen")


@clears_scratch
def mortality_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build features from events, split, train an ensemble, predict and compute held-out AUC."""
    output = output_path(spark, "mortality_prediction")
    scores = run_mortality_prediction(*Warehouse(spark, folder).history, output)
    return scores.select("patient_id", "label", "split", "probability", "auc")


@clears_scratch
def train_logistic_converged(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Fit a logistic regression to convergence with a small L2 penalty and save it."""
    model = gradient.train_logistic(
        Warehouse(spark, folder).samples(TRAINING), CONVERGED_MU
    )
    save_models(model, output or output_path(spark, "converged_model"))
    return explode_weights(model).select("idx", "weight", "objective", "n_seen")


@clears_scratch
def train_from_history_job(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Train a model to convergence on the event history and save it with its vocabulary."""
    output = output or output_path(spark, "history_model")
    return run_train_from_history(*Warehouse(spark, folder).history, output)


@clears_scratch
def select_penalty_job(spark: SparkSession, folder: str, output: str = "") -> DataFrame:
    """Select the best of four penalties by held-out AUC, then refit on all samples and save."""
    files = [
        Warehouse(spark, folder).sample_files(dataset)
        for dataset in (TRAINING, TESTING)
    ]
    models = run_select_penalty(
        spark, *files, output or output_path(spark, "penalty_selection")
    )
    return models.select("model_id", "mu", "weights", "n_seen", "objective", "auc")


def ensemble_versus_single_job(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Score each sample with five bagged models and a single model, all trained to convergence."""
    warehouse = Warehouse(spark, folder)
    output = output or output_path(spark, "bagging_comparison")
    files = [
        warehouse.sample_files(dataset, in_order=True)
        for dataset in (TRAINING, TESTING)
    ]
    scores = run_ensemble_versus_single(spark, *files, output)

    def get_line_positions(dataset: str) -> DataFrame:
        lines = warehouse.sample_lines(dataset).select("line_id", "dataset")
        return add_row_numbers(lines, ["line_id"], "place", start=1)

    # The files contain no IDs, so join on line position to recover the table's line_id.
    line_ids = get_line_positions(TRAINING).union(get_line_positions(TESTING))
    joined = scores.withColumnRenamed("line_id", "place").join(
        line_ids, ["dataset", "place"]
    )
    return joined.select(scores.columns)


def batch_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weights and mean loss after twenty full-batch gradient descent steps."""
    model = gradient.batch_gradient_descent(Warehouse(spark, folder).samples(TRAINING))
    return explode_weights(model).select(
        "idx", "weight", col("objective").alias("mean_nll")
    )


@clears_scratch
def train_sgd_averaged(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save one averaged model using rounds of parallel SGD over random shards."""
    model = train_averaged(Warehouse(spark, folder).samples(TRAINING), "line_id")
    saved = save_models(model, output_path(spark, "averaged_model"))
    return explode_weights(saved).select("idx", "weight", "n_seen")


@clears_scratch
def train_sharded_ensemble(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Train and save five bagged models with sharded SGD, where each task trains all five."""
    samples = Warehouse(spark, folder).samples(TRAINING)
    models = train_ensemble(samples, "line_id", BaggingConfig(shards=SHARDS))
    saved = save_models(models, output or output_path(spark, "sharded_ensemble"))
    return explode_weights(saved).select("model_id", "idx", "weight", "n_seen")


def train_sgd_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save one L2-penalised model per site; return weights for features seen there."""
    return _train_site_weights(spark, folder, SgdConfig(mu=0.001))


def train_sgd_active_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save one model per site, penalising only the features present in each sample."""
    return _train_site_weights(spark, folder, SgdConfig(mu=0.001, penalty="active_abs"))


def _train_site_weights(spark: SparkSession, folder: str, sgd: SgdConfig) -> DataFrame:
    samples = materialize(Warehouse(spark, folder).samples(TRAINING))
    trained = train_sgd_by_group(samples, "site_id", ["line_id"], sgd)
    models = save_models(trained, output_path(spark, "site_models"))
    observed = samples.select(
        "site_id", explode("features.idx").alias("idx")
    ).distinct()
    weights = explode_weights(models).withColumnRenamed("model_id", "site_id")
    return weights.join(observed, ["site_id", "idx"]).select(
        "site_id", "idx", "weight", "n_seen"
    )


@clears_scratch
def update_models_from_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Continue training the deployed models on feedback-labelled vectors; save a new ensemble.

    The returned ``n_seen`` counts only the vectors processed in this pass.
    """
    warehouse = Warehouse(spark, folder)
    labelled = materialize(
        label_vectors_from_feedback(warehouse.vectors, warehouse.feedback)
    )
    deployed = warehouse.models.withColumn("n_seen", lit(0))
    updated = continue_training(labelled, ["given_at", "feedback_id"], deployed)
    saved = save_models(updated, output_path(spark, "updated_models"))
    return explode_weights(saved).select("model_id", "idx", "weight", "n_seen")


@clears_scratch
def sweep_hyperparameters(spark: SparkSession, folder: str) -> DataFrame:
    """Save held-out ROC curves for nine (learning rate, penalty) pairs and return their AUCs."""
    warehouse = Warehouse(spark, folder)
    training = materialize(warehouse.samples(TRAINING))
    testing = warehouse.samples(TESTING)
    curves = selection.sweep_hyperparameters(training, testing, ["line_id"])
    saved = save_table(curves, output_path(spark, "sweep_curves"))
    return saved.filter(col("point") == 0).select("eta", "mu", "weight_norm", "auc")


def sweep_ensemble_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the held-out AUC for nine (ensemble size, sampling ratio) pairs."""
    warehouse = Warehouse(spark, folder)
    training = materialize(warehouse.samples(TRAINING))
    testing = warehouse.samples(TESTING)
    return selection.sweep_ensemble_settings(training, testing, "line_id")


def cross_validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-fold cross-validation loss for three penalties, using only training data."""
    return selection.cross_validate(
        Warehouse(spark, folder).samples(TRAINING), "line_id"
    )
