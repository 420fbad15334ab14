"""Jobs that train several models to convergence and compare them on held-out SVMLight files.

The models in a job share each pass over the data, and every pass is distributed across all
executors. If a model does not converge, the job fails before any model is saved. Invalid lines are
written to ``training.rejected`` and ``testing.rejected`` under ``output``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, lit

from cohortflow import defaults
from cohortflow.functions.draws import sample_model_ids
from cohortflow.functions.vectors import mean_probability, sigmoid
from cohortflow.learning.gradient import fit_logistic_models, train_logistic
from cohortflow.operators.roc import SCORE_DECIMALS, roc_curve
from cohortflow.operators.sampling import TESTING, TRAINING
from cohortflow.operators.scoring import Scorer
from cohortflow.sources.parquet import save_models, save_table
from cohortflow.sources.scratch import clears_scratch
from cohortflow.sources.svmlight import load_samples


@clears_scratch
def run_select_penalty(
    spark: SparkSession,
    training_path: str,
    testing_path: str,
    output: str,
    mus: Sequence[float] = defaults.CANDIDATE_MUS,
    n_features: int = defaults.N_FEATURES,
    model_path: str = "",
) -> DataFrame:
    """Select a penalty from ``mus`` by held-out AUC and refit on the training and test sets combined.

    Ties go to the larger penalty. Returns the candidate models followed by the refitted model, with
    ``objective`` and ``auc`` columns. Writes the candidates' ROC curves to ``<output>/roc`` and the
    refitted model to ``model_path``, which defaults to ``<output>/model``.
    """
    training, testing = _load_train_test_sets(
        spark, training_path, testing_path, output, n_features
    )
    candidates = fit_logistic_models(
        training, lit(list(range(len(mus)))), mus, n_features
    )
    scores = Scorer(candidates).predict_probability(testing.select("label", "features"))
    curves = save_table(roc_curve(scores, ["model_id"], candidates), f"{output}/roc")
    candidate_aucs = curves.filter(col("point") == 0).select("model_id", "auc")
    _, best_mu = max(
        (auc or 0.0, mus[model_id]) for model_id, auc in candidate_aucs.collect()
    )

    final_model = train_logistic(training.unionByName(testing), best_mu, n_features)
    final_model = final_model.withColumn("model_id", lit(len(mus)).cast("long"))
    save_models(final_model, model_path or f"{output}/model")
    return candidates.join(candidate_aucs, "model_id").unionByName(
        final_model, allowMissingColumns=True
    )


@clears_scratch
def run_ensemble_versus_single(
    spark: SparkSession,
    training_path: str,
    testing_path: str,
    output: str,
    members: int = defaults.ENSEMBLE_SIZE,
    ratio: float = defaults.BAGGING_RATIO,
    mu: float = defaults.CONVERGED_MU,
    n_features: int = defaults.N_FEATURES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compare a bagging ensemble with a single model trained on the full training set.

    Returns one row per training or test sample, keyed by ``dataset`` and ``line_id``, with the
    ``members`` that sampled it and each scorer's probability and held-out AUC. Writes the
    ``members`` and ``single`` models, ``scores`` and ``roc`` (one curve per ``scorer``) under
    ``output``.
    """
    training, testing = _load_train_test_sets(
        spark, training_path, testing_path, output, n_features
    )
    member_ids = sample_model_ids(col("line_id"), range(members), ratio, seed).cast(
        "array<int>"
    )
    training = training.withColumn("members", member_ids)
    model_ids = array_append("members", members)
    models = fit_logistic_models(training, model_ids, [mu] * (members + 1), n_features)
    save_models(models.filter(col("model_id") < members), f"{output}/members")
    save_models(models.filter(col("model_id") == members), f"{output}/single")

    samples = training.unionByName(
        testing.withColumn("members", array().cast("array<int>"))
    )
    single_probability = sigmoid(col("margins")[members])
    ensemble_probability = mean_probability(F.slice("margins", 1, members))
    scored = Scorer(models).margins(samples)
    scored = scored.select(
        "line_id",
        "dataset",
        col("label").cast("int"),
        "members",
        F.round(single_probability, SCORE_DECIMALS).alias("single"),
        F.round(ensemble_probability, SCORE_DECIMALS).alias("ensemble"),
    )
    scores = save_table(scored, f"{output}/scores")
    scorer_names = ["single", "ensemble"]
    test_scores = scores.filter(col("dataset") == TESTING)
    unpivoted_scores = test_scores.unpivot(
        "label", scorer_names, "scorer", "probability"
    )
    curves = save_table(roc_curve(unpivoted_scores, ["scorer"]), f"{output}/roc")
    auc_by_scorer = dict(
        curves.filter(col("point") == 0).select("scorer", "auc").collect()
    )
    return scores.withColumnsRenamed(
        {name: f"{name}_probability" for name in scorer_names}
    ).withColumns(
        {
            f"{name}_auc": lit(auc_by_scorer.get(name)).cast("double")
            for name in scorer_names
        }
    )


def _load_train_test_sets(
    spark: SparkSession,
    training_path: str,
    testing_path: str,
    output: str,
    n_features: int,
) -> tuple[DataFrame, DataFrame]:
    def load_dataset(path: str, name: str) -> DataFrame:
        samples = load_samples(spark, path, f"{output}/{name}.rejected", n_features)
        return samples.select(
            "line_id", lit(name).alias("dataset"), "label", "features"
        )

    return load_dataset(training_path, TRAINING), load_dataset(testing_path, TESTING)
