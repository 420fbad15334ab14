"""End-to-end jobs that predict mortality risk from events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortflow.defaults import CONVERGED_MU, ETA, MU, TEST_FRACTION
from cohortflow.learning.gradient import train_logistic
from cohortflow.learning.sgd import (
    DEFAULT_BAGGING,
    BaggingConfig,
    SgdConfig,
    train_ensemble,
)
from cohortflow.operators.backtest import daily_risk
from cohortflow.operators.features import (
    build_vocabulary,
    count_features,
    vectorize_counts,
    window_counts,
)
from cohortflow.operators.feedback import filter_invalid_vectors, filter_valid_vectors
from cohortflow.operators.roc import roc_curve, rounded_score
from cohortflow.operators.sampling import (
    TESTING,
    TRAINING,
    select_split,
    train_test_split,
)
from cohortflow.operators.scoring import (
    Scorer,
    predict_label,
    score_patients,
    explode_weights,
)
from cohortflow.operators.timeline import (
    DEFAULT_WINDOW,
    StudyWindow,
    align_to_index,
    compute_index_dates,
    filter_living_patients,
    filter_observed_events,
)
from cohortflow.plans.features import write_split
from cohortflow.session import run_concurrently
from cohortflow.sources.delimited import write_vocabulary
from cohortflow.sources.parquet import save_models, save_table, save_vocabulary
from cohortflow.sources.scratch import materialize
from cohortflow.sources.svmlight import with_svmlight_line


def run_mortality_prediction(
    events: DataFrame,
    outcomes: DataFrame,
    output: str,
    window: StudyWindow = DEFAULT_WINDOW,
    bagging: BaggingConfig = DEFAULT_BAGGING,
    eta: float = ETA,
    mu: float = MU,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Build samples, train an ensemble on the training split and evaluate it on the test split.

    Returns each patient's ``label``, ``split`` and ``probability``, with the held-out ``auc``.
    Writes ``vocabulary``, ``training`` and ``testing`` as text, and ``model_features``,
    ``models``, ``scores`` and ``roc`` as Parquet, all under ``output``.
    """
    counts = materialize(window_counts(events, outcomes, window))
    vocabulary = save_vocabulary(build_vocabulary(counts), f"{output}/model_features")
    samples = materialize(
        train_test_split(
            vectorize_counts(counts, vocabulary),
            "patient_id",
            test_fraction,
            bagging.seed,
        )
    )
    sgd = SgdConfig(eta, mu, n_features=vocabulary.count())
    models, *_ = run_concurrently(
        events.sparkSession,
        partial(
            train_ensemble, select_split(samples, TRAINING), "patient_id", bagging, sgd
        ),
        partial(write_vocabulary, vocabulary, f"{output}/vocabulary"),
        partial(write_split, with_svmlight_line(samples), output, "patient_id"),
    )
    scorer = Scorer(save_models(models, f"{output}/models"))
    scored = scorer.ensemble_probability(samples).withColumn(
        "probability", rounded_score()
    )
    scores = save_table(scored, f"{output}/scores")
    curve = save_table(roc_curve(select_split(scores, TESTING)), f"{output}/roc")
    return scores.withColumn("auc", lit(curve.first().auc).cast("double"))


def run_train_from_history(
    events: DataFrame,
    outcomes: DataFrame,
    output: str,
    window: StudyWindow = DEFAULT_WINDOW,
    mu: float = CONVERGED_MU,
) -> DataFrame:
    """Train one model to convergence on all patients, with one feature per vocabulary entry.

    Returns each code's ``idx``, ``divisor`` and ``weight``, with the model's ``objective`` and
    ``n_seen``. Writes ``models`` and ``model_features`` under ``output`` for later scoring.
    Nothing is written if training fails.
    """
    counts = materialize(window_counts(events, outcomes, window))
    vocabulary = build_vocabulary(counts)
    model = train_logistic(
        materialize(vectorize_counts(counts, vocabulary)), mu, vocabulary.count()
    )
    save_models(model, f"{output}/models")
    feature_weights = save_vocabulary(vocabulary, f"{output}/model_features").join(
        explode_weights(model), "idx"
    )
    return feature_weights.select(
        "event_id", "idx", "divisor", "weight", "objective", "n_seen"
    )


def run_backtest(
    events: DataFrame,
    outcomes: DataFrame,
    vocabulary: DataFrame,
    models: DataFrame,
    output: str,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute daily risk scores for each patient and return them with the overall ``auc``.

    Writes ``daily_risk`` and ``roc`` under ``output``, overwriting any previous results.
    """
    risks = daily_risk(events, outcomes, vocabulary, Scorer(models), window)
    saved_risks = save_table(risks, f"{output}/daily_risk")
    curve = save_table(roc_curve(saved_risks), f"{output}/roc")
    return saved_risks.withColumn("auc", lit(curve.first().auc).cast("double"))


def run_patient_scoring(
    events: DataFrame,
    outcomes: DataFrame,
    vocabulary: DataFrame,
    models: DataFrame,
    scores_path: str,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Save and return each living patient's risk score as of their latest event."""
    patients = materialize(
        filter_living_patients(compute_index_dates(events, outcomes))
    )
    counts = count_features(
        filter_observed_events(align_to_index(events, patients), window)
    )
    scores = score_patients(patients.drop("label"), counts, vocabulary, Scorer(models))
    return save_table(scores, scores_path)


def run_vector_scoring(
    vectors: DataFrame, models: DataFrame, rejected_path: str
) -> DataFrame:
    """Return each model's ``probability`` and ``predicted`` label for each valid vector.

    Invalid vectors are written to ``rejected_path`` with the rejection reason.
    """
    scorer = Scorer(models)
    save_table(filter_invalid_vectors(vectors, scorer.n_features), rejected_path)
    valid_vectors = filter_valid_vectors(vectors, scorer.n_features).select(
        "vector_id", "features"
    )
    scores = scorer.predict_probability(valid_vectors).dropDuplicates(
        ["vector_id", "model_id"]
    )
    return predict_label(scores)
