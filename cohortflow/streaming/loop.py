"""End-to-end streaming pipeline: ingest, refresh features, score, retrain and swap models."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas
from cohortflow.learning.sgd import continue_training
from cohortflow.operators.joins import KeySet
from cohortflow.operators.scoring import Scorer, predict_label, score_patients
from cohortflow.operators.timeline import filter_living_patients
from cohortflow.plans.deliveries import quarantine_unidentified
from cohortflow.plans.feature_table import COUNTS, PATIENTS, FeatureTable
from cohortflow.session import run_concurrently
from cohortflow.sources.delimited import parse_lines
from cohortflow.sources.store import Commit, Snapshot, Table
from cohortflow.streaming.inbox import ingest_messages
from cohortflow.streaming.runner import commit_multi_stream_batches

ENSEMBLE = Table("ensemble", f"{schemas.MODELS}, model_version long")
PATIENT_RISK = Table(
    "patient_risk",
    "patient_id long, index_date date, n_features int, probability double, predicted int, "
    "model_version long",
    key=("patient_id",),
)
VECTOR_RISK = Table(
    "vector_risk",
    "vector_id long, patient_id long, probability double, predicted int, model_version long",
)
_TRAINING_EXAMPLES = Table(
    "lessons",
    f"given_at timestamp_ntz, feedback_id long, label int, features {schemas.SPARSE_VECTOR}",
)
_SNAPSHOTS = Table(
    "ensemble_snapshots",
    f"learnt_until timestamp_ntz, {ENSEMBLE.schema}",
    key=("model_version", "model_id"),
)


class RiskLoop:
    """Maintains risk scores for living patients while training the ensemble on physician feedback.

    Each micro-batch is a single commit to the feature table's store, in which

    1. event and mortality lines update the features of the affected patients;
    2. new vectors are scored into ``VECTOR_RISK``, a log of the predictions made on arrival;
    3. the ``ENSEMBLE`` is trained on the new feedback;
    4. the affected patients are scored into ``PATIENT_RISK``, and deceased patients are deleted.

    As in online learning, all feedback given at or after its vector's observation time is applied
    in event-time order. Late feedback rolls the ensemble back to an earlier snapshot, so the models
    do not depend on micro-batch boundaries. ``model_version`` is the number of feedback records
    the ensemble has been trained on.
    """

    def __init__(
        self, features: FeatureTable, models: DataFrame, vocabulary: DataFrame
    ):
        self.features = features
        self.store = features.store
        self._first_models = models
        self._vocabulary = vocabulary

    def board(self) -> DataFrame:
        """Return every living patient's risk score under the current ensemble.

        Stale scores are recomputed on read, so micro-batches do not have to rescore all patients.
        """
        snapshot = self.store.snapshot()
        stored_scores = snapshot.read(PATIENT_RISK)
        if not snapshot.has(ENSEMBLE):
            return stored_scores
        scorer, version = _load_current_ensemble(snapshot)
        stale_patients = KeySet(
            stored_scores.filter(col("model_version") != version), "patient_id"
        )
        index_dates, counts = (
            stale_patients.select(snapshot.read(table)) for table in (PATIENTS, COUNTS)
        )
        refreshed_scores = self._scores(index_dates, counts, scorer, version)
        return stored_scores.filter(col("model_version") == version).unionByName(
            refreshed_scores
        )

    def start(
        self,
        event_lines: DataFrame,
        outcome_lines: DataFrame,
        vectors: DataFrame,
        feedback: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. The first run backfills features from the event history."""
        self.features.build()
        streams = {
            "events": parse_compact_events(event_lines),
            "deaths": parse_lines(outcome_lines, schemas.OUTCOMES),
            "vectors": vectors,
            "feedback": feedback,
        }
        return commit_multi_stream_batches(streams, self.store, self._advance, interval)

    def _advance(
        self,
        commit: Commit,
        events: DataFrame,
        deaths: DataFrame,
        vectors: DataFrame,
        feedback: DataFrame,
    ) -> None:
        affected_patients, (scorer, version) = run_concurrently(
            self.store.spark,
            partial(self._take_in_records, commit, events, deaths),
            partial(self._predict_and_learn, commit, vectors, feedback),
        )
        index_dates = commit.read(PATIENTS)
        counts = commit.read(COUNTS)
        if commit.has(PATIENT_RISK):
            index_dates = affected_patients.select(index_dates)
            counts = affected_patients.select(counts)
        scores = self._scores(index_dates, counts, scorer, version)
        risk_updates = index_dates.select("patient_id").join(
            scores, "patient_id", "left"
        )
        commit.write(PATIENT_RISK, risk_updates, delete=col("model_version").isNull())

    def _take_in_records(
        self, commit: Commit, events: DataFrame, deaths: DataFrame
    ) -> KeySet:
        events, deaths = (
            quarantine_unidentified(commit, lines) for lines in (events, deaths)
        )
        return self.features.update(commit, events, deaths)

    def _predict_and_learn(
        self, commit: Commit, vectors: DataFrame, feedback: DataFrame
    ) -> tuple[Scorer, int]:
        """Score new vectors, train on new feedback, and return the resulting scorer and version."""
        if not commit.has(ENSEMBLE):
            commit.replace(ENSEMBLE, _with_model_version(self._first_models, 0))
        scorer, version = _load_current_ensemble(commit)
        new_messages = ingest_messages(commit, vectors, feedback, scorer.n_features)
        predictions = predict_label(scorer.ensemble_probability(new_messages.vectors))
        commit.write(VECTOR_RISK, _with_model_version(predictions, version))

        new_examples = new_messages.judged.filter(col("given_at") >= col("observed_at"))
        min_given_at = (
            commit.write(_TRAINING_EXAMPLES, new_examples)
            .agg(F.min("given_at").cast("string"))
            .first()[0]
        )
        if min_given_at is None:
            return scorer, version
        self._learn_from(commit, _timestamp_literal(min_given_at))
        return _load_current_ensemble(commit)

    def _learn_from(self, commit: Commit, min_given_at: Column) -> None:
        """Restore the latest snapshot before ``min_given_at`` and replay later training examples."""
        examples = commit.read(_TRAINING_EXAMPLES)
        models = self._first_models
        version = 0
        if commit.has(_SNAPSHOTS):
            snapshots = commit.read(_SNAPSHOTS)
            is_valid = col("learnt_until") < min_given_at
            commit.write(_SNAPSHOTS, snapshots.filter(~is_valid), delete=lit(True))
            latest_exprs = F.max("model_version"), F.max("learnt_until").cast("string")
            latest_version, trained_until = (
                snapshots.filter(is_valid).agg(*latest_exprs).first()
            )
            if latest_version is not None:
                examples = examples.filter(
                    col("given_at") > _timestamp_literal(trained_until)
                )
                models = snapshots.filter(col("model_version") == latest_version)
                version = latest_version
        n_examples, trained_until = examples.agg(
            count("*"), F.max("given_at").cast("string")
        ).first()
        retrained = continue_training(examples, ["given_at", "feedback_id"], models)
        stored_models = commit.replace(
            ENSEMBLE, _with_model_version(retrained, version + n_examples)
        )
        commit.write(
            _SNAPSHOTS,
            stored_models.withColumn("learnt_until", _timestamp_literal(trained_until)),
        )

    def _scores(
        self, index_dates: DataFrame, counts: DataFrame, scorer: Scorer, version: int
    ) -> DataFrame:
        scores = score_patients(
            filter_living_patients(index_dates).drop("label"),
            counts,
            self._vocabulary,
            scorer,
        )
        return _with_model_version(scores, version)


def parse_compact_events(lines: DataFrame) -> DataFrame:
    """Parse event lines, dropping descriptions and keeping raw text only for rows to quarantine."""
    parsed = parse_lines(lines, schemas.EVENTS).drop("event_description")
    return parsed.withColumn("line", when(col("patient_id").isNull(), col("line")))


def _load_current_ensemble(snapshot: Snapshot) -> tuple[Scorer, int]:
    models = snapshot.read(ENSEMBLE)
    return Scorer(models), models.select("model_version").first()[0]


def _timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from a string, avoiding time zone conversion in Python."""
    return lit(text).cast("timestamp_ntz")


def _with_model_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("model_version", lit(version).cast("long"))
