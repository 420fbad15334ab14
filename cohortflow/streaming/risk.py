"""Streaming jobs that score incoming patient vectors with a deployed ensemble.

Vectors are scored before any shuffle, so the streaming state holds only a few scalars per vector
and never its features.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.vectors import is_valid_vector
from cohortflow.operators.cohorts import filter_identified
from cohortflow.operators.feedback import filter_valid_vectors, filter_valid_feedback
from cohortflow.operators.scoring import Scorer, predict_label
from cohortflow.sources.store import Table, TableStore
from cohortflow.streaming.runner import deduplicate_stream, write_stream_to_table

PREDICTIONS = Table(
    "predictions", "vector_id long, patient_id long, probability double, predicted int"
)
LATEST_RISK = Table(
    "latest_risk",
    "patient_id long, vector_id long, probability double, vectors long",
    key=("patient_id",),
)
SITE_ALERTS = Table(
    "site_alerts",
    "site_id long, observed_date date, vectors long, alerts long, mean_probability double",
    key=("site_id", "observed_date"),
)
MATCHED_FEEDBACK = Table(
    "matched_feedback",
    "feedback_id long, vector_id long, label int, probability double, agrees boolean",
)


def score_vectors(
    vectors: DataFrame, scorer: Scorer, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append one row per vector to ``PREDICTIONS``; an invalid vector gets a null prediction."""
    features = col("features")
    valid_features = when(is_valid_vector(features, scorer.n_features), features)
    predictions = _predict_deduplicated(
        vectors.withColumn("features", valid_features), scorer
    )
    return write_stream_to_table(predictions, store, PREDICTIONS, interval)


def track_latest_risk(
    vectors: DataFrame, scorer: Scorer, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LATEST_RISK`` with the score of each patient's latest vector by ``observed_at``."""
    predictions = _predict_deduplicated(
        filter_valid_vectors(filter_identified(vectors), scorer.n_features), scorer
    )
    latest = F.max(struct("observed_at", "vector_id", "probability")).alias("latest")
    latest_risk = predictions.groupBy("patient_id").agg(
        latest, count("*").alias("vectors")
    )
    return write_stream_to_table(
        latest_risk.select("*", "latest.*"), store, LATEST_RISK, interval
    )


def track_site_alerts(
    vectors: DataFrame, scorer: Scorer, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Aggregate predictions and alerts by site and observation date into ``SITE_ALERTS``."""
    daily_stats = (
        _predict_deduplicated(filter_valid_vectors(vectors, scorer.n_features), scorer)
        .groupBy("site_id", to_date("observed_at").alias("observed_date"))
        .agg(
            count("*").alias("vectors"),
            F.sum("predicted").alias("alerts"),
            avg("probability").alias("mean_probability"),
        )
    )
    return write_stream_to_table(daily_stats, store, SITE_ALERTS, interval)


def match_feedback(
    vectors: DataFrame,
    feedback: DataFrame,
    scorer: Scorer,
    store: TableStore,
    interval: str | None = None,
    max_delay: timedelta = timedelta(hours=72),
    n_salts: int = 4,
) -> StreamingQuery:
    """Join feedback to predictions and append the matches to ``MATCHED_FEEDBACK``.

    Feedback must be given within ``max_delay`` after its vector's observation time, but either side
    may arrive first. The join key is salted with ``n_salts`` values, replicating each prediction,
    so that a vector with a lot of feedback does not skew a single task.
    """
    predictions = _predict_deduplicated(
        filter_valid_vectors(vectors, scorer.n_features), scorer
    ).select(
        "vector_id",
        "observed_at",
        "probability",
        "predicted",
        explode(sequence(lit(0), lit(n_salts - 1))).alias("lane"),
    )
    salt = pmod(F.hash("feedback_id"), lit(n_salts))
    salted_feedback = deduplicate_stream(
        filter_valid_feedback(feedback), "feedback_id"
    ).withColumn("lane", salt)
    matched_feedback = (
        salted_feedback.join(predictions, ["vector_id", "lane"])
        .filter(
            col("given_at").between(col("observed_at"), col("observed_at") + max_delay)
        )
        .withColumn("agrees", col("label") == col("predicted"))
    )
    return write_stream_to_table(matched_feedback, store, MATCHED_FEEDBACK, interval)


def _predict_deduplicated(vectors: DataFrame, scorer: Scorer) -> DataFrame:
    return predict_label(
        deduplicate_stream(scorer.ensemble_probability(vectors), "vector_id")
    )
