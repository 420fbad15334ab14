"""Validate vectors submitted for prediction and label them with physician feedback.

Vectors and feedback arrive as messages that may be delivered more than once. Messages with the
same id are identical.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cohortflow.defaults import N_FEATURES
from cohortflow.functions.vectors import all_within_bounds, is_valid_vector


def filter_valid_vectors(vectors: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Return the vectors that a model with ``n_features`` features can score."""
    return vectors.filter(is_valid_vector(col("features"), n_features))


def filter_invalid_vectors(
    vectors: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the invalid vectors, deduplicated, with a rejection ``reason``.

    The reason is one of ``no_features``, ``bad_index`` or ``bad_value``.
    """
    has_invalid_index = ~all_within_bounds(col("features.idx"), -1, n_features)
    reason = (
        when(col("features").isNull(), "no_features")
        .when(has_invalid_index, "bad_index")
        .otherwise("bad_value")
    )
    invalid_vectors = vectors.filter(~is_valid_vector(col("features"), n_features))
    return deduplicate_vectors(invalid_vectors).withColumn("reason", reason)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors by ``vector_id``."""
    return vectors.dropDuplicates(["vector_id"])


def filter_valid_feedback(feedback: DataFrame) -> DataFrame:
    """Return the feedback with a label of 0 or 1."""
    return feedback.filter(col("label").isin(0, 1))


def get_latest_feedback(feedback: DataFrame) -> DataFrame:
    """Return the latest valid feedback per vector, breaking ties by highest ``feedback_id``."""
    latest = F.max(struct("given_at", "feedback_id", "label")).alias("latest")
    return (
        filter_valid_feedback(feedback)
        .groupBy("vector_id")
        .agg(latest)
        .select("vector_id", "latest.*")
    )


def label_vectors_from_feedback(
    vectors: DataFrame, feedback: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Label valid, deduplicated vectors with their latest feedback, dropping those with none."""
    valid_vectors = deduplicate_vectors(filter_valid_vectors(vectors, n_features))
    return valid_vectors.join(get_latest_feedback(feedback), "vector_id")
