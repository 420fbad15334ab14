"""Join vectors with physician feedback, handling out-of-order and duplicate messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortflow import schemas
from cohortflow.operators.feedback import filter_valid_vectors, filter_valid_feedback
from cohortflow.operators.joins import KeySet, lookup_join
from cohortflow.sources.store import Commit, Table
from cohortflow.streaming.runner import append_new_keys

VECTORS = Table("vectors", schemas.VECTORS)
FEEDBACK = Table("verdicts", schemas.FEEDBACK)


class NewMessages(NamedTuple):
    """Valid vectors seen for the first time, and feedback newly matched to its vector."""

    vectors: DataFrame
    judged: DataFrame


def ingest_messages(
    commit: Commit, vectors: DataFrame, feedback: DataFrame, n_features: int
) -> NewMessages:
    """Store a batch of messages and return the new vectors and newly matched feedback.

    Each vector and each matched pair is returned exactly once across all batches. Features are
    stored in Parquet rather than in streaming state, because they are large and feedback may
    reference them at any later time.
    """
    existing_feedback = commit.read(FEEDBACK) if commit.has(FEEDBACK) else None
    new_vectors = append_new_keys(
        commit, VECTORS, filter_valid_vectors(vectors, n_features), "vector_id"
    )
    pending_feedback = append_new_keys(
        commit, FEEDBACK, filter_valid_feedback(feedback), "feedback_id"
    )
    if existing_feedback is not None:
        pending_feedback = pending_feedback.unionByName(
            KeySet(new_vectors, "vector_id").select(existing_feedback)
        )
    referenced_vectors = KeySet(pending_feedback, "vector_id").select(
        commit.read(VECTORS)
    )
    return NewMessages(
        new_vectors, lookup_join(pending_feedback, referenced_vectors, "vector_id")
    )
