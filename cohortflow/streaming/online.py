"""Online learning: each hospital site's model scores a vector, then trains on its feedback.

Results depend on event time, not arrival time. Each site has a timeline of predictions and updates,
along with snapshots of its model. A batch rolls each affected site back to the latest snapshot
before its earliest new message and replays the timeline from there, correcting the stored
predictions. Messages that arrive in order require no replay.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas
from cohortflow.learning.relay import DEFAULT_SGD, SgdConfig, relay
from cohortflow.operators.joins import lookup_join
from cohortflow.sources.scratch import materialize
from cohortflow.sources.store import Commit, Table, TableStore
from cohortflow.streaming.inbox import NewMessages, ingest_messages
from cohortflow.streaming.runner import commit_multi_stream_batches

# Timeline sort key. Predictions sort first on timestamp ties, so they only see earlier updates.
_ORDER_COLUMNS = ("happened_at", "is_update", "message_id")
_ORDER_SCHEMA = "happened_at timestamp_ntz, is_update boolean, message_id long"

SITE_MODELS = Table("site_models", schemas.MODELS)
ONLINE_PREDICTIONS = Table(
    "online_predictions",
    "vector_id long, site_id long, n_updates long, probability double",
    key=("vector_id",),
)
_TIMELINE = Table(
    "timeline",
    f"{_ORDER_SCHEMA}, model_id long, label int, features {schemas.SPARSE_VECTOR}",
)
_SNAPSHOTS = Table(
    "snapshots", f"{schemas.MODELS}, {_ORDER_SCHEMA}", key=("model_id", *_ORDER_COLUMNS)
)


def learn_online(
    vectors: DataFrame,
    feedback: DataFrame,
    store: TableStore,
    interval: str | None = None,
    sgd: SgdConfig = DEFAULT_SGD,
) -> StreamingQuery:
    """Maintain ``ONLINE_PREDICTIONS`` and ``SITE_MODELS``, using site ids as model ids.

    Load the models at any time with ``load_models(spark, store.folder(SITE_MODELS))``.
    """
    streams = {"vectors": vectors, "feedback": feedback}
    return commit_multi_stream_batches(
        streams, store, partial(_process_batch, sgd=sgd), interval
    )


def _process_batch(
    commit: Commit, vectors: DataFrame, feedback: DataFrame, sgd: SgdConfig
) -> None:
    steps = commit.write(
        _TIMELINE,
        _build_timeline_steps(
            ingest_messages(commit, vectors, feedback, sgd.n_features)
        ),
    )
    models = None
    if commit.has(_SNAPSHOTS):
        steps, models = _roll_back_snapshots(commit, steps)
    column_renames = {
        "sample_id": "vector_id",
        "model_id": "site_id",
        "n_seen": "n_updates",
    }
    for chunk in relay(
        steps, array("model_id"), _ORDER_COLUMNS, models, sgd, col("message_id")
    ):
        models = chunk.models
        last_positions = chunk.samples.groupBy("model_id").agg(
            F.max("position").alias("position")
        )
        snapshots = models.join(
            last_positions.select("model_id", "position.*"), "model_id"
        )
        predictions = chunk.predictions.withColumnsRenamed(column_renames)
        commit.write_all({_SNAPSHOTS: snapshots, ONLINE_PREDICTIONS: predictions})
    unchanged_models = commit.read(SITE_MODELS).join(models, "model_id", "anti")
    commit.replace(SITE_MODELS, unchanged_models.unionByName(models))


def _build_timeline_steps(new_messages: NewMessages) -> DataFrame:
    """Build a prediction step per new vector and an update step per matched feedback record.

    Feedback given before its vector's observation time is ignored.
    """
    predictions = new_messages.vectors.select(
        "site_id", "observed_at", lit(False), "vector_id", lit(None), "features"
    )
    updates = new_messages.judged.filter(col("given_at") >= col("observed_at")).select(
        "site_id", "given_at", lit(True), "feedback_id", "label", "features"
    )
    return predictions.union(updates).toDF(
        "model_id", *_ORDER_COLUMNS, "label", "features"
    )


def _roll_back_snapshots(
    commit: Commit, new_steps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete snapshots invalidated by new steps; return the steps to replay and starting models."""
    position = struct(*_ORDER_COLUMNS)
    affected_sites = materialize(
        new_steps.groupBy("model_id").agg(F.min(position).alias("earliest"))
    )
    snapshots = lookup_join(commit.read(_SNAPSHOTS), affected_sites, "model_id")
    commit.write(
        _SNAPSHOTS, snapshots.filter(position > col("earliest")), delete=lit(True)
    )
    base_snapshots = materialize(
        snapshots.filter(position < col("earliest"))
        .groupBy("model_id")
        .agg(max_by(struct("*"), position).alias("last"))
        .select("last.*")
    )

    resume_points = affected_sites.join(
        base_snapshots.select("model_id", position.alias("resume")), "model_id", "left"
    )
    timeline = commit.read(_TIMELINE)
    # A site with no valid snapshot left needs a full replay; otherwise older files can be skipped.
    full_replay_sites = resume_points.filter(col("resume").isNull()).join(
        snapshots, "model_id", "semi"
    )
    if full_replay_sites.isEmpty():
        replay_start = resume_points.agg(
            F.min(coalesce("resume", "earliest").happened_at).cast("string")
        )
        timeline = timeline.filter(
            col("happened_at") >= lit(replay_start.first()[0]).cast("timestamp_ntz")
        )
    steps = lookup_join(timeline, resume_points, "model_id")
    return (
        steps.filter(col("resume").isNull() | (position > col("resume"))),
        base_snapshots,
    )
