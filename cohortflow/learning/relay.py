"""Exact stochastic gradient descent (SGD) passes for any number of models in parallel.

Each update depends on the previous weights, so one model's pass cannot be split across tasks
without changing its result. Instead, each model's samples are split into ordered segments of
bounded size. All models train on their next segment in parallel and are checkpointed between
segments, so losing an executor costs at most one segment. The number of segments depends on the
model with the most samples, not on the number of models.

Spark sorts each segment and streams it to the model, so Python holds one small batch at a time.
Samples can be arbitrarily long, so batch size is limited in bytes, including during packing.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow import defaults, settings
from cohortflow.learning.tasks.passes import (
    PACKED_DTYPES,
    PASS_OUTPUT_SCHEMA,
    PENALTIES,
    pack_steps,
    run_sorted,
)
from cohortflow.operators.ordering import iter_ordered_segments, materialize_segments
from cohortflow.session import SMALL_ARROW_BATCH_CONFIG, default_settings
from cohortflow.sources.scratch import materialize

log = logging.getLogger(__name__)

_MODEL_COLUMNS = ("model_id", "eta", "mu", "n_seen", "weights")


@dataclass(frozen=True)
class SgdConfig:
    """Hyperparameters for an SGD pass.

    The ``l2`` penalty decays every weight on every sample. ``active_abs`` subtracts a fraction of
    the absolute weight, only for the sample's active features. It is not a true regulariser and
    exists to reproduce models trained with it. The two are equivalent when ``mu`` is 0.
    """

    eta: float = defaults.ETA
    mu: float = defaults.MU
    n_features: int = defaults.N_FEATURES
    penalty: str = "l2"

    def __post_init__(self) -> None:
        if self.penalty not in PENALTIES:
            raise ValueError(f"penalty must be one of {sorted(PENALTIES)}")
        if self.eta <= 0 or self.mu < 0 or self.n_features < 0:
            raise ValueError(
                "eta must be positive, and mu and n_features cannot be negative"
            )


DEFAULT_SGD = SgdConfig()


class SegmentResult(NamedTuple):
    """The result of one segment: its samples, all updated models and its predictions.

    Samples are identified by ``model_id`` and ``position`` and exclude the feature columns.
    """

    samples: DataFrame
    models: DataFrame
    predictions: DataFrame


def init_models(model_ids: DataFrame, sgd: SgdConfig = DEFAULT_SGD) -> DataFrame:
    """Create a zero-weight model per ``model_id``. Columns ``eta`` and ``mu`` override ``sgd``."""
    input_columns = {name: col(name) for name in model_ids.columns}
    return model_ids.select(
        "model_id",
        input_columns.get("eta", lit(float(sgd.eta))).alias("eta"),
        input_columns.get("mu", lit(float(sgd.mu))).alias("mu"),
        lit(0).cast("long").alias("n_seen"),
        array_repeat(lit(0.0), sgd.n_features).alias("weights"),
    )


def init_numbered_models(
    spark: SparkSession, n_models: int, sgd: SgdConfig = DEFAULT_SGD
) -> DataFrame:
    """Create ``n_models`` untrained models with sequential ids starting at 0."""
    return init_models(spark.range(n_models, numPartitions=1).toDF("model_id"), sgd)


def relay(
    samples: DataFrame,
    members: Column,
    order_by: Sequence[str],
    models: DataFrame | None = None,
    sgd: SgdConfig = DEFAULT_SGD,
    sample_id: Column | None = None,
    drawn_order: bool = False,
) -> Iterator[SegmentResult]:
    """Train the models on samples sorted by ``order_by``, yielding one result per segment.

    ``members`` is the array of model ids that receive a sample. Ids present in ``models`` resume
    from their stored state with their own ``eta`` and ``mu``; others start from zero using ``sgd``.
    Samples with a null label are scored instead of trained on, and reported by ``sample_id``.

    Set ``drawn_order`` if the first ``order_by`` column is uniformly distributed on [0, 1).
    Segments are then derived from that value, which avoids a global sort.
    """
    spark = samples.sparkSession
    models = init_numbered_models(spark, 0, sgd) if models is None else models
    steps = _build_steps(samples, members, order_by, sample_id)
    model_stats = (
        _explode_by_model(steps.withColumn("audience", size("members")))
        .groupBy("model_id")
        .agg(count("*").alias("count"), F.min("audience").alias("audience"))
    )
    n_models, max_samples, min_members = model_stats.agg(
        count("*"), F.max("count"), F.min("audience")
    ).first()
    segment_rows = settings.SEGMENT_ROWS.of(spark)
    n_segments = math.ceil((max_samples or 0) / segment_rows)

    with default_settings(spark, SMALL_ARROW_BATCH_CONFIG):
        if n_segments <= 1:
            segments = [steps]
        elif drawn_order:
            segment = floor(col("position")[order_by[0]] * n_segments)
            segments = materialize_segments(
                _pack_steps(steps).withColumn("segment", segment), segment_rows
            )
        elif min_members == n_models:
            # All models receive the same samples, so they can share one materialized copy.
            shared_steps = _pack_steps(steps.where(size("members") > 0))
            segments = iter_ordered_segments(shared_steps, ["position"], segment_rows)
        else:
            model_steps = _explode_by_model(_pack_steps(steps)).withColumn(
                "members", array("model_id")
            )
            segments = iter_ordered_segments(
                model_steps, ["position"], segment_rows, by="model_id"
            )
    n_partitions = max(min(n_models, spark.sparkContext.defaultParallelism), 1)
    for segment_number, segment in enumerate(segments, start=1):
        result = _train_segment(segment.drop("model_id"), models, sgd, n_partitions)
        log.info("models stored after segment %d", segment_number)
        models = result.models
        yield result


def _build_steps(
    samples: DataFrame,
    members: Column,
    order_by: Sequence[str],
    sample_id: Column | None = None,
) -> DataFrame:
    return samples.select(
        members.cast("array<long>").alias("members"),
        struct(*order_by).alias("position"),
        (lit(None) if sample_id is None else sample_id).cast("long").alias("sample_id"),
        col("label").cast("double"),
        *(_feature_columns() if "features" in samples.columns else PACKED_DTYPES),
    )


def _feature_columns() -> list[Column]:
    return [col(f"features.{name}").alias(name) for name in ("idx", "value")]


def pack_samples(samples: DataFrame, *keep_columns: str) -> DataFrame:
    """Materialize ``keep_columns`` and the features in the binary format :func:`relay` accepts.

    Packed samples are much cheaper to replicate across many models than unpacked ones.
    """
    with default_settings(samples.sparkSession, SMALL_ARROW_BATCH_CONFIG):
        return materialize(
            _pack_steps(samples.select(*keep_columns, *_feature_columns()))
        )


def _pack_steps(steps: DataFrame) -> DataFrame:
    """Pack the sparse features into binary columns, unless they are already packed."""
    if "idx" not in steps.columns:
        return steps
    binary_columns = {name: lit(None).cast("binary") for name in PACKED_DTYPES}
    return steps.mapInArrow(
        pack_steps, steps.drop("idx", "value").withColumns(binary_columns).schema
    )


def _explode_by_model(steps: DataFrame) -> DataFrame:
    return steps.withColumn("model_id", explode("members")).drop("members")


def _train_segment(
    steps: DataFrame, models: DataFrame, sgd: SgdConfig, n_partitions: int
) -> SegmentResult:
    """Train on one segment, packing samples in parallel so training tasks mostly do arithmetic.

    Models are partitioned by id modulo ``n_partitions``, because hashing a few ids causes skew.
    """
    sort_keys = steps.schema["position"].dataType.names
    sort_columns = [col("position")[key].asc_nulls_last() for key in sort_keys]
    output = (
        _explode_by_model(_pack_steps(steps))
        .unionByName(models.select(*_MODEL_COLUMNS), allowMissingColumns=True)
        .repartitionById(n_partitions, pmod("model_id", lit(n_partitions)).cast("int"))
        .sortWithinPartitions("model_id", col("weights").isNull(), *sort_columns)
        .drop("position")
        .mapInArrow(
            partial(run_sorted, sgd=asdict(sgd)), from_arrow_schema(PASS_OUTPUT_SCHEMA)
        )
    )
    with default_settings(steps.sparkSession, SMALL_ARROW_BATCH_CONFIG):
        materialized = materialize(output)
    is_model = col("probability").isNull()
    return SegmentResult(
        _explode_by_model(steps).drop("idx", "value", *PACKED_DTYPES),
        materialized.where(is_model).select(*_MODEL_COLUMNS),
        materialized.where(~is_model).select(
            "sample_id", "model_id", "n_seen", "probability"
        ),
    )
