"""Scoring and feature attribution for logistic regression models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cohortflow import settings
from cohortflow.defaults import ALERT_THRESHOLD
from cohortflow.functions.vectors import mean_probability, sigmoid
from cohortflow.operators.features import apply_vocabulary, assemble_vectors
from cohortflow.operators.joins import lookup_join
from cohortflow.sources.scratch import materialize

# Terms are scaled down by this factor before summing, so that large terms of opposite sign cancel
# instead of overflowing to inf - inf. Scaling by a power of two is exact.
_OVERFLOW_SCALE = 2.0**128

# Streaming samples are aggregated in groups of up to 2**_GROUP_BITS.
_GROUP_BITS = 12


class Scorer:
    """Scores samples against models of equal dimension, whose shapes are collected once.

    Samples need a ``features`` column that is valid for ``n_features``, or null. Models within the
    broadcast threshold are broadcast to avoid a shuffle. Larger ones are joined to the exploded
    features on feature index. Both strategies support streaming DataFrames.
    """

    def __init__(self, models: DataFrame):
        shapes = sorted(models.select("model_id", size("weights")).collect())
        dimensions = {dimension for _, dimension in shapes}
        if len(dimensions) != 1:
            raise ValueError(
                "scoring needs at least one model, and all of the same width"
            )
        self.models = models
        self.model_ids: list[int] = [model_id for model_id, _ in shapes]
        self.n_features: int = dimensions.pop()
        use_broadcast = len(shapes) * self.n_features <= settings.BROADCAST_WEIGHTS.of(
            models.sparkSession
        )
        self._local_margins = (
            _compute_margins_broadcast(models, self.n_features)
            if use_broadcast
            else None
        )

    def margins(self, samples: DataFrame) -> DataFrame:
        """Add ``margins``, an array of ``weights . features`` dot products in ``model_ids`` order."""
        if self._local_margins is not None:
            return samples.withColumn("margins", self._local_margins)
        if samples.isStreaming:
            return _compute_margins_streaming(samples, self.models, len(self.model_ids))
        return _compute_margins_join(samples, self.models, len(self.model_ids))

    def margin_rows(self, samples: DataFrame) -> DataFrame:
        """Return one row per sample and ``model_id``, replacing ``features`` with ``margin``."""
        model_ids = lit(self.model_ids).cast("array<long>")
        exploded_margins = inline(arrays_zip(model_ids, "margins")).alias(
            "model_id", "margin"
        )
        return (
            self.margins(samples)
            .select("*", exploded_margins)
            .drop("features", "margins")
        )

    def predict_probability(self, samples: DataFrame) -> DataFrame:
        """Return one row per sample and ``model_id``, replacing ``features`` with ``probability``."""
        margins = self.margin_rows(samples)
        return margins.withColumn("probability", sigmoid(col("margin"))).drop("margin")

    def ensemble_probability(self, samples: DataFrame) -> DataFrame:
        """Replace each sample's ``features`` with its mean ``probability`` across all models."""
        probability = mean_probability(col("margins"))
        scored = self.margins(samples).withColumn("probability", probability)
        return scored.drop("features", "margins")


def _compute_margins_broadcast(models: DataFrame, n_features: int) -> Column:
    """Compute margins from broadcast weights in an Arrow UDF.

    Uses NumPy because Spark has no sparse dot product and interprets ``aggregate`` per element.
    """
    table = models.select("model_id", "weights").toArrow().sort_by("model_id")
    matrix = (
        table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), n_features)
    )
    broadcast_weights = models.sparkSession.sparkContext.broadcast(
        matrix / _OVERFLOW_SCALE
    )

    @arrow_udf("array<double>")
    def compute_margins(idx: pa.Array, value: pa.Array) -> pa.Array:
        row_ids = np.repeat(np.arange(len(idx)), idx.value_lengths().fill_null(0))
        indices = idx.flatten().to_numpy().astype(np.intp)
        values = value.flatten().to_numpy()
        if len(indices) and not 0 <= indices.min() <= indices.max() < n_features:
            raise ValueError(
                f"a sample has an index outside the models' {n_features} features"
            )
        sums = [
            np.bincount(row_ids, weights[indices] * values, len(idx))
            for weights in broadcast_weights.value
        ]
        with np.errstate(over="ignore"):
            flat_margins = np.column_stack(sums).ravel() * _OVERFLOW_SCALE
        offsets = np.arange(len(idx) + 1, dtype=np.int32) * len(sums)
        return pa.ListArray.from_arrays(offsets, flat_margins, mask=idx.is_null())

    return compute_margins("features.idx", "features.value")


def _compute_margins_join(
    samples: DataFrame, models: DataFrame, n_models: int
) -> DataFrame:
    samples_with_id = materialize(
        samples.withColumn("_sample", monotonically_increasing_id())
    )
    entries = samples_with_id.select("_sample", inline("features"))
    margin = F.sum(col("weight") / _OVERFLOW_SCALE * col("value")) * _OVERFLOW_SCALE
    margins = (
        lookup_join(
            entries, explode_weights(models.select("model_id", "weights")), "idx"
        )
        .groupBy("_sample", "model_id")
        .agg(margin.alias("margin"))
        .groupBy("_sample")
        .agg(
            sort_array(collect_list(struct("model_id", "margin"))).margin.alias(
                "margins"
            )
        )
    )
    default_margins = when(
        col("features").isNotNull(), array_repeat(lit(0.0), n_models)
    )
    joined = samples_with_id.join(margins, "_sample", "left").drop("_sample")
    return joined.withColumn("margins", coalesce("margins", default_margins))


def _compute_margins_streaming(
    samples: DataFrame, models: DataFrame, n_models: int
) -> DataFrame:
    """Compute margins by joining features to weights within each micro-batch.

    A streaming aggregation would keep unbounded state, and Spark cannot generate row IDs on a
    stream. Instead, ``mapInArrow`` assigns sample IDs and ``applyInArrow`` sums bounded groups.
    """

    def assign_sample_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            yield batch.append_column(
                "sample", pa.array(np.arange(next_id, next_id + len(batch)))
            )
            next_id += len(batch)

    def sum_terms(terms: pa.Table) -> pa.Table:
        sample_rows = terms.filter(terms["first"]).sort_by("sample")
        sample_indices = (
            sample_rows["sample"].to_numpy().searchsorted(terms["sample"].to_numpy())
        )
        sums = np.zeros((len(sample_rows), n_models))
        values = terms["terms"].combine_chunks().flatten().to_numpy()
        np.add.at(sums, sample_indices, values.reshape(-1, n_models))
        with np.errstate(over="ignore"):
            return pa.table(
                {"row": sample_rows["row"], "margins": list(sums * _OVERFLOW_SCALE)}
            )

    sorted_weights = sort_array(collect_list(struct("model_id", "weight"))).weight
    weights = materialize(
        explode_weights(models).groupBy("idx").agg(sorted_weights.alias("weights"))
    )
    nested_samples = samples.select(struct("*").alias("row"))
    row_ddl = f"row struct<{samples.schema.toDDL()}>"
    is_first = coalesce("place", lit(0)) == 0
    products = transform(
        "weights", lambda weight: weight / _OVERFLOW_SCALE * col("entry.value")
    )
    return (
        nested_samples.mapInArrow(assign_sample_ids, f"{row_ddl}, sample long")
        .select("*", posexplode_outer("row.features").alias("place", "entry"))
        .withColumns({"first": is_first, "row": when(is_first, col("row"))})
        .join(weights, col("entry.idx") == col("idx"), "left")
        .withColumn("terms", coalesce(products, array_repeat(lit(0.0), n_models)))
        .withColumn("group", shiftright("sample", _GROUP_BITS))
        .select("group", "sample", "first", "row", "terms")
        .groupBy("group")
        .applyInArrow(sum_terms, f"{row_ddl}, margins array<double>")
        .select("row.*", "margins")
        .withColumn("margins", when(col("features").isNotNull(), col("margins")))
    )


def explode_weights(models: DataFrame) -> DataFrame:
    """Explode ``weights`` into long format, with ``idx`` and ``weight`` columns."""
    return models.select("*", posexplode("weights").alias("idx", "weight")).drop(
        "weights"
    )


def predict_label(scores: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Add ``predicted``: 1 where the probability is strictly above ``threshold``, else 0."""
    return scores.withColumn("predicted", (col("probability") > threshold).cast("int"))


def score_patients(
    patients: DataFrame, counts: DataFrame, vocabulary: DataFrame, scorer: Scorer
) -> DataFrame:
    """Add ``n_features``, ``probability`` and ``predicted`` to a table with one row per patient.

    The counts are encoded with the models' training vocabulary. A patient with no in-vocabulary
    codes gets an empty vector, and therefore a probability of 0.5.
    """
    entries = apply_vocabulary(counts, vocabulary).select("patient_id", "idx", "value")
    # A patient's counts span many partitions, so map-side aggregation would only add a sort.
    vectors = assemble_vectors(entries.repartition("patient_id"))
    features = coalesce("features", array())
    samples = patients.join(vectors, "patient_id", "left").withColumns(
        {"features": features, "n_features": size(features)}
    )
    return predict_label(scorer.ensemble_probability(samples))


def explain_risk(
    vectors: DataFrame, key: str, models: DataFrame, vocabulary: DataFrame, k: int = 3
) -> DataFrame:
    """Return each vector's top ``k`` codes by positive ``contribution``, with rank ``place``.

    A contribution is the feature's mean weight across models times its value in the vector.
    """
    mean_weights = (
        explode_weights(models).groupBy("idx").agg(avg("weight").alias("weight"))
    )
    code_weights = materialize(
        mean_weights.join(vocabulary.select("idx", "event_id"), "idx", "left")
    )
    entries = vectors.select(key, inline("features"))
    totals = entries.groupBy(key, "idx").agg(F.sum("value").alias("value"))
    rank_window = Window.partitionBy(key).orderBy(desc("contribution"), "idx")
    return (
        lookup_join(totals, code_weights, "idx")
        .withColumn("contribution", col("weight") * col("value"))
        .filter(col("contribution") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select(key, "place", "idx", "event_id", "contribution")
    )
