"""Evaluation metrics for stored models on labelled samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    posexplode_outer,
    sqrt,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
)

from cohortflow.functions.vectors import log_loss, mean_probability, sigmoid
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.roc import (
    classification_summary,
    rounded_score,
    compute_threshold_counts,
)
from cohortflow.operators.scoring import Scorer
from cohortflow.session import create_local_dataframe
from cohortflow.sources.scratch import materialize

ENSEMBLE = "ensemble"


def compare_with_members(samples: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute confusion counts and AUC per ``scorer``: each model id and ``ensemble``."""
    scores, scorers = _predict_by_scorer(samples.select("label", "features"), scorer)
    return classification_summary(scores, ["scorer"], scorers).drop(
        "positives", "negatives"
    )


def auc_uncertainty(samples: DataFrame, key: str, scorer: Scorer) -> DataFrame:
    """Compute each scorer's ``auc`` and ``difference`` from the ensemble's, with standard errors.

    Uses DeLong's method. A sample's *placement value* is the fraction of opposite-class samples it
    is ranked correctly against. It is derived from cumulative ROC counts to avoid a pairwise join.
    The metrics are null unless each class has at least two samples; ``key`` must be unique.
    """
    scores, scorers = _predict_by_scorer(
        samples.select(key, "label", "features"), scorer
    )
    scores = materialize(scores.withColumn("threshold", rounded_score()))
    join_key = struct("scorer", "threshold").alias("at")
    threshold_placements = compute_threshold_counts(scores, ["scorer"], scorers).select(
        join_key,
        (1 - try_divide(col("fp") - col("misses") / 2, "negatives")).alias(
            "if_positive"
        ),
        try_divide(col("tp") - col("hits") / 2, "positives").alias("if_negative"),
    )
    placement = when(col("label") == 1, col("if_positive")).otherwise(
        col("if_negative")
    )
    ensemble_placement = F.max(when(col("scorer") == ENSEMBLE, placement)).over(
        Window.partitionBy(key)
    )
    sample_placements = lookup_join(
        scores.select("*", join_key), materialize(threshold_placements), "at"
    )
    sample_placements = sample_placements.withColumns(
        {"auc": placement, "difference": placement - ensemble_placement}
    )

    label_aggs, scorer_aggs = [], []
    for metric in ("auc", "difference"):
        variance = var_samp(metric) / count("*")
        label_aggs += [avg(metric).alias(metric), variance.alias(f"{metric}_variance")]
        has_enough_samples = count(f"{metric}_variance") == 2
        scorer_aggs += [
            when(has_enough_samples, avg(metric)).alias(metric),
            when(has_enough_samples, sqrt(F.sum(f"{metric}_variance"))).alias(
                f"{metric}_se"
            ),
        ]
    metrics = (
        sample_placements.groupBy("scorer", "label")
        .agg(*label_aggs)
        .groupBy("scorer")
        .agg(*scorer_aggs)
    )
    return scorers.join(metrics, "scorer", "left")


def _predict_by_scorer(
    samples: DataFrame, scorer: Scorer
) -> tuple[DataFrame, DataFrame]:
    """Return the ``probability`` per sample and ``scorer``, and a DataFrame of scorer names."""
    scorer_names = [*map(str, scorer.model_ids), ENSEMBLE]
    margins = col("margins")
    probabilities = array_append(transform(margins, sigmoid), mean_probability(margins))
    predictions = inline(arrays_zip(lit(scorer_names), probabilities)).alias(
        "scorer", "probability"
    )
    scores = (
        scorer.margins(samples).select("*", predictions).drop("features", "margins")
    )
    return scores, create_local_dataframe(
        samples.sparkSession, [(name,) for name in scorer_names], "scorer string"
    )


def log_likelihood(samples: DataFrame, scorer: Scorer, by: str) -> DataFrame:
    """Compute ``n_lines``, total log loss ``nll`` and ``gradient_norm`` per model and ``by`` group.

    All three are computed in a single scan, with a column per model. The gradient is summed per
    feature, so each sample's count and loss are taken from its first entry only.
    """
    label = col("label")
    is_first_entry = coalesce("place", lit(0)) == 0
    value = coalesce("entry.value", lit(0.0))
    sample_cols, feature_aggs, summaries = [], [], []
    for i, model_id in enumerate(scorer.model_ids):
        margin = col("margins")[i]
        loss_col = f"loss_{i}"
        gradient_col = f"slope_{i}"
        sample_cols += [
            log_loss(margin, label).alias(loss_col),
            (sigmoid(margin) - label).alias(gradient_col),
        ]
        feature_aggs += [
            F.sum(when(is_first_entry, col(loss_col))).alias(loss_col),
            F.sum(col(gradient_col) * value).alias(gradient_col),
        ]
        summary = struct(
            lit(model_id).cast("long").alias("model_id"),
            F.sum(loss_col).alias("nll"),
            sqrt(F.sum(col(gradient_col) * col(gradient_col))).alias("gradient_norm"),
        )
        summaries.append(summary)
    return (
        scorer.margins(samples)
        .select(by, "features", *sample_cols)
        .select("*", posexplode_outer("features").alias("place", "entry"))
        .groupBy(by, "entry.idx")
        .agg(count_if(is_first_entry).alias("n_lines"), *feature_aggs)
        .groupBy(by)
        .agg(F.sum("n_lines").alias("n_lines"), array(*summaries).alias("summaries"))
        .select(by, "n_lines", inline("summaries"))
        .select("model_id", by, "n_lines", "nll", "gradient_norm")
    )


def calibration(scores: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Compute ``mean_score`` and the ``observed_rate`` of label 1 per equal-width score bucket."""
    bucket = least(floor(col("score") * n_buckets), lit(n_buckets - 1)).cast("int")
    return (
        scores.withColumn("score", rounded_score())
        .groupBy(bucket.alias("band"))
        .agg(
            count("*").alias("vectors"),
            count_if(col("label") == 1).alias("positives"),
            avg("score").alias("mean_score"),
        )
        .withColumn("observed_rate", col("positives") / col("vectors"))
    )
