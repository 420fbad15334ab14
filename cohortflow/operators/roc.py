"""Exact, distributed computation of ROC curves and AUC.

Scores have a 0/1 ``label`` and a ``probability``, which is rounded to nine decimals so that
floating-point summation order cannot break a tie. Cumulative counts are never computed in a single
task: the distinct scores are split into 1,024 buckets of at most a million values, each bucket is
summed independently, and the bucket offsets are derived from one summary row per bucket.

``by`` names the columns that group the scores into separate curves. ``groups`` lists the values of
``by`` that must be reported even if they have no scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from cohortflow.defaults import ALERT_THRESHOLD
from cohortflow.sources.scratch import materialize

SCORE_DECIMALS = 9
_NUM_SCORE_BUCKETS = 1024


def rounded_score() -> Column:
    """Round ``probability`` to the precision used to compare scores."""
    return F.round("probability", SCORE_DECIMALS)


def roc_curve(
    scores: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` at each distinct score ``threshold``, and the curve's ``auc``.

    ``point`` 0 is the origin and has a null threshold; the rest are in descending threshold order.
    If a class has no samples, its rate and the AUC are null.
    """
    return compute_threshold_counts(scores, by, groups).select(
        *by,
        "point",
        "threshold",
        try_divide("fp", "negatives").alias("fpr"),
        try_divide("tp", "positives").alias("tpr"),
        "auc",
    )


def roc_auc(
    scores: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute the area under the ROC curve (``auc``) and count ``positives`` and ``negatives``."""
    return classification_summary(scores, by, groups).select(
        *by, "positives", "negatives", "auc"
    )


def classification_summary(
    scores: DataFrame,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute :func:`roc_auc` along with the confusion counts ``tp``, ``fp``, ``fn`` and ``tn``.

    Scores above ``threshold`` are predicted positive.
    """
    predicted_positive = (coalesce("threshold", lit(0.0)) > threshold).cast("int")
    buckets = _compute_bucket_offsets(
        _compute_bucket_running_totals(scores, by, groups),
        F.sum(predicted_positive * col("hits")).alias("tp"),
        F.sum(predicted_positive * col("misses")).alias("fp"),
    )
    return (
        buckets.groupBy("_curve", "positives", "negatives", "auc")
        .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
        .withColumn("fn", col("positives") - col("tp"))
        .withColumn("tn", col("negatives") - col("fp"))
        .select(
            *_unpack_curve_key(by),
            "positives",
            "negatives",
            "tp",
            "fp",
            "fn",
            "tn",
            "auc",
        )
    )


def compute_threshold_counts(
    scores: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`roc_curve` as counts: ``tp``, ``fp``, ``positives`` and ``negatives``.

    ``hits`` and ``misses`` count the positives and negatives whose score equals the threshold.
    """
    if by and groups is None:
        groups = scores.select(*by).distinct()
    points = materialize(_compute_bucket_running_totals(scores, by, groups))
    return points.join(_compute_bucket_offsets(points), ["_curve", "_band"]).select(
        *_unpack_curve_key(by),
        (col("points_before") + col("band_point") - 1).alias("point"),
        "threshold",
        "hits",
        "misses",
        (col("hits_before") + col("band_tp")).alias("tp"),
        (col("misses_before") + col("band_fp")).alias("fp"),
        "positives",
        "negatives",
        "auc",
    )


def find_operating_thresholds(
    scores: DataFrame, max_fpr_percents: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Find the lowest ``threshold`` within each false positive rate limit, with ``tp`` and ``fp``.

    If the limit is exceeded even at the highest score, the threshold is null and the counts are 0.
    """

    def build_operating_point(max_fpr_percent: int) -> Column:
        is_within_limit = 100 * col("fp") <= max_fpr_percent * col("negatives")
        return struct(
            lit(max_fpr_percent).alias("max_fpr_percent"),
            F.min(when(is_within_limit, col("threshold"))).alias("threshold"),
            F.max(when(is_within_limit, col("tp"))).alias("tp"),
            F.max(when(is_within_limit, col("fp"))).alias("fp"),
        )

    operating_points = array(*map(build_operating_point, max_fpr_percents)).alias(
        "choices"
    )
    return (
        compute_threshold_counts(scores).agg(operating_points).select(inline("choices"))
    )


def downsample_roc_curve(curve: DataFrame, n_segments: int = 500) -> DataFrame:
    """Downsample a single curve to at most ``2 * n_segments + 1`` exact points for plotting.

    The curve is split into equal-length segments and the endpoints of each are kept, which changes
    the AUC by at most ``1 / (2 * n_segments)``. The origin gets a threshold just above 1.
    """
    point = struct("point", "threshold", "fpr", "tpr")
    endpoints = (
        curve.dropna(subset=["fpr", "tpr"])
        .groupBy(floor((col("fpr") + col("tpr")) / 2 * n_segments))
        .agg(array_distinct(array(F.min(point), F.max(point))).alias("ends"))
    )
    downsampled = endpoints.agg(sort_array(flatten(collect_list("ends"))).alias("kept"))

    def compute_trapezoid_area(right: Column, index: Column) -> Column:
        left = get("kept", greatest(index - 1, lit(0)))
        return (right.fpr - left.fpr) * (right.tpr + left.tpr) / 2

    auc = aggregate(
        transform("kept", compute_trapezoid_area), lit(0.0), lambda acc, x: acc + x
    )
    return (
        downsampled.withColumn("auc", auc)
        .select(posexplode("kept").alias("point", "at"), "auc")
        .select("point", "at.threshold", "at.fpr", "at.tpr", "auc")
        .fillna({"threshold": 1 + 10.0**-SCORE_DECIMALS})
    )


def _compute_bucket_running_totals(
    scores: DataFrame, by: Sequence[str], groups: DataFrame | None
) -> DataFrame:
    """Count positives (``hits``) and negatives (``misses``) per score, with bucket running totals.

    The curve key is packed into a struct so that grouping and joining on it are null-safe.
    """
    curve_key = struct(*by, lit(0).alias("_whole")).alias("_curve")
    keyed_scores = scores.select(curve_key, rounded_score().alias("threshold"), "label")
    origins = groups if by else scores.sparkSession.range(1, numPartitions=1)
    if origins is not None:
        keyed_scores = keyed_scores.unionByName(
            origins.select(curve_key), allowMissingColumns=True
        )
    scored_label = when(col("threshold").isNotNull(), col("label"))
    label_counts = keyed_scores.groupBy("_curve", "threshold").agg(
        count_if(scored_label == 1).alias("hits"),
        count_if(scored_label == 0).alias("misses"),
    )
    bucket = coalesce(
        floor(col("threshold") * _NUM_SCORE_BUCKETS), lit(_NUM_SCORE_BUCKETS + 1)
    )
    cumulative_window = (
        Window.partitionBy("_curve", "_band")
        .orderBy(desc("threshold"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return label_counts.withColumn("_band", bucket).withColumns(
        {
            "band_point": count("*").over(cumulative_window),
            "band_tp": F.sum("hits").over(cumulative_window),
            "band_fp": F.sum("misses").over(cumulative_window),
        }
    )


def _compute_bucket_offsets(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per bucket with higher buckets' counts, curve totals and ``extra_aggs``."""
    within_bucket_pairs = col("misses") * (col("band_tp") - col("hits") / 2)
    buckets = points.groupBy("_curve", "_band").agg(
        count("*").alias("points"),
        F.sum("hits").alias("hits"),
        F.sum("misses").alias("misses"),
        F.sum(within_bucket_pairs).alias("outranked"),
        *extra_aggs,
    )
    curve_window = Window.partitionBy("_curve").orderBy(desc("_band"))
    cumulative_window = curve_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = curve_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"{name}_before": F.sum(name).over(cumulative_window) - col(name)
        for name in ("points", "hits", "misses")
    }
    positives = F.sum("hits").over(full_window)
    negatives = F.sum("misses").over(full_window)
    concordant_pairs = col("outranked") + col("misses").cast("double") * col(
        "hits_before"
    )
    auc = try_divide(
        F.sum(concordant_pairs).over(full_window), positives.cast("double") * negatives
    )
    return (
        buckets.withColumns(offsets)
        .withColumns({"positives": positives, "negatives": negatives, "auc": auc})
        .drop("points", "hits", "misses", "outranked")
    )


def _unpack_curve_key(by: Sequence[str]) -> list[Column]:
    return [col("_curve")[name].alias(name) for name in by]
