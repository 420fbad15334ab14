"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic and one on non-toxic text. Every window of a document
is compressed with both, and is *flagged* if the bytes saved by the toxic dictionary reach a
threshold. The threshold, and the logistic curve that maps flagged windows to a probability, are
calibrated on held-out documents.

Zstandard's built-in trainer fills a dictionary with its class's most frequent segments. Toxic text
is nearly all ordinary words, so the two dictionaries would differ only by noise. Instead, each is
built from the segments that are frequent in its class and rare in the other.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    desc,
    exp,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    row_number,
    sort_array,
    when,
)

from cohortflow.functions.draws import hash_random_bits
from cohortflow.llm.corpus import (
    SEED,
    limit_arrow_batch_size,
    labelled_sample,
    store_narrow,
    unnest_row,
    nest_row,
)
from cohortflow.llm.fingerprints import OrderMinHash
from cohortflow.llm.tasks.batches import to_matrix
from cohortflow.llm.tasks.compression import (
    MAX_GAIN,
    count_segments,
    compute_compression_profiles,
)
from cohortflow.sources.scratch import scratch_scope

TOXICITY_THRESHOLD = 0.7

_FOLDS = 5

# Minimum ratio of a dictionary segment's rate in its own class to its rate in the other class.
_MIN_RATIO = 12.0
# The segment must also reach this log-likelihood ratio against the hypothesis of equal rates.
_MIN_LOG_LIKELIHOOD_RATIO = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, the minimum bytes saved to flag a window, and logistic weights.

    The log-odds are ``weights`` times (1, log(1 + flagged windows), log(1 + all windows)).
    """

    ordinary: bytes
    toxic: bytes
    min_gain: int
    weights: tuple[float, float, float]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_segments: int = 2048
) -> ToxicityModel:
    """Fit a model to a sample of at most ``max_rows`` documents whose ``labels.toxic`` is 0 or 1.

    Text is the only feature, and most duplicates are removed. Labels that are null, lack an id or
    match no document are ignored; an id with both labels is treated as toxic. If either class has
    no examples the dictionaries are empty, and if neither has any, every score is 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = store_narrow(
            _deduplicate_examples(labelled_sample(docs, labels, "toxic", max_rows))
        )
        *fold_dicts, final_dicts = _build_dictionaries(sample, max_segments)
        held_out = sample.select(
            "label", _compression_profile(fold_dicts, col("fold"))
        ).toArrow()
    if not len(held_out):
        return ToxicityModel(*final_dicts, 1, (0.0, 0.0, 0.0))
    return ToxicityModel(
        *final_dicts,
        *_calibrate(to_matrix(held_out["profile"]), held_out["label"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the toxicity probability), ``n_windows`` and ``n_flagged`` to ``docs``.

    Existing columns with these names are replaced. Every window of every text is compressed in one
    pass without a shuffle. Null or empty text is scored as having zero windows. The score depends
    only on the text, so null ids and duplicate rows are preserved. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    profiled = nest_row(
        docs, _compression_profile([(model.ordinary, model.toxic)], lit(0))
    )
    n_windows = col("profile")[0]
    n_flagged = col("profile")[model.min_gain]
    bias, flagged_weight, window_weight = model.weights
    log_odds = (
        bias + flagged_weight * log1p(n_flagged) + window_weight * log1p(n_windows)
    )
    return unnest_row(
        profiled,
        score=1 / (1 + exp(-log_odds)),
        n_windows=n_windows,
        n_flagged=n_flagged,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    return unnest_row(
        score_toxicity(nest_row(docs, col("text")), model).filter(
            col("score") < threshold
        )
    )


def _compression_profile(dict_pairs: list[tuple[bytes, bytes]], fold: Column) -> Column:
    profile_udf = arrow_udf(
        lambda texts, folds: compute_compression_profiles(texts, folds, dict_pairs),
        "array<long>",
    )
    # Mark as nondeterministic so that predicate pushdown on the score cannot duplicate the UDF call.
    return profile_udf.asNondeterministic()("text", fold).alias("profile")


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per MinHash value and label, and assign it to a fold.

    Otherwise every word of a heavily duplicated text would appear predictive of its class.
    """
    minhash = (
        OrderMinHash(tuple_length=1, n_tuples=1)
        .fingerprint(col("text"))
        .alias("family")
    )
    grouped = sample.select("*", minhash).groupBy("family", "label")
    examples = grouped.agg(F.max("text").alias("text"))
    fold = pmod(hash_random_bits(SEED, "fold", col("family")), lit(_FOLDS)).cast("int")
    return examples.select("label", fold.alias("fold"), "text")


def _build_dictionaries(
    sample: DataFrame, max_segments: int
) -> list[tuple[bytes, bytes]]:
    """Build (non-toxic, toxic) dictionary pairs: one excluding each fold, then one on all folds."""
    schema = "label int, fold int, segment long, count long"
    count_exprs = [
        F.sum(when((col("label") == label) & (col("fold") == fold), col("count")))
        for label in (0, 1)
        for fold in range(_FOLDS)
    ]
    count_cols = [f"cell{i}" for i in range(len(count_exprs))]
    counts = (
        sample.mapInArrow(count_segments, schema).groupBy("segment").agg(*count_exprs)
    )
    counts = store_narrow(counts.toDF("segment", *count_cols).fillna(0))
    totals = np.reshape(
        counts.groupBy().sum(*count_cols).fillna(0).first(), (2, _FOLDS)
    )

    def count_excluding(held_out_fold: int, label: int) -> tuple[Column, int]:
        train_folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        count = sum(col(count_cols[label * _FOLDS + fold]) for fold in train_folds)
        return count, int(totals[label, train_folds].sum())

    keys = [(fold, label) for fold in range(_FOLDS + 1) for label in (0, 1)]
    llrs = [
        _log_likelihood_ratio(
            *count_excluding(fold, label), *count_excluding(fold, 1 - label)
        )
        for fold, label in keys
    ]
    scored = counts.select(
        "segment", posexplode(array(*llrs)).alias("side", "evidence")
    )
    top_segments = _select_top_segments(
        scored.filter(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO), max_segments
    )
    dictionaries = [
        np.array(top_segments.get(i, []), np.int64).tobytes() for i in range(len(keys))
    ]
    return list(zip(dictionaries[::2], dictionaries[1::2]))


def _log_likelihood_ratio(
    class_count: Column, class_total: int, other_count: Column, other_total: int
) -> Column:
    """Return a segment's log-likelihood ratio, or null if its rate ratio is below the minimum."""
    if not class_total or not other_total:
        return lit(0.0)

    def llr_term(count: Column, total: int) -> Column:
        expected = (class_count + other_count) * (total / (class_total + other_total))
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    is_distinctive = class_count / class_total >= _MIN_RATIO * other_count / other_total
    return when(
        is_distinctive,
        llr_term(class_count, class_total) + llr_term(other_count, other_total),
    )


def _select_top_segments(segments: DataFrame, limit: int) -> dict[int, list[int]]:
    rank_window = Window.partitionBy("side").orderBy(desc("evidence"), "segment")
    ranked = segments.withColumn("rank", row_number().over(rank_window))
    top_segments = ranked.filter(col("rank") <= limit)
    return dict(
        top_segments.groupBy("side").agg(sort_array(collect_list("segment"))).collect()
    )


def _calibrate(counts: np.ndarray, labels: np.ndarray) -> tuple[int, tuple[float, ...]]:
    """Return the gain threshold with the lowest log loss, and its logistic weights."""
    # Sort so that the floating-point sums, and therefore the model, do not depend on partitioning.
    order = np.lexsort([labels, *counts.T])
    log_counts = np.log1p(counts[order])
    labels = labels[order]
    fits = []
    for gain in range(1, MAX_GAIN + 1):
        features = np.column_stack(
            [np.ones(len(log_counts)), log_counts[:, gain], log_counts[:, 0]]
        )
        loss, weights = _fit_platt_scaling(features, labels)
        fits.append((loss, gain, tuple(weights.tolist())))
    return min(fits)[1:]


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit Platt scaling by Newton's method and return the log loss and weights.

    A small L2 penalty keeps the weights finite when the classes are separable.
    """
    ridge, weights = 0.05, np.zeros(features.shape[1])
    for _ in range(25):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + ridge * weights
        )
    margins = features @ weights
    return float(np.sum(np.logaddexp(0, margins) - labels * margins)), weights
