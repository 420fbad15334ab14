"""Quality selection by importance resampling (Xie et al., "Data selection for language models").

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio between the target and raw models. Adding Gumbel noise to
the log weights and keeping the top ``k`` gives a weighted sample without replacement.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, log

from cohortflow.functions.draws import hash_uniform
from cohortflow.llm.corpus import (
    SEED,
    document_key,
    limit_arrow_batch_size,
    store_narrow,
    stored_step,
)
from cohortflow.llm.tasks.ngrams import count_ngrams, log_weights
from cohortflow.operators.ordering import add_row_numbers


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, n_buckets: int = 16_384
) -> np.ndarray:
    """Compute each n-gram bucket's log probability ratio of ``target`` to ``raw``.

    All texts in both inputs are counted, preserving case and symbols. The target is smoothed
    towards the raw model by one n-gram per bucket, so an empty target gives log ratios of zero.
    """
    limit_arrow_batch_size(raw.sparkSession)
    raw_counts = _count_ngram_buckets(raw, n_buckets) + 1.0
    target_counts = _count_ngram_buckets(target, n_buckets)
    raw_model = raw_counts / raw_counts.sum()
    target_model = (target_counts + n_buckets * raw_model) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_model / raw_model)


@stored_step
def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = SEED
) -> DataFrame:
    """Rank all documents by Gumbel-perturbed importance, and select the top ``share`` of them.

    Returns ``doc_id``, ``text_hash``, ``log_weight``, ``gumbel_key``, a 1-based ``rank`` and
    ``selected``. Texts are scored in full; a null or empty text has log weight 0. Rows are
    deduplicated by id and text, with null treated as a regular id. The noise is a hash of both, so
    copies with different ids are sampled independently; ties go to the smaller id. Other columns
    are ignored, and empty input returns an empty result.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    log_weight_udf = arrow_udf(lambda texts: log_weights(texts, log_ratios), "double")
    uniform = greatest(hash_uniform(seed, "gumbel", col("doc")), lit(2.0**-54))
    weighted = docs.select(
        document_key(), log_weight_udf("text").alias("log_weight")
    ).distinct()
    negated_gumbel_key = log(-log(uniform)) - col("log_weight")
    keyed = store_narrow(weighted.withColumn("falling", negated_gumbel_key))
    return add_row_numbers(keyed, ["falling", "doc"], "rank", start=1).select(
        "doc.*",
        "log_weight",
        (-col("falling")).alias("gumbel_key"),
        "rank",
        (col("rank") <= round(share * keyed.count())).alias("selected"),
    )


def _count_ngram_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        lambda batches: count_ngrams(batches, n_buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )
