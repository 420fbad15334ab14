"""Build one labelled, scaled sparse feature vector per patient from aligned events.

A *vocabulary* maps each ``event_id`` to its ``idx`` in the vectors and the ``divisor`` that scales
its count. It is either fitted here or supplied with a deployed model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    struct,
    try_divide,
)

from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.operators.timeline import (
    DEFAULT_WINDOW,
    StudyWindow,
    join_index,
    compute_index_dates_with_counts,
)
from cohortflow.operators.values import drop_missing_values
from cohortflow.sources.scratch import materialize


def count_features(observed_events: DataFrame) -> DataFrame:
    """Count events per patient and code as ``feature_value``, forming a sparse matrix.

    Laboratory results are counted like other events, not averaged. The patient's ``label`` is part
    of the grouping key, which avoids a join when the vectors are assembled.
    """
    grouped = filter_coded_events(observed_events).groupBy(
        "patient_id", "event_id", "label"
    )
    return grouped.agg(count("*").alias("feature_value"))


def window_counts(
    events: DataFrame, outcomes: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute :func:`count_features` over the events in each patient's observation window.

    The events are scanned twice and shuffled once. If the join does that shuffle, the aggregation
    reuses its partitioning, and only the few patients split across salt buckets are re-aggregated.
    """
    index_dates = materialize(
        compute_index_dates_with_counts(events, outcomes, window.prediction_days)
    )
    valid_events = filter_coded_events(drop_missing_values(events)).select(
        "patient_id", "event_id", "event_date"
    )
    observed_events = join_index(valid_events, index_dates).filter(
        window.covers(col("time_difference"))
    )
    if "lane" not in observed_events.columns:
        return count_features(observed_events)
    group_cols = ["patient_id", "event_id", "label"]
    partial_counts = observed_events.groupBy(*group_cols, "lane", "lanes").agg(
        count("*").alias("feature_value")
    )
    unsalted_counts = partial_counts.filter(col("lanes") == 1).drop("lane", "lanes")
    return unsalted_counts.union(
        partial_counts.filter(col("lanes") > 1)
        .groupBy(*group_cols)
        .sum("feature_value")
    )


def feature_maxima(counts: DataFrame, feature_col: str = "idx") -> DataFrame:
    """Return each feature's maximum count across patients as its ``divisor``."""
    return counts.groupBy(feature_col).agg(F.max("feature_value").alias("divisor"))


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Index the event codes from 0 in byte order, with their maximum counts as divisors."""
    indexed = add_row_numbers(feature_maxima(counts, "event_id"), ["event_id"], "idx")
    return indexed.select("event_id", col("idx").cast("int"), "divisor")


def encode_features(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each code with its ``idx``, dropping out-of-vocabulary codes."""
    return lookup_join(counts, vocabulary.select("event_id", "idx"), "event_id").drop(
        "event_id"
    )


def scale_features(features: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """Add ``value`` to encoded counts by dividing each count by its feature's maximum.

    An absent feature has a count of zero, so the minimum is zero and nothing is subtracted.
    """
    if maxima is None:
        features = materialize(features)
        maxima = materialize(feature_maxima(features))
    return _scale_counts(lookup_join(features, maxima.select("idx", "divisor"), "idx"))


def apply_vocabulary(
    counts: DataFrame, vocabulary: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Encode and scale in one join, adding ``idx`` and ``value``.

    Values are not clipped, so they can exceed 1 if the vocabulary was fitted on other patients.
    Out-of-vocabulary codes are dropped, or kept with nulls if ``keep_unknown`` is set.
    """
    how = "left" if keep_unknown else "inner"
    return _scale_counts(lookup_join(counts, vocabulary, "event_id", how))


def assemble_vectors(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Collect each patient's ``features`` sorted by ``idx``, keeping ``passthrough_cols``.

    A patient has at most one entry per code, so group size is bounded by the vocabulary size.
    """
    entries = sort_array(collect_list(struct("idx", "value")))
    return features.groupBy("patient_id", *passthrough_cols).agg(
        entries.alias("features")
    )


def label_samples(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Join vectors to ``labels``, giving one row per vector and distinct patient ``label``."""
    distinct_labels = labels.select("patient_id", "label").distinct()
    return vectors.join(distinct_labels, "patient_id").select(
        "patient_id", "label", "features"
    )


def vectorize_counts(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build one ``(patient_id, label, features)`` sample per patient with in-vocabulary codes."""
    return assemble_vectors(apply_vocabulary(counts, vocabulary), "label")


def build_samples(
    events: DataFrame, outcomes: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build samples from raw events, using a vocabulary fitted on the same events."""
    counts = materialize(window_counts(events, outcomes, window))
    return vectorize_counts(counts, build_vocabulary(counts))


def _scale_counts(counts: DataFrame) -> DataFrame:
    return counts.withColumn("value", try_divide("feature_value", "divisor")).drop(
        "divisor"
    )
