"""Feature engineering jobs that convert events into feature files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from cohortflow.defaults import SEED, TEST_FRACTION
from cohortflow.operators.features import (
    apply_vocabulary,
    assemble_vectors,
    build_vocabulary,
    count_features,
    encode_features,
    window_counts,
)
from cohortflow.operators.ordering import sort_rows
from cohortflow.operators.sampling import (
    TESTING,
    TRAINING,
    select_split,
    train_test_split,
)
from cohortflow.operators.timeline import (
    DEFAULT_WINDOW,
    StudyWindow,
    align_events,
    filter_observed_events,
)
from cohortflow.session import run_concurrently
from cohortflow.sources.delimited import (
    read_events,
    read_outcomes,
    write_stage,
    write_vocabulary,
)
from cohortflow.sources.parquet import save_vocabulary
from cohortflow.sources.scratch import (
    checkpoint,
    clears_scratch,
    held_in_order,
    materialize,
)
from cohortflow.sources.svmlight import with_svmlight_line
from cohortflow.sources.text import read_numbered_lines, write_lines


@clears_scratch
def run_feature_etl(
    spark: SparkSession,
    events_path: str,
    outcomes_path: str,
    output: str,
    window: StudyWindow = DEFAULT_WINDOW,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    text_ids: bool = False,
) -> DataFrame:
    """Convert raw files to SVMLight datasets and return each patient's ``line`` and ``split``.

    Each stage is written as sorted text under ``output``: ``alive_events``, ``dead_events``,
    ``filtered_events``, ``counts``, ``vocabulary``, ``indexed_counts``, ``scaled_values``,
    ``samples``, ``training`` and ``testing``. Only three sorts are needed, because codes and
    their indices have the same sort order and filtering preserves row order.
    """
    events = materialize(
        read_events(spark, events_path, text_ids).drop("event_description")
    )
    outcomes = read_outcomes(spark, outcomes_path, text_ids)
    aligned = align_events(events, outcomes, window.prediction_days)
    aligned = sort_rows(aligned, ["patient_id", "event_id", "time_difference"])
    with held_in_order(aligned):
        observed = filter_observed_events(aligned, window)
        counts = materialize(count_features(observed))
        vocabulary = build_vocabulary(counts)
        scaled = sort_rows(apply_vocabulary(counts, vocabulary), ["patient_id", "idx"])
        with held_in_order(scaled):
            vectors = sort_rows(assemble_vectors(scaled, "label"), ["patient_id"])
            lines = with_svmlight_line(vectors).select("patient_id", "line")
            samples = checkpoint(
                train_test_split(lines, "patient_id", test_fraction, seed)
            )
            stages = {
                "alive_events": aligned.filter(col("label") == 0),
                "dead_events": aligned.filter(col("label") == 1),
                "filtered_events": observed,
                "counts": scaled.select("patient_id", "event_id", "feature_value"),
                "indexed_counts": scaled.select("patient_id", "idx", "feature_value"),
                "scaled_values": scaled.select("patient_id", "idx", "value"),
            }
            splits = {name: select_split(samples, name) for name in (TRAINING, TESTING)}
            run_concurrently(
                spark,
                partial(write_vocabulary, vocabulary, f"{output}/vocabulary"),
                partial(write_lines, samples, f"{output}/samples"),
                *(
                    partial(write_stage, df, f"{output}/{name}")
                    for name, df in stages.items()
                ),
                *(
                    partial(write_lines, df, f"{output}/{name}")
                    for name, df in splits.items()
                ),
            )
    return samples


def write_split(lines: DataFrame, output: str, key: str) -> None:
    """Write the ``line`` column to one directory per ``split`` under ``output``, sorted by ``key``."""
    run_concurrently(
        lines.sparkSession,
        *(
            partial(write_lines, select_split(lines, split), f"{output}/{split}", [key])
            for split in (TRAINING, TESTING)
        ),
    )


def export_indexed_counts(
    events: DataFrame,
    outcomes: DataFrame,
    path: str,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write sorted ``patient_id,idx,count`` lines and return them as ``line_no`` and ``line``."""
    counts = materialize(window_counts(events, outcomes, window))
    indexed = encode_features(counts, build_vocabulary(counts))
    lines = indexed.withColumn(
        "line", concat_ws(",", "patient_id", "idx", "feature_value")
    )
    write_lines(lines, path, order_by=["patient_id", "idx"])
    saved_lines = read_numbered_lines(events.sparkSession, path)
    return saved_lines.select(col("line_id").alias("line_no"), "line")


def fit_on_training_split(
    events: DataFrame,
    outcomes: DataFrame,
    vocabulary_path: str,
    window: StudyWindow = DEFAULT_WINDOW,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split by patient, fit a vocabulary on the training split only, and encode both splits.

    The vocabulary is saved for later scoring. Rows whose code is absent from the training split
    are retained with null ``idx`` and ``value``.
    """
    counts = materialize(window_counts(events, outcomes, window))
    split_counts = train_test_split(counts, "patient_id", test_fraction, seed)
    vocabulary = save_vocabulary(
        build_vocabulary(select_split(split_counts, TRAINING)), vocabulary_path
    )
    return apply_vocabulary(split_counts, vocabulary, keep_unknown=True)
