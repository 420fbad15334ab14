"""Queries for feature engineering, train/test splitting and bagging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortflow.functions.parsing import strip
from cohortflow.operators import features, sampling, timeline, values
from cohortflow.operators.cohorts import patient_labels
from cohortflow.plans.features import (
    fit_on_training_split,
    run_feature_etl,
    write_split,
)
from cohortflow.sources.delimited import write_vocabulary
from cohortflow.sources.scratch import clears_scratch, materialize, output_path
from cohortflow.sources.svmlight import with_svmlight_line
from cohortflow.sources.text import write_lines
from cohortflow.sources.warehouse import Warehouse


@clears_scratch
def feature_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert raw input files to SVMLight training and test sets, saving each stage."""
    warehouse = Warehouse(spark, folder)
    output = output_path(spark, "feature_etl")
    return run_feature_etl(
        spark, warehouse.event_files(), warehouse.outcome_files(), output
    )


def index_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's label and index date (the date the prediction is made)."""
    return timeline.compute_index_dates(*Warehouse(spark, folder).history)


def aligned_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that have a patient ID, with their label and days before the index date."""
    return timeline.align_events(*Warehouse(spark, folder).history)


def observation_window_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return aligned events with a non-null value in the 2000 days up to the index date."""
    return timeline.filter_observed_events(aligned_events(spark, folder))


def drop_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return events with a non-null value."""
    return values.drop_missing_values(Warehouse(spark, folder).events)


def count_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sparse patient-by-code count matrix for the observation window."""
    return features.window_counts(*Warehouse(spark, folder).history).drop("label")


def feature_vocabulary(spark: SparkSession, folder: str, output: str = "") -> DataFrame:
    """Build and write the vocabulary, and return each code's index and maximum count."""
    vocabulary = features.build_vocabulary(count_features(spark, folder))
    write_vocabulary(vocabulary, output or output_path(spark, "vocabulary"))
    return vocabulary.withColumnRenamed("divisor", "max_count")


def feature_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each deployed feature's scaling divisor as its maximum count in the current data."""
    vocabulary = Warehouse(spark, folder).vocabulary
    encoded = features.encode_features(count_features(spark, folder), vocabulary)
    return features.feature_maxima(encoded)


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count matrix with codes encoded as feature indices."""
    counts = materialize(count_features(spark, folder))
    encoded = features.encode_features(counts, features.build_vocabulary(counts))
    return encoded.select("patient_id", "idx", "feature_value")


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded count matrix with each count divided by its feature's maximum."""
    counts = materialize(count_features(spark, folder))
    scaled = features.apply_vocabulary(counts, features.build_vocabulary(counts))
    return scaled.select("patient_id", "idx", "value")


def encode_with_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and scale the count matrix using the deployed vocabulary's indices and divisors."""
    vocabulary = Warehouse(spark, folder).vocabulary
    scaled = features.apply_vocabulary(count_features(spark, folder), vocabulary)
    return scaled.select("patient_id", "idx", "value")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the count matrix using the deployed vocabulary and scale by current feature maxima."""
    vocabulary = Warehouse(spark, folder).vocabulary
    encoded = features.encode_features(count_features(spark, folder), vocabulary)
    return features.scale_features(encoded).select("patient_id", "idx", "value")


def assemble_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble one sparse vector per patient in the deployed models' input format."""
    return features.assemble_vectors(encode_with_model_features(spark, folder))


def label_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Join the deployed models' input vectors to patient labels, one row per patient and label."""
    labels = patient_labels(*Warehouse(spark, folder).history)
    return features.label_samples(assemble_vectors(spark, folder), labels)


def labelled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build one labelled, scaled sparse vector per patient for training."""
    return features.build_samples(*Warehouse(spark, folder).history)


def samples_including_prediction_window(
    spark: SparkSession, folder: str, output: str = ""
) -> DataFrame:
    """Write SVMLight samples that include events after the index date, sorted by patient ID."""
    extended_window = timeline.StudyWindow(include_after_index=True)
    samples = features.build_samples(*Warehouse(spark, folder).history, extended_window)
    lines = materialize(with_svmlight_line(samples).select("patient_id", "line"))
    write_lines(
        lines, output or output_path(spark, "uncut_samples"), order_by=["patient_id"]
    )
    return lines


def training_fitted_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode training and test counts using a vocabulary fitted on the training split only."""
    path = output_path(spark, "training_vocabulary")
    encoded = fit_on_training_split(*Warehouse(spark, folder).history, path)
    feature_count = col("feature_value").alias("feature_count")
    return encoded.select(
        "patient_id", "event_id", "label", feature_count, "split", "idx", "value"
    )


def train_test_split(spark: SparkSession, folder: str, output: str = "") -> DataFrame:
    """Create a new 80/20 train/test split of all sample lines and write one directory per split."""
    lines = Warehouse(spark, folder).sample_lines().select("line_id", "line")
    lines_with_split = sampling.train_test_split(lines, "line_id")
    write_split(lines_with_split, output or output_path(spark, "split"), "line_id")
    return lines_with_split


def bagging_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample training lines with probability 0.4 for each of five ensemble members."""
    return sampling.bagging_sample(_read_training_lines(spark, folder), "line_id")


def bagging_sample_quantized(spark: SparkSession, folder: str) -> DataFrame:
    """Sample training lines per member with a 0.5 ratio rounded up to a multiple of 1/5, i.e. 0.6."""
    lines = _read_training_lines(spark, folder)
    return sampling.bagging_sample(lines, "line_id", ratio=0.5, quantize=True)


def _read_training_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = Warehouse(spark, folder).sample_lines(sampling.TRAINING)
    return lines.select("line_id", strip(col("line")).alias("line"))
