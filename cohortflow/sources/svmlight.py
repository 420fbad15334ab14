"""Read and write labelled sparse samples in SVMLight format.

Spark's ``libsvm`` source rejects index 0 and fails on the first malformed line, so this module
parses and formats the text with column expressions instead.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortflow.defaults import N_FEATURES
from cohortflow.functions.parsing import evaluate_once
from cohortflow.functions.svmlight import (
    format_line,
    line_status,
    parse_label,
    parse_pairs,
)
from cohortflow.sources.parquet import save_table
from cohortflow.sources.scratch import materialize
from cohortflow.sources.text import read_lines, read_numbered_lines, write_lines

log = logging.getLogger(__name__)


def check_samples(lines: DataFrame, n_features: int | None = N_FEATURES) -> DataFrame:
    """Parse and validate each ``line``, adding ``label``, ``features`` and ``status`` columns.

    A line is ``ok`` if it is valid input for a binary model with ``n_features`` features. With
    ``n_features=None``, it only needs to be well formed. Only rejected lines keep their raw text.
    """
    line = col("line")
    status = line_status(line, col("label"), col("features"), n_features)
    return (
        lines.withColumn("label", evaluate_once(parse_label(line)))
        .withColumn("features", evaluate_once(parse_pairs(line)))
        .withColumn("status", status)
        .withColumn("line", when(col("status") != "ok", line))
    )


def filter_accepted_samples(validated: DataFrame) -> DataFrame:
    """Return the rows that :func:`check_samples` marked ``ok``."""
    return validated.filter(col("status") == "ok").drop("line", "status")


def report_rejected(validated: DataFrame, path: str) -> None:
    """Write rows rejected by :func:`check_samples`, with raw text and status, and log the count."""
    rejected = validated.filter(col("status") != "ok").drop("label", "features")
    if count := save_table(rejected, path).count():
        log.warning("%d unusable sample lines are listed in %s", count, path)


def parse_samples(lines: DataFrame, n_features: int | None = N_FEATURES) -> DataFrame:
    """Parse ``line`` into ``label`` and ``features``, dropping the raw text and invalid rows."""
    return filter_accepted_samples(check_samples(lines, n_features))


def load_samples(
    spark: SparkSession,
    path: str,
    rejected_path: str,
    n_features: int = N_FEATURES,
    numbered: bool = True,
) -> DataFrame:
    """Parse a folder once, return valid samples and report rejects. ``numbered`` adds line IDs."""
    validate = partial(check_samples, n_features=n_features)
    if numbered:
        validated = read_numbered_lines(spark, path, validate)
    else:
        validated = materialize(validate(read_lines(spark, path)))
    report_rejected(validated, rejected_path)
    return filter_accepted_samples(validated)


def read_svmlight(
    spark: SparkSession, path: str, n_features: int | None = None
) -> DataFrame:
    """Read ``label`` and ``features`` from every well-formed line in a file or folder."""
    return parse_samples(read_lines(spark, path).select("line"), n_features)


def with_svmlight_line(samples: DataFrame) -> DataFrame:
    """Add a ``line`` column containing each sample in SVMLight format."""
    return samples.withColumn("line", format_line(col("label"), col("features")))


def write_svmlight(samples: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write labels and features as SVMLight text with six decimal places, omitting IDs."""
    write_lines(with_svmlight_line(samples), path, order_by)
