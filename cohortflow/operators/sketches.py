"""Approximate aggregations using mergeable sketches, which keep fixed-size state per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from cohortflow.functions.parsing import is_finite
from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.cohorts import filter_identified, with_cohort
from cohortflow.operators.statistics import compute_record_metrics
from cohortflow.session import default_settings
from cohortflow.sources.scratch import materialize

_SKETCHES_PER_TASK = 16_384


def estimate_cohort_quantiles(
    events: DataFrame,
    outcomes: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of per-patient ``events``, ``encounters`` and record ``length`` by cohort."""
    metrics = compute_record_metrics(events, outcomes).select(
        "cohort",
        col("event_count").alias("events"),
        col("encounter_count").alias("encounters"),
        col("record_length").cast("long").alias("length"),
    )
    estimates = _approx_quantiles(
        "amount", [pct / 100 for pct in percentiles], rank_error
    )
    return (
        metrics.unpivot(
            "cohort", ["events", "encounters", "length"], "measure", "amount"
        )
        .dropna()
        .groupBy("cohort", "measure")
        .agg(count("*").alias("patients"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select("cohort", "measure", "patients", inline(arrays_zip("pct", "estimate")))
        .select("cohort", "measure", "pct", "patients", "estimate")
    )


def estimate_lab_quantiles(
    events: DataFrame, outcomes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each lab test's finite results by cohort."""
    lab_results = events.filter(
        col("event_id").startswith("LAB") & is_finite(col("value"))
    )
    estimates = _approx_quantiles("value", [0.05, 0.5, 0.95], rank_error)
    return _materialize_code_sketches(
        with_cohort(lab_results.select("patient_id", "event_id", "value"), outcomes)
        .groupBy("cohort", "event_id")
        .agg(
            count("*").alias("results"),
            *(estimates[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
        )
    )


def estimate_code_distinct_counts(
    events: DataFrame, log2_entries: int = 14
) -> DataFrame:
    """Count each code's ``occurrences`` and estimate its distinct ``patients`` and ``encounters``.

    A theta sketch keeps the smallest ``k = 2**log2_entries`` hashes. It is exact up to ``k``
    distinct values, has a relative error of about ``1 / sqrt(k)`` above that, and is unaffected by
    row order or duplicates.
    """

    def estimate_distinct(column: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, log2_entries))

    encounter_key = when(
        col("event_date").isNotNull(), xxhash64("patient_id", "event_date")
    )
    return _materialize_code_sketches(
        filter_coded_events(filter_identified(events))
        .groupBy("event_id")
        .agg(
            count("*").alias("occurrences"),
            estimate_distinct(col("patient_id")).alias("patients"),
            estimate_distinct(encounter_key).alias("encounters"),
        )
    )


def estimate_frequent_codes(
    events: DataFrame,
    outcomes: DataFrame,
    min_support: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Estimate counts for the codes that make up at least ``min_support`` of a cohort's events.

    Estimates never undercount, and overcount by at most ``max_error`` times the cohort's event count.
    """
    n_candidates = lit(math.ceil(1 / (min_support - max_error)))
    max_items_tracked = lit(math.ceil(4 / max_error))
    top_codes = call_function(
        "approx_top_k", col("event_id"), n_candidates, max_items_tracked
    )
    return (
        with_cohort(
            filter_coded_events(events).select("patient_id", "event_id"), outcomes
        )
        .groupBy("cohort")
        .agg(top_codes.alias("commonest"), count("*").alias("cohort_events"))
        .select(
            "cohort", inline("commonest").alias("event_id", "estimate"), "cohort_events"
        )
        .filter(col("estimate") / col("cohort_events") >= min_support)
    )


def _materialize_code_sketches(sketches: DataFrame) -> DataFrame:
    """Materialize the aggregation with a fallback threshold sized for one sketch per code.

    By default, Spark falls back to sort-based aggregation after 128 groups.
    """
    conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _SKETCHES_PER_TASK
        )
    }
    with default_settings(sketches.sparkSession, conf):
        return materialize(sketches)


def _approx_quantiles(
    column: str, probabilities: list[float], rank_error: float
) -> Column:
    return percentile_approx(column, probabilities, math.ceil(1 / rank_error))
