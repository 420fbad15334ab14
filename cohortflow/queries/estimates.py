"""Sketch-based approximate statistics for histories too large for exact quantiles or distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import sketches
from cohortflow.sources.warehouse import Warehouse


def approx_cohort_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of per-patient event count, encounter count and record length by cohort."""
    return sketches.estimate_cohort_quantiles(*Warehouse(spark, folder).history)


def approx_code_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct patients and encounters per code."""
    return sketches.estimate_code_distinct_counts(Warehouse(spark, folder).events)


def approx_frequent_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which codes account for at least 0.5% of a cohort's events."""
    return sketches.estimate_frequent_codes(*Warehouse(spark, folder).history)


def approx_lab_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each lab test's results by cohort."""
    return sketches.estimate_lab_quantiles(*Warehouse(spark, folder).history)
