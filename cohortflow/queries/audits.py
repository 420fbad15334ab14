"""Audit queries for the event history, study design and deployed vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import audits
from cohortflow.operators.features import window_counts
from cohortflow.sources.warehouse import Warehouse


def event_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events that fail each data quality check and the patients affected."""
    return audits.event_quality(*Warehouse(spark, folder).history)


def cohort_definition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare dead and alive cohort sizes under three common cohort definitions."""
    return audits.cohort_definitions(*Warehouse(spark, folder).history)


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events and patients excluded when building samples, by reason."""
    return audits.cohort_attrition(*Warehouse(spark, folder).history)


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count deceased patients' events after the index date, per code."""
    return audits.leakage(*Warehouse(spark, folder).history)


def window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Report feature matrix size and class balance for twelve study window configurations."""
    return audits.window_sensitivity(*Warehouse(spark, folder).history)


def feature_outcome_association(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the association between mortality and each code's presence in the observation window."""
    return audits.outcome_association(window_counts(*Warehouse(spark, folder).history))


def model_feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check the deployed vocabulary against current events for unknown or unused codes and out-of-range counts."""
    warehouse = Warehouse(spark, folder)
    return audits.vocabulary_coverage(
        window_counts(*warehouse.history), warehouse.vocabulary
    )
