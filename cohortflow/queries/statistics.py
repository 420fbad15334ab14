"""Descriptive statistics of patients, cohorts and codes."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import codes, statistics
from cohortflow.operators.values import fill_missing_values, impute_mean_values
from cohortflow.plans.statistics import (
    run_cohort_report,
    run_cohort_statistics,
    run_patient_records,
)
from cohortflow.sources.warehouse import Warehouse


def cohort_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cohort's summary statistics and most frequent codes from delivered files."""
    tables = Warehouse(spark, folder)
    return run_cohort_statistics(spark, tables.event_files(), tables.outcome_files())


def cohort_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data summarizing events and encounters per patient from delivered files."""
    tables = Warehouse(spark, folder)
    return run_cohort_report(spark, tables.event_files(), tables.outcome_files())


def text_id_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patient's cohort and record metrics from delivered files.

    Patient IDs are treated as strings and matched exactly.
    """
    tables = Warehouse(spark, folder)
    return run_patient_records(
        spark, tables.event_files(), tables.outcome_files(), text_ids=True
    )


def cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data summarizing events and encounters per patient from historical data."""
    return statistics.build_cohort_report(*Warehouse(spark, folder).history)


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cohort's size and ten summary statistics from historical data."""
    return statistics.compute_cohort_statistics(*Warehouse(spark, folder).history)


def patient_record_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's cohort, event and encounter counts, date range and record length."""
    return statistics.compute_record_metrics(*Warehouse(spark, folder).history).drop(
        "row_count"
    )


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events with a non-null code per patient."""
    return statistics.count_patient_events(Warehouse(spark, folder).events)


def encounter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct event dates per patient."""
    return statistics.count_patient_encounters(Warehouse(spark, folder).events)


def record_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of days between each patient's first and last event."""
    return statistics.compute_record_lengths(Warehouse(spark, folder).events)


def event_count_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, min and max events per patient for the dead and alive cohorts."""
    return statistics.summarize_event_counts(*Warehouse(spark, folder).history)


def encounter_count_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, min and max encounters per patient for the dead and alive cohorts."""
    return statistics.summarize_encounter_counts(*Warehouse(spark, folder).history)


def record_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median, min and max record length for the dead and alive cohorts."""
    return statistics.summarize_record_lengths(*Warehouse(spark, folder).history)


def code_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each code per cohort."""
    return statistics.compute_code_frequencies(*Warehouse(spark, folder).history)


def top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent diagnoses, lab tests and medications per cohort."""
    return statistics.get_top_codes(*Warehouse(spark, folder).history)


def code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Map each code to its most frequent description, for use with reports and feature lists."""
    return codes.build_code_dictionary(Warehouse(spark, folder).events)


def filter_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return only diagnosis and medication events."""
    return codes.filter_codes(Warehouse(spark, folder).events, "DIAG|DRUG")


def lab_results_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return lab events with missing values filled with zero and flagged."""
    labs = codes.filter_codes(Warehouse(spark, folder).events, "LAB")
    return fill_missing_values(labs).drop("event_description")


def lab_results_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Return lab events with missing values of common tests imputed with the per-test mean."""
    labs = codes.filter_codes(Warehouse(spark, folder).events, "LAB")
    return impute_mean_values(labs.drop("event_description"))
