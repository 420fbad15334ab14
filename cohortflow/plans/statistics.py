"""Jobs that compute dead and alive cohort statistics from raw event and mortality files."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow import schemas
from cohortflow.operators.statistics import (
    build_cohort_report,
    build_descriptive_table,
    compute_record_metrics,
)
from cohortflow.sources.catalog import (
    register_external_table,
    register_reports,
    register_views,
)
from cohortflow.sources.delimited import read_events, read_outcomes
from cohortflow.sources.scratch import materialize


def run_cohort_statistics(
    spark: SparkSession, events_path: str, outcomes_path: str, text_ids: bool = False
) -> DataFrame:
    """Return descriptive statistics and register ``events``, ``mortality`` and the cohort views."""
    event_schema = schemas.with_patient_id_type(schemas.EVENTS, text_ids)
    outcome_schema = schemas.with_patient_id_type(schemas.OUTCOMES, text_ids)
    events = register_external_table(spark, "events", events_path, event_schema)
    outcomes = register_external_table(
        spark, "mortality", outcomes_path, outcome_schema
    )
    register_views(events, outcomes)
    materialized_events = materialize(
        events.select("patient_id", "event_id", "event_date")
    )
    return build_descriptive_table(materialized_events, outcomes)


def run_patient_records(
    spark: SparkSession, events_path: str, outcomes_path: str, text_ids: bool = False
) -> DataFrame:
    """Return each patient's cohort and record metrics, and register the cohort views."""
    events = read_events(spark, events_path, text_ids)
    outcomes = read_outcomes(spark, outcomes_path, text_ids)
    register_views(events, outcomes)
    return compute_record_metrics(events, outcomes).drop(
        "row_count", "first_date", "last_date"
    )


def run_cohort_report(
    spark: SparkSession, events_path: str, outcomes_path: str, text_ids: bool = False
) -> DataFrame:
    """Return metrics for charting and register the ``event_report`` and ``encounter_report`` views."""
    events = read_events(spark, events_path, text_ids)
    report = materialize(
        build_cohort_report(events, read_outcomes(spark, outcomes_path, text_ids))
    )
    register_reports(report)
    return report
