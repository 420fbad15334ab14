"""Queries that split the event history into dead and alive cohorts."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import cohorts
from cohortflow.sources import catalog
from cohortflow.sources.warehouse import Warehouse


def split_cohort_events(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a cohort to each event with a patient ID and register ``alive_events`` and ``dead_events``."""
    history = Warehouse(spark, folder).history
    catalog.register_views(*history)
    return cohorts.with_cohort(*history).select(
        "cohort", "patient_id", "event_id", "event_date"
    )


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the cohort views and join the three record metrics for each deceased patient."""
    catalog.register_views(*Warehouse(spark, folder).history)
    return spark.sql("""
        SELECT patient_id, event_count, encounter_count, record_length
        FROM dead_event_counts
        JOIN dead_encounter_counts USING (patient_id)
        JOIN dead_record_lengths USING (patient_id)
        """)


def dead_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events with a matching patient in the mortality table."""
    return cohorts.dead_events(*Warehouse(spark, folder).history)


def alive_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events with no matching patient in the mortality table."""
    return cohorts.alive_events(*Warehouse(spark, folder).history)


def events_with_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Left join events to the mortality table on patient ID, flagging whether each row matched."""
    return cohorts.attach_outcomes(*Warehouse(spark, folder).history).drop(
        "event_description"
    )


def matched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join events to the mortality table on patient ID."""
    return cohorts.matched_events(*Warehouse(spark, folder).history).drop(
        "event_description"
    )


def split_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Split events by whether an outcome matched, then union them with a ``cohort`` column."""
    dead, alive = cohorts.split_cohorts(events_with_outcomes(spark, folder))
    cohort_events = cohorts.union_cohorts(alive, dead)
    return cohort_events.select(
        "cohort", "patient_id", "event_id", "event_date", "outcome_date"
    )


def patient_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return label 0 for each living patient, plus the label from every mortality record."""
    return cohorts.patient_labels(*Warehouse(spark, folder).history)
