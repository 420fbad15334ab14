"""Assign patients and their events to the dead or alive cohort.

The ``outcomes`` table lists deceased patients only. A patient is dead if any outcome row has their
id, regardless of its date or label, and alive otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cohortflow.operators.joins import lookup_join

ALIVE = "alive"
DEAD = "dead"


def filter_identified(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``patient_id``."""
    return df.filter(col("patient_id").isNotNull())


def distinct_patients(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``patient_id`` values."""
    return filter_identified(df).select("patient_id").distinct()


def death_dates(outcomes: DataFrame) -> DataFrame:
    """Return each deceased patient's earliest ``outcome_date``, if any, with ``dead`` = true."""
    earliest_date = F.min("outcome_date").alias("outcome_date")
    return (
        filter_identified(outcomes)
        .groupBy("patient_id")
        .agg(earliest_date)
        .withColumn("dead", lit(True))
    )


def cohort_name(is_dead: Column) -> Column:
    """Map a boolean flag to the ``cohort`` column: dead if true, alive if false or null."""
    return when(is_dead, DEAD).otherwise(ALIVE).alias("cohort")


def with_cohort(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``cohort``, dropping events with no patient id. Duplicate outcomes cause no fan-out."""
    deaths = death_dates(outcomes).select("patient_id", "dead")
    joined = lookup_join(filter_identified(events), deaths, "patient_id", "left")
    return joined.select(cohort_name(col("dead")), *events.columns)


def dead_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the events of patients that appear in ``outcomes``."""
    return lookup_join(events, distinct_patients(outcomes), "patient_id", "semi")


def alive_events(
    events: DataFrame, outcomes: DataFrame, null_aware: bool = False
) -> DataFrame:
    """Return the events with no match in ``outcomes``, including those with a null patient id.

    ``null_aware`` applies SQL ``NOT IN`` semantics: unless ``outcomes`` is empty, events with a
    null patient id are excluded, and a null id in ``outcomes`` makes the result empty. Spark can
    only run a null-aware anti join by broadcasting, so these cases are handled explicitly.
    """
    if null_aware and not outcomes.isEmpty():
        if not outcomes.filter(col("patient_id").isNull()).isEmpty():
            return events.filter(lit(False))
        events = filter_identified(events)
    return lookup_join(events, distinct_patients(outcomes), "patient_id", "anti")


def attach_outcomes(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join events to all of their patient's outcome rows, adding a ``matched`` flag."""
    flagged_outcomes = filter_identified(outcomes).withColumn("matched", lit(True))
    return lookup_join(events, flagged_outcomes, "patient_id", "left").fillna(
        {"matched": False}
    )


def matched_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner join events to all of their patient's outcome rows."""
    return lookup_join(events, filter_identified(outcomes), "patient_id")


def split_cohorts(events_with_outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`attach_outcomes` into ``(dead, alive)`` DataFrames."""
    return events_with_outcomes.filter(col("matched")), events_with_outcomes.filter(
        ~col("matched")
    )


def union_cohorts(alive: DataFrame, dead: DataFrame) -> DataFrame:
    """Union both cohorts, keeping duplicates and adding a ``cohort`` column."""
    return alive.select(lit(ALIVE).alias("cohort"), "*").unionByName(
        dead.select(lit(DEAD).alias("cohort"), "*")
    )


def patient_labels(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return label 0 for each alive patient, plus the id and label of every outcome row as is."""
    alive_patients = distinct_patients(events).join(
        distinct_patients(outcomes), "patient_id", "anti"
    )
    return alive_patients.withColumn("label", lit(0)).unionByName(
        outcomes.select("patient_id", "label")
    )
