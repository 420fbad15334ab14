"""Streaming jobs that incrementally update tables from event and mortality streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    signum,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas
from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.cohorts import cohort_name, filter_identified
from cohortflow.operators.joins import KeySet, lookup_join
from cohortflow.operators.statistics import record_length_expr
from cohortflow.plans.deliveries import EVENTS, QUARANTINE
from cohortflow.plans.feature_table import FeatureTable
from cohortflow.sources.delimited import parse_lines
from cohortflow.sources.scratch import materialize
from cohortflow.sources.store import Commit, Table, TableStore
from cohortflow.streaming.runner import (
    append_new_keys,
    commit_batches,
    commit_multi_stream_batches,
    write_stream_to_table,
)

FILE_LEDGER = Table(
    "file_ledger",
    "file_name string, accepted long, rejected long, first_date date, last_date date",
    key=("file_name",),
)
PATIENT_METRICS = Table(
    "patient_metrics",
    "patient_id long, event_count long, encounter_count long, last_date date, record_length int",
    key=("patient_id",),
)
COHORT_CODES = Table(
    "cohort_codes",
    "cohort string, event_id string, occurrences long, patients long",
    key=("cohort", "event_id"),
)
_PATIENT_CODES = Table(
    "patient_codes", "patient_id long, event_id string, occurrences long"
)
_DECEASED = Table("deceased", "patient_id long")


def ingest_event_files(
    lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append lines with a valid patient id, code and date to ``EVENTS``, the rest to ``QUARANTINE``.

    ``FILE_LEDGER`` tracks the accepted and rejected line counts per file.
    """
    reason = (
        when(col("patient_id").isNull(), "bad_patient_id")
        .when(col("event_id").isNull(), "missing_code")
        .when(col("event_date").isNull(), "bad_date")
    )
    validated = parse_lines(lines, schemas.EVENTS).withColumns(
        {"reason": reason, "line": when(reason.isNotNull(), col("line"))}
    )
    return commit_batches(validated, store, _ingest_line_batch, interval)


def _ingest_line_batch(commit: Commit, batch: DataFrame) -> None:
    validated = materialize(batch, commit.spark)
    is_accepted = col("reason").isNull()
    accepted_date = when(is_accepted, col("event_date"))
    batch_stats = validated.groupBy("file_name").agg(
        count_if(is_accepted),
        count_if(~is_accepted),
        F.min(accepted_date),
        F.max(accepted_date),
    )
    existing_stats = commit.read(FILE_LEDGER).join(batch_stats, "file_name", "semi")
    totals = (
        existing_stats.union(batch_stats)
        .groupBy("file_name")
        .agg(
            F.sum("accepted"),
            F.sum("rejected"),
            F.min("first_date"),
            F.max("last_date"),
        )
    )
    commit.write_all(
        {
            EVENTS: validated.filter(is_accepted),
            QUARANTINE: validated.filter(~is_accepted),
            FILE_LEDGER: totals.toDF(*existing_stats.columns),
        }
    )


def track_patient_metrics(
    events: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``PATIENT_METRICS``, upserting only the patients in each batch.

    The state per patient is the set of distinct event dates, so it is bounded by the number of
    days regardless of event volume.
    """
    metrics = (
        filter_identified(events)
        .groupBy("patient_id")
        .agg(
            count("event_id").alias("event_count"),
            size(collect_set("event_date")).alias("encounter_count"),
            F.max("event_date").alias("last_date"),
            record_length_expr(),
        )
    )
    return write_stream_to_table(metrics, store, PATIENT_METRICS, interval)


def track_count_features(
    events: DataFrame, features: FeatureTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain a feature table as each patient's window advances with their latest event."""
    return commit_batches(events, features.store, features.update, interval)


def track_cohort_codes(
    events: DataFrame,
    outcomes: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``COHORT_CODES``. A death moves all of a patient's counts to the ``dead`` cohort."""
    streams = {
        "events": filter_coded_events(filter_identified(events)).select(
            "patient_id", "event_id"
        ),
        "deaths": filter_identified(outcomes).select("patient_id"),
    }
    return commit_multi_stream_batches(
        streams, store, _update_cohort_code_counts, interval
    )


def _update_cohort_code_counts(
    commit: Commit, events: DataFrame, deaths: DataFrame
) -> None:
    """Retract the affected patients' previous counts from the totals and add their updated counts."""
    existing_counts = commit.read(_PATIENT_CODES)
    existing_deaths = commit.read(_DECEASED)
    occurrences = count("*").alias("occurrences")
    batch_counts = commit.write(
        _PATIENT_CODES, events.groupBy("patient_id", "event_id").agg(occurrences)
    )
    deaths = append_new_keys(commit, _DECEASED, deaths, "patient_id")
    affected_patients = KeySet(
        batch_counts.select("patient_id").union(deaths), "patient_id"
    )

    patient_counts = (
        affected_patients.select(existing_counts)
        .withColumn("before", col("occurrences"))
        .union(batch_counts.withColumn("before", lit(0)))
        .groupBy("patient_id", "event_id")
        .agg(F.sum("before").alias("before"), F.sum("occurrences").alias("after"))
    )
    deceased = affected_patients.select(existing_deaths).withColumn(
        "was_dead", lit(True)
    )
    deceased = deceased.union(deaths.withColumn("was_dead", lit(False)))

    def build_delta(is_dead: Column, count_delta: Column) -> Column:
        patients = signum(count_delta).cast("long").alias("patients")
        return struct(
            cohort_name(is_dead), "event_id", count_delta.alias("occurrences"), patients
        )

    was_dead = col("was_dead")
    delta_array = array(
        build_delta(was_dead, -col("before")),
        build_delta(was_dead.isNotNull(), col("after")),
    )
    deltas = lookup_join(patient_counts, deceased, "patient_id", "left").select(
        inline(delta_array)
    )
    totals = (
        deltas.withColumn("moved", lit(True))
        .union(commit.read(COHORT_CODES).withColumn("moved", lit(False)))
        .groupBy("cohort", "event_id")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("patients").alias("patients"),
            bool_or("moved").alias("moved"),
        )
    )
    commit.write(
        COHORT_CODES, totals.filter(col("moved")), delete=col("occurrences") == 0
    )
