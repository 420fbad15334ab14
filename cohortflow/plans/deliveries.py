"""Exactly-once ingestion of delivered files into stored tables.

A delivery is a DataFrame of complete files, with ``line_id``, ``file_name`` and ``line``. Files are
identified by ``file_path`` if that column exists, and otherwise by name. Ingested files are
recorded in the same commit as their data, so resubmitting one is a no-op, even after a restart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cohortflow import schemas
from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.cohorts import filter_identified
from cohortflow.operators.joins import KeySet, lookup_join
from cohortflow.sources.delimited import parse_events, parse_lines, validate_event_lines
from cohortflow.sources.scratch import materialize, scratch_scope
from cohortflow.sources.store import Commit, Table, TableStore

EVENTS = Table(
    "events",
    "line_id long, file_name string, patient_id long, event_id string, event_description string, "
    "event_date date, value double",
)
QUARANTINE = Table(
    "quarantine", "line_id long, file_name string, line string, reason string"
)
CODE_SUMMARY = Table(
    "code_summary",
    "patient_id long, event_id string, occurrences long, last_date date, effect string",
    key=("patient_id", "event_id"),
)
DEATH_REGISTER = Table(
    "register",
    "patient_id long, outcome_date date, conflicting boolean, effect string",
    key=("patient_id",),
)


def register_new_files(commit: Commit, target: Table, lines: DataFrame) -> DataFrame:
    """Record files not yet ingested into ``target`` as part of ``commit`` and return their lines.

    Raises ``ValueError`` if a previously ingested file has different content: skipping it would
    lose the new lines, and ingesting it again would double-count the old ones.
    """
    ledger = Table(
        f"{target.name}_files", "file_name string, lines long, checksum long"
    )
    file_key = "file_path" if "file_path" in lines.columns else "file_name"
    fingerprint = count("*").alias("lines"), F.sum(F.hash("line")).alias("checksum")
    incoming_files = lines.groupBy(col(file_key).alias("file_name")).agg(*fingerprint)
    ingested_files = commit.read(ledger).select(
        "file_name", struct("lines", "checksum").alias("taken")
    )
    files = materialize(incoming_files.join(ingested_files, "file_name", "left"))
    content_changed = (col("lines") != col("taken.lines")) | (
        col("checksum") != col("taken.checksum")
    )
    if changed := files.filter(content_changed).first():
        raise ValueError(f"{changed.file_name} was taken in before with other content")
    new_files = commit.write(ledger, files.filter(col("taken").isNull()))
    return lookup_join(
        lines, new_files.select(col("file_name").alias(file_key)), file_key, "semi"
    )


def quarantine_unidentified(commit: Commit, parsed_lines: DataFrame) -> DataFrame:
    """Quarantine parsed lines with a null ``patient_id`` and return the rest."""
    unidentified = parsed_lines.filter(col("patient_id").isNull())
    commit.write(QUARANTINE, unidentified.withColumn("reason", lit("bad_patient_id")))
    return filter_identified(parsed_lines)


def join_stored_rows(
    commit: Commit, table: Table, updates: DataFrame, patient_keys: KeySet
) -> DataFrame:
    """Left join ``updates`` to ``table`` on its key, adding any match as the ``stored`` struct.

    ``patient_keys`` holds the patients in ``updates`` and filters the table before the shuffle.
    """
    stored = (
        patient_keys.select(commit.read(table))
        if commit.has(table)
        else commit.read(table)
    )
    stored_structs = stored.select(*table.key, struct("*").alias("stored"))
    return updates.join(stored_structs, list(table.key), "left")


def ingest_events(store: TableStore, lines: DataFrame) -> None:
    """Validate event files, writing valid lines to ``EVENTS`` and the rest to ``QUARANTINE``."""
    with scratch_scope(store.spark), store.commit() as commit:
        is_valid = col("status") == "ok"
        validated = validate_event_lines(register_new_files(commit, EVENTS, lines))
        validated = materialize(
            validated.withColumn("line", when(~is_valid, col("line")))
        )
        rejected = validated.filter(~is_valid).withColumnRenamed("status", "reason")
        commit.write_all({EVENTS: validated.filter(is_valid), QUARANTINE: rejected})


def initialize_code_summary(store: TableStore, events: DataFrame) -> None:
    """Initialize ``CODE_SUMMARY`` from the stored event history if it does not exist yet."""
    with store.commit() as commit:
        if not commit.has(CODE_SUMMARY):
            summary = _summarize_codes(events)
            commit.write(CODE_SUMMARY, summary.withColumn("effect", lit("unchanged")))


def merge_event_deliveries(store: TableStore, lines: DataFrame) -> None:
    """Upsert event files into ``CODE_SUMMARY``, rewriting only the affected rows.

    ``effect`` is the row's net change type since the initial load, regardless of delivery order.
    """
    with scratch_scope(store.spark), store.commit() as commit:
        new_events = parse_events(register_new_files(commit, CODE_SUMMARY, lines))
        merged = _join_stored_patients(
            commit, CODE_SUMMARY, _summarize_codes(new_events)
        ).withColumns(
            {
                "occurrences": col("occurrences")
                + coalesce("stored.occurrences", lit(0)),
                "last_date": greatest("last_date", "stored.last_date"),
                "effect": _merge_effect(changed=lit(True)),
            }
        )
        commit.write(CODE_SUMMARY, merged)


def initialize_death_register(store: TableStore, outcomes: DataFrame) -> None:
    """Initialize ``DEATH_REGISTER`` with one row per deceased patient if it does not exist yet."""
    with store.commit() as commit:
        if not commit.has(DEATH_REGISTER):
            commit.write(
                DEATH_REGISTER,
                _aggregate_deaths(outcomes).withColumn("effect", lit("unchanged")),
            )


def merge_death_notices(store: TableStore, lines: DataFrame) -> None:
    """Upsert death notices into ``DEATH_REGISTER``, quarantining those without a patient ID.

    The earliest date is kept, and ``conflicting`` flags patients with multiple distinct dates.
    """
    with scratch_scope(store.spark), store.commit() as commit:
        parsed_lines = parse_lines(
            register_new_files(commit, DEATH_REGISTER, lines), schemas.OUTCOMES
        )
        notices = _aggregate_deaths(quarantine_unidentified(commit, parsed_lines))
        new_date = col("outcome_date")
        stored_date = col("stored.outcome_date")
        earliest = least(new_date, stored_date)
        merged = _join_stored_patients(commit, DEATH_REGISTER, notices).withColumns(
            {
                "outcome_date": earliest,
                "conflicting": greatest(
                    "conflicting", "stored.conflicting", new_date != stored_date
                ),
                "effect": _merge_effect(changed=~earliest.eqNullSafe(stored_date)),
            }
        )
        commit.write(DEATH_REGISTER, merged)


def _summarize_codes(events: DataFrame) -> DataFrame:
    return (
        filter_coded_events(filter_identified(events))
        .groupBy("patient_id", "event_id")
        .agg(count("*").alias("occurrences"), F.max("event_date").alias("last_date"))
    )


def _aggregate_deaths(outcomes: DataFrame) -> DataFrame:
    earliest = F.min("outcome_date")
    latest = F.max("outcome_date")
    return (
        filter_identified(outcomes)
        .groupBy("patient_id")
        .agg(
            earliest.alias("outcome_date"),
            (~earliest.eqNullSafe(latest)).alias("conflicting"),
        )
    )


def _join_stored_patients(
    commit: Commit, table: Table, updates: DataFrame
) -> DataFrame:
    updates = materialize(updates)
    return join_stored_rows(commit, table, updates, KeySet(updates, "patient_id"))


def _merge_effect(changed: Column) -> Column:
    current_effect = coalesce("stored.effect", lit("inserted"))
    return when((current_effect == "unchanged") & changed, "updated").otherwise(
        current_effect
    )
