"""Stored count features, updated incrementally from new events and deaths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, least, lit

from cohortflow import schemas
from cohortflow.operators.codes import filter_coded_events
from cohortflow.operators.cohorts import death_dates, filter_identified
from cohortflow.operators.features import count_features
from cohortflow.operators.joins import KeySet, lookup_join
from cohortflow.operators.timeline import (
    DEFAULT_WINDOW,
    StudyWindow,
    align_to_index,
    filter_observed_events,
    with_index_date,
)
from cohortflow.operators.values import drop_missing_values
from cohortflow.plans.deliveries import join_stored_rows, register_new_files
from cohortflow.session import create_local_dataframe
from cohortflow.sources.delimited import parse_events, parse_outcomes
from cohortflow.sources.scratch import materialize
from cohortflow.sources.store import Commit, Table, TableStore

COUNTS = Table(
    "count_features",
    "patient_id long, event_id string, feature_value long",
    key=("patient_id", "event_id"),
)
PATIENTS = Table(
    "patients",
    "patient_id long, first_date date, last_date date, dead boolean, outcome_date date, "
    "label int, index_date date",
    key=("patient_id",),
)
NEW_EVENTS = Table(
    "new_events", "patient_id long, event_id string, event_date date, value double"
)


class FeatureTable:
    """Maintains ``COUNTS`` and ``PATIENTS`` from an optional static history plus later updates.

    Counts change when new events fall in the window, or when a new event or death shifts the
    patient's index date so that existing events enter or leave the window. Updates apply only
    these deltas, so even patients with many events are never fully recounted. The history is read
    in place and never copied.
    """

    def __init__(
        self,
        store: TableStore,
        events: DataFrame | None = None,
        outcomes: DataFrame | None = None,
        window: StudyWindow = DEFAULT_WINDOW,
    ):
        self.store = store
        self.window = window
        self._has_history = events is not None or outcomes is not None
        self._no_deaths = create_local_dataframe(
            store.spark, [], schemas.OUTCOMES.toDDL()
        )
        self._events = (
            create_local_dataframe(store.spark, [], NEW_EVENTS.schema)
            if events is None
            else events
        )
        self._outcomes = self._no_deaths if outcomes is None else outcomes

    def read(self) -> DataFrame:
        """Return the current counts with each patient's ``index_date``."""
        snapshot = self.store.snapshot()
        index_dates = snapshot.read(PATIENTS).select("patient_id", "index_date")
        counts = lookup_join(snapshot.read(COUNTS), index_dates, "patient_id")
        return counts.select("patient_id", "event_id", "index_date", "feature_value")

    def build(self) -> None:
        """Backfill the counts from the history if ``COUNTS`` does not exist yet."""
        with self.store.commit() as commit:
            if not commit.has(COUNTS):
                self._count_history(commit)

    def refresh(self, event_lines: DataFrame, outcome_lines: DataFrame) -> DataFrame:
        """Ingest delivered files that have not been processed yet and return the changed counts."""
        with self.store.commit() as commit:
            events = parse_events(register_new_files(commit, NEW_EVENTS, event_lines))
            outcomes = parse_outcomes(
                register_new_files(commit, PATIENTS, outcome_lines)
            )
            changes = materialize(self._take_in(commit, events, outcomes)[1])
            _write_counts(commit, changes)
            return changes

    def update(
        self, commit: Commit, events: DataFrame, outcomes: DataFrame | None = None
    ) -> KeySet:
        """Apply events and deaths as part of ``commit`` and return their patient keys."""
        outcomes = self._no_deaths if outcomes is None else outcomes
        patient_keys, changes = self._take_in(commit, events, outcomes)
        _write_counts(commit, changes)
        return patient_keys

    def _take_in(
        self, commit: Commit, events: DataFrame, outcomes: DataFrame
    ) -> tuple[KeySet, DataFrame]:
        """Append new events and upsert patient records.

        Return the batch's patient keys and the changed counts, with ``old_count`` and ``new_count``.
        """
        if self._has_history and not commit.has(COUNTS):
            self._count_history(commit)
        existing_events = commit.read(NEW_EVENTS)
        existing_events = existing_events.union(
            self._events.select(existing_events.columns)
        )
        new_events = commit.write(NEW_EVENTS, filter_identified(events))
        updates = materialize(_build_patient_records(new_events, outcomes))
        patient_keys = KeySet(updates, "patient_id")
        merged_records = materialize(
            self._merge_records(
                join_stored_rows(commit, PATIENTS, updates, patient_keys)
            )
        )
        commit.write(PATIENTS, merged_records)

        deltas = self._differences(existing_events, new_events, merged_records)
        old_count = coalesce("stored.feature_value", lit(0))
        return patient_keys, join_stored_rows(
            commit, COUNTS, deltas, patient_keys
        ).select(
            *COUNTS.key,
            old_count.alias("old_count"),
            (old_count + col("difference")).alias("new_count"),
        )

    def _count_history(self, commit: Commit) -> None:
        index_dates = commit.write(
            PATIENTS, self._dated(_build_patient_records(self._events, self._outcomes))
        )
        observed_events = filter_observed_events(
            align_to_index(self._events, index_dates), self.window
        )
        commit.write(COUNTS, count_features(observed_events))

    def _merge_records(self, updates: DataFrame) -> DataFrame:
        merge_rules = {
            "first_date": least,
            "last_date": greatest,
            "dead": greatest,
            "outcome_date": least,
        }
        merged_columns = {
            name: rule(name, f"stored.{name}") for name, rule in merge_rules.items()
        }
        return self._dated(updates.withColumns(merged_columns))

    def _dated(self, records: DataFrame) -> DataFrame:
        return with_index_date(records, self.window.prediction_days)

    def _differences(
        self,
        existing_events: DataFrame,
        new_events: DataFrame,
        merged_records: DataFrame,
    ) -> DataFrame:
        """Return the non-zero count delta per patient and code as ``difference``."""
        index_columns = ["patient_id", "index_date"]
        new_event_windows = merged_records.select(
            *index_columns, lit(None).cast("date").alias("old")
        )
        shifted_windows = merged_records.filter(self._may_cross_an_edge()).select(
            *index_columns, col("stored.index_date").alias("old")
        )
        return (
            self._crossings(
                KeySet(shifted_windows, "patient_id").select(existing_events),
                shifted_windows,
            )
            .union(self._crossings(new_events, new_event_windows))
            .groupBy(*COUNTS.key)
            .agg(F.sum("difference").alias("difference"))
            .filter(col("difference") != 0)
        )

    def _inside(self, index_date: str, event_date: str) -> Column:
        return coalesce(
            self.window.covers(datediff(index_date, event_date)), lit(False)
        )

    def _may_cross_an_edge(self) -> Column:
        """Return whether an index date change may move existing events into or out of the window.

        False if both the old and new windows cover all of the patient's existing events.
        """

        def covers_record(index_date: str) -> Column:
            first_date = "stored.first_date"
            last_date = "stored.last_date"
            return self._inside(index_date, first_date) & self._inside(
                index_date, last_date
            )

        index_date_changed = ~col("index_date").eqNullSafe(col("stored.index_date"))
        still_covered = covers_record("stored.index_date") & covers_record("index_date")
        return (
            col("stored.first_date").isNotNull() & index_date_changed & ~still_covered
        )

    def _crossings(self, events: DataFrame, windows: DataFrame) -> DataFrame:
        """Return per-event deltas for a window shift from ``old`` to ``index_date``.

        ``difference`` is +1 for an event that enters the window and -1 for one that leaves it.
        """
        in_new_window, in_old_window = (
            self._inside(column, "event_date").cast("int")
            for column in ("index_date", "old")
        )
        valid_events = filter_coded_events(drop_missing_values(events))
        return (
            lookup_join(valid_events, windows, "patient_id")
            .select(*COUNTS.key, (in_new_window - in_old_window).alias("difference"))
            .filter(col("difference") != 0)
        )


def _write_counts(commit: Commit, changes: DataFrame) -> None:
    updated_counts = changes.withColumnRenamed("new_count", "feature_value")
    commit.write(COUNTS, updated_counts, delete=col("feature_value") == 0)


def _build_patient_records(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per patient in either table, with the dates that determine their window."""
    date_ranges = (
        filter_identified(events)
        .groupBy("patient_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    return date_ranges.join(death_dates(outcomes), "patient_id", "full")
