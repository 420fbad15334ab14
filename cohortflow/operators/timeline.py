"""Alignment of events to each patient's index date, the date on which their outcome is predicted."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, datediff, lit, when

from cohortflow.defaults import OBSERVATION_DAYS, PREDICTION_DAYS
from cohortflow.operators.cohorts import death_dates, filter_identified
from cohortflow.operators.joins import lookup_join_with_counts, lookup_join
from cohortflow.operators.values import drop_missing_values
from cohortflow.sources.scratch import materialize

_INDEX_COLUMNS = ("patient_id", "label", "index_date")


@dataclass(frozen=True)
class StudyWindow:
    """Observation and prediction windows that determine which events become features.

    ``include_after_index`` also includes events after the index date. This causes target leakage,
    so use it only to reproduce sample files that were generated that way.
    """

    observation_days: int = OBSERVATION_DAYS
    prediction_days: int = PREDICTION_DAYS
    include_after_index: bool = False

    def __post_init__(self) -> None:
        if self.observation_days < 0 or self.prediction_days < 0:
            raise ValueError("window lengths cannot be negative")

    def covers(self, time_difference: Column) -> Column:
        """Return whether an event this many days before the index date is in the window."""
        in_lookback = time_difference <= self.observation_days
        return (
            in_lookback
            if self.include_after_index
            else in_lookback & (time_difference >= 0)
        )


DEFAULT_WINDOW = StudyWindow()


def compute_index_dates(
    events: DataFrame, outcomes: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute the ``label`` and ``index_date`` of each patient who has events.

    Deceased patients get label 1 and an index date ``prediction_days`` before their earliest death
    date. Living patients get label 0 and the date of their latest row, even if it has no code or
    value.
    """
    return compute_index_dates_with_counts(events, outcomes, prediction_days).drop(
        "row_count"
    )


def compute_index_dates_with_counts(
    events: DataFrame, outcomes: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Like :func:`compute_index_dates`, but add ``row_count`` so joins can detect hot keys."""
    aggregates = F.max("event_date").alias("last_date"), count("*").alias("row_count")
    patient_stats = filter_identified(events).groupBy("patient_id").agg(*aggregates)
    records = patient_stats.join(death_dates(outcomes), "patient_id", "left")
    return with_index_date(records, prediction_days).select(
        *_INDEX_COLUMNS, "row_count"
    )


def with_index_date(
    records: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Add ``label`` and ``index_date``, given ``last_date``, ``dead`` and ``outcome_date``."""
    is_dead = coalesce("dead", lit(False))
    index_date = when(is_dead, date_sub("outcome_date", prediction_days))
    return records.withColumns(
        {
            "label": is_dead.cast("int"),
            "index_date": index_date.otherwise(col("last_date")),
        }
    )


def filter_living_patients(index_dates: DataFrame) -> DataFrame:
    """Filter :func:`compute_index_dates` output to patients to score: living, with an index date."""
    return index_dates.filter(
        (col("label") == 0) & col("index_date").isNotNull()
    ).select(*_INDEX_COLUMNS)


def align_events(
    events: DataFrame,
    outcomes: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
    with_dates: bool = False,
) -> DataFrame:
    """Return events that have a patient ID, with their ``label`` and ``time_difference``."""
    index_dates = materialize(
        compute_index_dates_with_counts(events, outcomes, prediction_days)
    )
    return align_to_index(events, index_dates, with_dates)


def align_to_index(
    events: DataFrame, index_dates: DataFrame, with_dates: bool = False
) -> DataFrame:
    """Align events for the patients in ``index_dates``, the output of :func:`compute_index_dates`.

    ``time_difference`` is the number of days before the index date, so it is negative for later
    events. ``with_dates`` also keeps ``index_date`` and ``event_date``.
    """
    date_columns = ["index_date", "event_date"] if with_dates else []
    aligned = join_index(
        events.select("patient_id", "event_id", "event_date", "value"), index_dates
    )
    return aligned.select(
        "patient_id", "event_id", "value", "label", "time_difference", *date_columns
    )


def join_index(events: DataFrame, index_dates: DataFrame) -> DataFrame:
    """Like :func:`align_to_index`, but keep all event columns and any salt from a shuffle join."""
    if "row_count" in index_dates.columns:
        joined = lookup_join_with_counts(
            filter_identified(events),
            index_dates.select(*_INDEX_COLUMNS, "row_count"),
            "patient_id",
        )
    else:
        joined = lookup_join(
            filter_identified(events), index_dates.select(*_INDEX_COLUMNS), "patient_id"
        )
    return joined.withColumn("time_difference", datediff("index_date", "event_date"))


def filter_observation_window(
    aligned_events: DataFrame,
    days: int = OBSERVATION_DAYS,
    include_after_index: bool = False,
) -> DataFrame:
    """Keep aligned events from ``days`` before the index date to the index date, inclusive."""
    window = StudyWindow(days, include_after_index=include_after_index)
    return aligned_events.filter(window.covers(col("time_difference")))


def filter_observed_events(
    aligned_events: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Keep aligned events that are in the window and have a non-null value."""
    events_in_window = filter_observation_window(
        aligned_events, window.observation_days, window.include_after_index
    )
    return drop_missing_values(events_in_window)
