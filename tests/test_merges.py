"""Tests that merged tables are unaffected by file order, replayed files and failed commits."""

import pytest
from pyspark.sql.functions import coalesce, col, lit, year

from cohortflow.operators.features import window_counts
from cohortflow.operators.timeline import StudyWindow
from cohortflow.plans import deliveries
from cohortflow.plans.feature_table import COUNTS, FeatureTable
from cohortflow.queries import files_sql, merges_sql
from cohortflow.sources.delimited import parse_events, parse_outcomes
from cohortflow.sources.filesystem import Location
from cohortflow.sources.store import TableStore
from cohortflow.sources.text import read_numbered_lines
from cohortflow.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def stored(spark, hostile) -> Warehouse:
    return Warehouse(spark, hostile)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def in_fits_and_starts(monkeypatch):
    """Return a helper that runs a merge with out-of-order files, a failure and replays.

    It merges one file, then all with a failure just before the commit, then two, then all twice.
    """

    def run_merges(merge):
        def match_files(*numbers):
            return col("file_name").isin([f"file-{number}.csv" for number in numbers])

        merge(match_files(2))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Location, "create_text", lambda *_: 1 / 0)
            merge(match_files(0, 1, 2, 3))
        merge(match_files(2, 0))
        merge(match_files(0, 1, 2, 3))
        return merge(match_files(0, 1, 2, 3))

    return run_merges


def test_ingest_loads_valid_lines_and_quarantines_invalid(
    stored, store, hostile, in_fits_and_starts
):
    def ingest(file_filter):
        deliveries.ingest_events(store, stored.event_lines.filter(file_filter))

    in_fits_and_starts(ingest)
    lines_sql = f"({files_sql.VALIDATED_EVENT_LINES}) JOIN event_lines USING (line_id)"
    event_columns = ", ".join(store.read(deliveries.EVENTS).columns)
    expected = {
        deliveries.EVENTS: f"SELECT {event_columns} FROM {lines_sql} WHERE status = 'ok'",
        deliveries.QUARANTINE: (
            f"SELECT line_id, file_name, line, status AS reason FROM {lines_sql} WHERE status <> 'ok'"
        ),
    }
    for table, sql in expected.items():
        assert_matches_sql(store.read(table), hostile, sql)


def test_ingest_loads_files_with_same_name_and_rejects_modified_file(
    spark, store, tmp_path
):
    def write_and_ingest(day: str, *patient_ids: int) -> None:
        (tmp_path / day).mkdir(exist_ok=True)
        lines = [
            f"{patient_id},LAB1,Sodium,2710-04-03,141\n" for patient_id in patient_ids
        ]
        (tmp_path / day / "events.csv").write_text("".join(lines))
        deliveries.ingest_events(store, read_numbered_lines(spark, str(tmp_path / day)))

    write_and_ingest("day1", 1)
    write_and_ingest("day2", 2, 3)
    write_and_ingest("day2", 2, 3)
    with pytest.raises(ValueError, match="day2/events.csv was taken in before"):
        write_and_ingest("day2", 2, 4)
    assert_rows(store.read(deliveries.EVENTS).select("patient_id"), [(1,), (2,), (3,)])


def test_code_summary_merge_is_idempotent(stored, store, hostile, in_fits_and_starts):
    def merge(file_filter):
        deliveries.initialize_code_summary(store, stored.events)
        deliveries.merge_event_deliveries(store, stored.event_lines.filter(file_filter))

    in_fits_and_starts(merge)
    assert_matches_sql(
        store.read(deliveries.CODE_SUMMARY), hostile, merges_sql.MERGED_CODE_SUMMARY
    )


def test_death_register_merge_is_idempotent(stored, store, hostile, in_fits_and_starts):
    def merge(file_filter):
        deliveries.initialize_death_register(store, stored.outcomes)
        deliveries.merge_death_notices(store, stored.outcome_lines.filter(file_filter))

    in_fits_and_starts(merge)
    assert_matches_sql(
        store.read(deliveries.DEATH_REGISTER), hostile, merges_sql.MERGED_REGISTER
    )
    null_id_sql = f"SELECT line_id FROM ({files_sql.PARSED_DEATH_NOTICES}) WHERE patient_id IS NULL"
    assert_matches_sql(
        store.read(deliveries.QUARANTINE).select("line_id"), hostile, null_id_sql
    )


@pytest.mark.parametrize(
    "window", [StudyWindow(365, 0), StudyWindow(include_after_index=True)]
)
def test_counts_update_when_index_dates_move_earlier_or_later(stored, store, window):
    feature_table = FeatureTable(store, window=window)
    is_old_event = coalesce(year("event_date") < 3265, lit(False))
    is_late_death = coalesce(year("outcome_date") >= 3265, lit(True))
    no_rows = lit(False)
    for event_filter, death_filter in (
        (is_old_event, no_rows),
        (~is_old_event, is_late_death),
        (no_rows, ~no_rows),
    ):
        with store.commit() as commit:
            feature_table.update(
                commit,
                stored.events.filter(event_filter),
                stored.outcomes.filter(death_filter),
            )
    assert_rows(
        store.read(COUNTS),
        collect_rows(window_counts(*stored.history, window).drop("label")),
    )


def test_feature_table_refresh_matches_full_recompute(
    stored, store, in_fits_and_starts
):
    feature_table = FeatureTable(store, *stored.history)

    def merge(file_filter):
        feature_table.build()
        return feature_table.refresh(
            stored.event_lines.filter(file_filter),
            stored.outcome_lines.filter(file_filter),
        )

    assert in_fits_and_starts(merge).isEmpty()
    events_df = stored.events.union(parse_events(stored.event_lines))
    outcomes_df = stored.outcomes.union(parse_outcomes(stored.outcome_lines))
    assert_rows(
        store.read(COUNTS),
        collect_rows(window_counts(events_df, outcomes_df).drop("label")),
    )
