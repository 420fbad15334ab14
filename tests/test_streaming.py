"""Test that streaming results match batch results regardless of batching, arrival order or crashes."""

import os
import random
import shutil
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow import settings
from cohortflow.operators.scoring import Scorer
from cohortflow.plans.deliveries import EVENTS, QUARANTINE
from cohortflow.plans.feature_table import FeatureTable
from cohortflow.plans.prediction import run_patient_scoring
from cohortflow.queries import streams, streams_sql
from cohortflow.sources.delimited import parse_events, parse_outcomes
from cohortflow.sources.filesystem import Location
from cohortflow.sources.parquet import load_models
from cohortflow.sources.store import TableStore
from cohortflow.sources.warehouse import Warehouse
from cohortflow.streaming import loop, online, risk
from tests import by_hand, tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows

HISTORY_TABLES = ("patient_events", "mortality")
MESSAGE_TABLES = (
    "event_lines",
    "mortality_lines",
    "patient_vectors",
    "physician_feedback",
)
TIMESTAMP_COLUMNS = {"patient_vectors": "observed_at", "physician_feedback": "given_at"}
FINAL_TABLES = {
    streams.stream_ingest_event_files: streams_sql.FILE_LEDGER,
    streams.stream_patient_metrics: streams_sql.PATIENT_METRICS,
    streams.stream_cohort_code_counts: streams_sql.COHORT_CODE_COUNTS,
    streams.stream_count_features: streams_sql.MOVING_WINDOW_COUNTS,
    streams.stream_score_vectors: streams_sql.VECTOR_PREDICTIONS,
    streams.stream_latest_patient_risk: streams_sql.LATEST_PATIENT_RISK,
    streams.stream_site_alerts: streams_sql.SITE_ALERTS,
    streams.stream_match_feedback: streams_sql.MATCHED_FEEDBACK,
}


def deliver_in_batches(
    source_dir: str,
    input_dir: Path,
    count: int,
    growing=HISTORY_TABLES + MESSAGE_TABLES,
    turn=None,
) -> Iterator[int]:
    """Write the ``growing`` tables to ``input_dir`` in ``count`` batches, yielding after each.

    ``turn(table, row)`` returns a row's batch index; by default, rows are assigned at random.
    """
    rng = random.Random(count)
    turn = turn or (lambda name, row: rng.randrange(count))
    input_dir.mkdir()
    for name in tables.TABLE_COLUMNS.keys() - set(growing):
        shutil.copy(f"{source_dir}/{name}.parquet", input_dir)
    sources = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in growing}
    batch_indices = {
        name: np.array([turn(name, row) for row in sources[name].to_pylist()])
        for name in sources
    }
    for batch_idx in range(count):
        for name, table in sources.items():
            path = input_dir / f"{name}.parquet" / f"part-{batch_idx}.parquet"
            path.parent.mkdir(exist_ok=True)
            pq.write_table(table.filter(batch_indices[name] == batch_idx), path)
            os.utime(path, (1e9 + batch_idx, 1e9 + batch_idx))
        yield batch_idx


def inject_crash(monkeypatch, run_query, after_commit: bool) -> None:
    """Run a query and make it fail just before or just after its next micro-batch commit."""
    create_text = Location.create_text

    def failing_create_text(location: Location, text: str) -> None:
        if after_commit:
            create_text(location, text)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Location, "create_text", failing_create_text)
        run_query()


def run_with_crashes(spark, query, source_dir, work_dir, monkeypatch, **options):
    """Run ``query`` over three input batches, crashing and restarting on the second and third."""

    def run_query():
        return query(spark, str(work_dir / "inbox"), str(work_dir / "state"))

    for batch_idx in deliver_in_batches(source_dir, work_dir / "inbox", 3, **options):
        if batch_idx:
            inject_crash(monkeypatch, run_query, after_commit=batch_idx == 2)
        result = run_query()
    return result, TableStore(spark, str(work_dir / "state"))


@pytest.mark.parametrize("query", FINAL_TABLES, ids=lambda query: query.__name__)
def test_stream_handles_out_of_order_data_and_crashes(
    spark, hostile, tmp_path, monkeypatch, query
):
    result, _ = run_with_crashes(spark, query, hostile, tmp_path, monkeypatch)
    assert_matches_sql(result, hostile, FINAL_TABLES[query])


def test_each_line_is_accepted_or_quarantined_exactly_once(
    spark, hostile, tmp_path, monkeypatch
):
    query = streams.stream_ingest_event_files
    _, store = run_with_crashes(spark, query, hostile, tmp_path, monkeypatch)
    lines = {row["line_id"]: row for row in tables.read(hostile, "event_lines")}
    accepted = store.read(EVENTS).collect()
    rejected = store.read(QUARANTINE).collect()
    assert sorted(row.line_id for row in accepted + rejected) == sorted(lines)
    for row in rejected:
        original = lines[row.line_id]
        assert (row.file_name, row.line) == (original["file_name"], original["line"])


def test_counts_expire_as_window_advances(spark, hostile, tmp_path, configure):
    def batch_by_event_date(_, row):
        return 0 if row["event_date"] and row["event_date"].year < 3261 else 1

    configure(settings.BATCH_BYTES.key, 1)
    list(
        deliver_in_batches(
            hostile, tmp_path / "inbox", 2, ["patient_events"], batch_by_event_date
        )
    )
    result = streams.stream_count_features(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state")
    )
    assert TableStore(spark, str(tmp_path / "state")).has_batch(1)
    assert_matches_sql(result, hostile, streams_sql.MOVING_WINDOW_COUNTS)


def test_query_with_trigger_interval_stays_active(spark, hostile, tmp_path):
    batches = deliver_in_batches(hostile, tmp_path / "inbox", 1)
    next(batches)
    source = Warehouse(spark, str(tmp_path / "inbox"), streaming=True)
    store = TableStore(spark, str(tmp_path / "state"))
    query = risk.score_vectors(
        source.vectors, Scorer(source.models), store, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_matches_sql(
            store.read(risk.PREDICTIONS), hostile, streams_sql.VECTOR_PREDICTIONS
        )
    finally:
        query.stop()


def assert_online_training_results(spark, result, store, source_dir):
    predictions, weights_by_site = by_hand.simulate_online_learning(source_dir)
    assert_rows(result, predictions)
    models = load_models(spark, store.folder(online.SITE_MODELS)).select(
        "model_id", "weights"
    )
    assert_rows(
        models, [(site, list(weights)) for site, weights in weights_by_site.items()]
    )


def test_online_learning_in_one_batch(spark, any_scale, tmp_path):
    result = streams.stream_online_learning(spark, any_scale, str(tmp_path))
    assert_online_training_results(
        spark, result, TableStore(spark, str(tmp_path)), any_scale
    )


def test_online_learning_handles_out_of_order_data_and_crashes(
    spark, hostile, tmp_path, monkeypatch
):
    query = streams.stream_online_learning
    result, store = run_with_crashes(spark, query, hostile, tmp_path, monkeypatch)
    assert_online_training_results(spark, result, store, hostile)


def test_online_learning_resumes_from_snapshots(spark, typical, tmp_path, configure):
    def batch_by_week_with_late_rows(name, row):
        is_late = (
            row[TIMESTAMP_COLUMNS[name]].day in (13, 14) and row["vector_id"] % 3 == 0
        )
        return min(
            (row[TIMESTAMP_COLUMNS[name]].timetuple().tm_yday - 32) // 7 + 2 * is_late,
            3,
        )

    configure(settings.BATCH_BYTES.key, 1)
    list(
        deliver_in_batches(
            typical,
            tmp_path / "inbox",
            4,
            TIMESTAMP_COLUMNS,
            batch_by_week_with_late_rows,
        )
    )
    result = streams.stream_online_learning(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state")
    )
    assert_online_training_results(
        spark, result, TableStore(spark, str(tmp_path / "state")), typical
    )


def compute_batch_risk(spark, source_dir, models, output_path):
    """Batch-score every living patient using both historical and newly delivered records."""
    warehouse = Warehouse(spark, source_dir)
    events = warehouse.events.union(parse_events(warehouse.event_lines))
    outcomes = warehouse.outcomes.union(parse_outcomes(warehouse.outcome_lines))
    return run_patient_scoring(
        events, outcomes, warehouse.vocabulary, models, str(output_path)
    )


def assert_trained_in_feedback_order(models, source_dir):
    vectors = by_hand.vectors(source_dir)
    data = [
        by_hand.Sample(0, 0, feedback["label"], vector["pairs"])
        for feedback in by_hand.read_valid_feedback(source_dir)
        if (vector := vectors.get(feedback["vector_id"]))
        and feedback["given_at"] >= vector["observed_at"]
    ]
    expected = [
        (
            row["model_id"],
            len(data),
            list(by_hand.sgd(data, row["eta"], row["mu"], row["weights"])),
        )
        for row in tables.read(source_dir, "stored_models")
    ]
    assert_rows(models.select("model_id", "n_seen", "weights"), expected)


def test_loop_scores_patients_with_retrained_ensemble(spark, folder, tmp_path):
    patient_risk = streams.continuous_risk_loop(spark, folder, str(tmp_path / "state"))
    store = TableStore(spark, str(tmp_path / "state"))
    models = load_models(spark, store.folder(loop.ENSEMBLE))
    assert_trained_in_feedback_order(models, folder)
    expected = compute_batch_risk(spark, folder, models, tmp_path / "scores")
    assert_rows(patient_risk.drop("model_version"), collect_rows(expected))
    deployed_predictions_sql = (
        f"FROM ({streams_sql.VECTOR_PREDICTIONS}) WHERE probability IS NOT NULL"
    )
    assert_matches_sql(
        store.read(loop.VECTOR_RISK).drop("model_version"),
        folder,
        deployed_predictions_sql,
    )


def test_loop_handles_out_of_order_data_and_crashes(
    spark, hostile, tmp_path, monkeypatch
):
    query = streams.continuous_risk_loop
    patient_risk, store = run_with_crashes(
        spark, query, hostile, tmp_path, monkeypatch, growing=MESSAGE_TABLES
    )
    models = store.read(loop.ENSEMBLE)
    vectors = by_hand.vectors(hostile)
    assert_trained_in_feedback_order(models, hostile)
    assert {row.model_version for row in patient_risk.collect()} == {
        models.first().n_seen
    }
    predictions = store.read(loop.VECTOR_RISK).collect()
    assert sorted(row.vector_id for row in predictions) == sorted(vectors)
    assert len({row.model_version for row in predictions}) == 3
    expected = compute_batch_risk(spark, hostile, models, tmp_path / "scores")
    assert_rows(patient_risk.drop("model_version"), collect_rows(expected))


def test_loop_replays_from_snapshot_before_late_feedback(
    spark, hostile, tmp_path, configure
):
    timestamps = sorted(
        feedback["given_at"] for feedback in by_hand.read_valid_feedback(hostile)
    )
    lower_cutoff = timestamps[len(timestamps) // 3]
    upper_cutoff = timestamps[2 * len(timestamps) // 3]

    def delay_middle_third(_, row):
        return (
            0
            if row["given_at"] <= lower_cutoff
            else 1 if row["given_at"] > upper_cutoff else 2
        )

    configure(settings.BATCH_BYTES.key, 1)
    list(
        deliver_in_batches(
            hostile, tmp_path / "inbox", 3, ["physician_feedback"], delay_middle_third
        )
    )
    patient_risk = streams.continuous_risk_loop(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state")
    )
    store = TableStore(spark, str(tmp_path / "state"))
    models = store.read(loop.ENSEMBLE)
    assert store.has_batch(2)
    assert_trained_in_feedback_order(models, hostile)
    assert (
        store.read(loop.PATIENT_RISK).first().model_version
        < models.first().model_version
    )
    expected = compute_batch_risk(spark, hostile, models, tmp_path / "scores")
    assert_rows(patient_risk.drop("model_version"), collect_rows(expected))


def test_loop_updates_only_affected_patients_and_removes_deceased(
    spark, hostile, tmp_path
):
    def delay_line_tables(name, _):
        return int(name.endswith("_lines"))

    input_dir = str(tmp_path / "inbox")
    store = TableStore(spark, str(tmp_path / "state"))
    risk_snapshots = []
    for _ in deliver_in_batches(
        hostile, tmp_path / "inbox", 2, MESSAGE_TABLES, delay_line_tables
    ):
        source = Warehouse(spark, input_dir, streaming=True)
        features = FeatureTable(store, *Warehouse(spark, input_dir).history)
        risk_loop = loop.RiskLoop(features, source.models, source.vocabulary)
        inputs = (
            source.event_lines,
            source.outcome_lines,
            source.vectors,
            source.feedback,
        )
        risk_loop.start(*inputs).awaitTermination()
        risk_snapshots.append(
            collect_rows(store.read(loop.PATIENT_RISK).drop("model_version"))
        )
    ids_before, ids_after = (
        {row[0] for row in snapshot} for snapshot in risk_snapshots
    )
    assert ids_before - ids_after and ids_after - ids_before
    expected = compute_batch_risk(
        spark, hostile, store.read(loop.ENSEMBLE), tmp_path / "scores"
    )
    assert_rows(risk_snapshots[1], collect_rows(expected))


def test_loop_retains_raw_text_only_for_quarantined_lines(spark):
    lines = [("7,LAB1,Sodium,2600-01-02,1.5",), ("x,LAB2,Urea,2600-01-02,2.5",)]
    events = loop.parse_compact_events(spark.createDataFrame(lines, "line string"))
    assert "event_description" not in events.columns
    expected = [(7, "LAB1", 1.5, None), (None, "LAB2", 2.5, *lines[1])]
    assert_rows(events.select("patient_id", "event_id", "value", "line"), expected)
