"""Streaming jobs that process all available input and return their output tables.

``state`` is the job's state directory. Reuse it to process only data added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators.scoring import Scorer
from cohortflow.plans.feature_table import FeatureTable
from cohortflow.sources.scratch import output_path
from cohortflow.sources.store import TableStore
from cohortflow.sources.warehouse import Warehouse
from cohortflow.streaming import events, loop, online, risk


def stream_ingest_event_files(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Ingest incoming event lines and return accepted and rejected line counts per file."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    events.ingest_event_files(tables.event_lines, store).awaitTermination()
    return store.read(events.FILE_LEDGER)


def stream_patient_metrics(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Incrementally update each patient's event count, encounter count and record length."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    events.track_patient_metrics(tables.events, store).awaitTermination()
    return store.read(events.PATIENT_METRICS)


def stream_cohort_code_counts(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Maintain event and patient counts per cohort and code as deaths are recorded."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    events.track_cohort_codes(*tables.history, store).awaitTermination()
    return store.read(events.COHORT_CODES)


def stream_count_features(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Maintain count features over a sliding window ending at each patient's latest event."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    feature_table = FeatureTable(store)
    events.track_count_features(tables.events, feature_table).awaitTermination()
    return feature_table.read()


def stream_score_vectors(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Score each incoming vector with the ensemble."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    risk.score_vectors(tables.vectors, Scorer(tables.models), store).awaitTermination()
    return store.read(risk.PREDICTIONS)


def stream_latest_patient_risk(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Track each patient's latest risk score; late-arriving vectors never overwrite a newer one."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    risk.track_latest_risk(
        tables.vectors, Scorer(tables.models), store
    ).awaitTermination()
    return store.read(risk.LATEST_RISK)


def stream_site_alerts(spark: SparkSession, folder: str, state: str = "") -> DataFrame:
    """Count predictions and alerts per hospital site and assessment date."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    risk.track_site_alerts(
        tables.vectors, Scorer(tables.models), store
    ).awaitTermination()
    return store.read(risk.SITE_ALERTS)


def stream_match_feedback(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Join predictions with physician feedback given within three days."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    scorer = Scorer(tables.models)
    risk.match_feedback(
        tables.vectors, tables.feedback, scorer, store
    ).awaitTermination()
    return store.read(risk.MATCHED_FEEDBACK)


def stream_online_learning(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Score each vector with its site's online model as of the assessment time."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    online.learn_online(tables.vectors, tables.feedback, store).awaitTermination()
    return store.read(online.ONLINE_PREDICTIONS)


def continuous_risk_loop(
    spark: SparkSession, folder: str, state: str = ""
) -> DataFrame:
    """Score living patients with the retrained ensemble, using historical and delivered data."""
    tables, store = _open_warehouse_and_store(spark, folder, state)
    feature_table = FeatureTable(store, *Warehouse(spark, folder).history)
    risk_loop = loop.RiskLoop(feature_table, tables.models, tables.vocabulary)
    inputs = tables.event_lines, tables.outcome_lines, tables.vectors, tables.feedback
    risk_loop.start(*inputs).awaitTermination()
    return risk_loop.board()


def _open_warehouse_and_store(
    spark: SparkSession, folder: str, state: str
) -> tuple[Warehouse, TableStore]:
    store = TableStore(spark, state or output_path(spark, "stream"))
    return Warehouse(spark, folder, streaming=True), store
