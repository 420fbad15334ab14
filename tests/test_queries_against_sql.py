"""Compare each query that has a SQL equivalent with DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortflow import settings
from cohortflow.queries import (
    audits,
    audits_sql,
    cohorts,
    cohorts_sql,
    features,
    features_sql,
    files,
    files_sql,
    merges,
    merges_sql,
    scoring,
    scoring_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_SCALE_CONF

REFERENCE_SQL = {
    files.load_event_files: files_sql.PARSED_EVENT_LINES,
    files.load_mortality_files: files_sql.PARSED_DEATH_NOTICES,
    files.read_events: files_sql.DELIVERED_EVENTS,
    files.read_outcomes: files_sql.DELIVERED_DEATHS,
    files.register_external_table: files_sql.LINES_PER_PATIENT,
    files.conform_events: files_sql.DEATHS_AS_EVENTS,
    files.ingest_validated_events: files_sql.VALIDATED_EVENT_LINES,
    files.load_svmlight_files: files_sql.SAMPLE_PAIRS,
    files.read_svmlight: files_sql.SAMPLE_VECTORS,
    files.validate_svmlight_files: files_sql.SAMPLE_LINE_STATUS,
    files.write_svmlight: files_sql.NUMBERED_SAMPLE_LINES,
    files.write_stage: features_sql.ALIGNED_EVENTS,
    files.export_feedback_samples: files_sql.FEEDBACK_SAMPLE_LINES,
    files.export_indexed_counts: files_sql.INDEXED_COUNT_LINES,
    cohorts.split_cohort_events: cohorts_sql.COHORT_EVENTS,
    cohorts.register_views: cohorts_sql.DEAD_RECORD_METRICS,
    cohorts.dead_events: cohorts_sql.DEAD_EVENTS,
    cohorts.alive_events: cohorts_sql.ALIVE_EVENTS,
    cohorts.events_with_outcomes: cohorts_sql.EVENTS_WITH_OUTCOMES,
    cohorts.matched_events: cohorts_sql.MATCHED_EVENTS,
    cohorts.split_cohorts: cohorts_sql.EVENTS_BY_MATCH,
    cohorts.patient_labels: cohorts_sql.PATIENT_LABELS,
    statistics.cohort_statistics_job: statistics_sql.DESCRIPTIVE_TABLE,
    statistics.cohort_report_job: statistics_sql.DELIVERED_COHORT_REPORT,
    statistics.cohort_report: statistics_sql.COHORT_REPORT,
    statistics.text_id_patient_records: statistics_sql.TEXT_ID_RECORDS,
    statistics.cohort_summary: statistics_sql.COHORT_SUMMARY,
    statistics.patient_record_metrics: statistics_sql.RECORD_METRICS,
    statistics.event_counts: statistics_sql.EVENT_COUNTS,
    statistics.encounter_counts: statistics_sql.ENCOUNTER_COUNTS,
    statistics.record_lengths: statistics_sql.RECORD_LENGTHS,
    statistics.event_count_summary: statistics_sql.EVENT_COUNT_SUMMARY,
    statistics.encounter_count_summary: statistics_sql.ENCOUNTER_COUNT_SUMMARY,
    statistics.record_length_summary: statistics_sql.RECORD_LENGTH_SUMMARY,
    statistics.code_frequencies: statistics_sql.CODE_FREQUENCIES,
    statistics.top_codes: statistics_sql.TOP_CODES,
    statistics.code_dictionary: statistics_sql.CODE_DICTIONARY,
    statistics.filter_codes: statistics_sql.DIAGNOSES_AND_MEDICATIONS,
    statistics.lab_results_filled: statistics_sql.FILLED_LAB_RESULTS,
    statistics.lab_results_imputed: statistics_sql.IMPUTED_LAB_RESULTS,
    features.index_dates: features_sql.INDEX_DATES,
    features.aligned_events: features_sql.ALIGNED_EVENTS,
    features.observation_window_events: features_sql.OBSERVED_EVENTS,
    features.drop_missing_values: features_sql.EVENTS_WITH_VALUES,
    features.count_features: features_sql.COUNT_FEATURES,
    features.feature_vocabulary: features_sql.VOCABULARY,
    features.feature_maxima: features_sql.DEPLOYED_FEATURE_MAXIMA,
    features.encode_features: features_sql.INDEXED_COUNTS,
    features.scaled_features: features_sql.SCALED_FEATURES,
    features.encode_with_model_features: features_sql.DEPLOYED_FEATURES,
    features.scale_features: features_sql.RESCALED_DEPLOYED_FEATURES,
    features.assemble_vectors: features_sql.DEPLOYED_VECTORS,
    features.label_samples: features_sql.LABELLED_DEPLOYED_VECTORS,
    features.labelled_vectors: features_sql.LABELLED_VECTORS,
    features.samples_including_prediction_window: features_sql.UNCUT_SAMPLE_LINES,
    audits.event_quality_audit: audits_sql.EVENT_QUALITY,
    audits.cohort_definition_audit: audits_sql.COHORT_DEFINITIONS,
    audits.cohort_attrition: audits_sql.COHORT_ATTRITION,
    audits.leakage_audit: audits_sql.LEAKAGE,
    audits.window_sensitivity: audits_sql.WINDOW_SENSITIVITY,
    audits.feature_outcome_association: audits_sql.OUTCOME_ASSOCIATION,
    audits.model_feature_coverage: audits_sql.VOCABULARY_COVERAGE,
    scoring.predict_by_model: scoring_sql.MEMBER_PREDICTIONS,
    scoring.ensemble_probability: scoring_sql.TESTING_PREDICTIONS,
    scoring.score_patients_from_events: scoring_sql.PATIENT_SCORES,
    scoring.explain_patient_risk: scoring_sql.RISK_EXPLANATIONS,
    scoring.evaluate_model_job: scoring_sql.MEMBER_CURVES,
    scoring.evaluate_ensemble_job: scoring_sql.ENSEMBLE_CURVE,
    scoring.auc_by_site: scoring_sql.AUC_BY_SITE,
    scoring.ensemble_versus_members: scoring_sql.ENSEMBLE_VERSUS_MEMBERS,
    scoring.auc_uncertainty: scoring_sql.AUC_UNCERTAINTY,
    scoring.backtest_risk_job: scoring_sql.DAILY_RISK,
    scoring.model_log_likelihood: scoring_sql.LOG_LIKELIHOOD,
    scoring.operating_thresholds: scoring_sql.OPERATING_THRESHOLDS,
    scoring.risk_calibration: scoring_sql.RISK_CALIBRATION,
    scoring.roc_curve: scoring_sql.LIVE_CURVE,
    scoring.roc_auc: scoring_sql.LIVE_AUC_BY_SITE,
    merges.merge_event_deliveries: merges_sql.MERGED_CODE_SUMMARY,
    merges.merge_death_notices: merges_sql.MERGED_REGISTER,
    merges.refresh_count_features: merges_sql.CHANGED_COUNTS,
    streams.stream_ingest_event_files: streams_sql.FILE_LEDGER,
    streams.stream_patient_metrics: streams_sql.PATIENT_METRICS,
    streams.stream_cohort_code_counts: streams_sql.COHORT_CODE_COUNTS,
    streams.stream_count_features: streams_sql.MOVING_WINDOW_COUNTS,
    streams.stream_score_vectors: streams_sql.VECTOR_PREDICTIONS,
    streams.stream_latest_patient_risk: streams_sql.LATEST_PATIENT_RISK,
    streams.stream_site_alerts: streams_sql.SITE_ALERTS,
    streams.stream_match_feedback: streams_sql.MATCHED_FEEDBACK,
}


def compare(spark, query, folder: str, large: bool) -> None:
    session = spark.newSession()
    if large:
        for key, value in LARGE_SCALE_CONF.items():
            session.conf.set(key, value)
        session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        session.conf.set("spark.sql.ansi.enabled", False)
        session.conf.set(settings.BROADCAST_WEIGHTS.key, 0)
    assert_matches_sql(query(session, folder), folder, REFERENCE_SQL[query])


@pytest.fixture(scope="module")
def comparisons(request, spark, typical, hostile, empty):
    """Run the selected comparisons concurrently, since a single one leaves Spark mostly idle."""
    data_dirs = {
        "typical": typical,
        "hostile": hostile,
        "empty": empty,
        "as_if_huge": hostile,
    }
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query, tables): pool.submit(
            compare, spark, query, data_dirs[tables], tables == "as_if_huge"
        )
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["typical", "hostile", "empty", "as_if_huge"])
def test_query_matches_reference_sql(comparisons, tables, query):
    comparisons[query, tables].result()
