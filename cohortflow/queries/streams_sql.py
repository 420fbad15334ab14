"""DuckDB batch SQL equivalents of the final tables in :mod:`cohortflow.queries.streams`."""

from cohortflow.queries.shared_sql import (
    PARSED_DELIVERY_CTES,
    HISTORY_STUDY_CTES,
    SCORED_VECTOR_CTES,
    build_study_ctes,
)

FILE_LEDGER = f"""
WITH {PARSED_DELIVERY_CTES}
SELECT file_name, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
       min(event_date) FILTER (ok) AS first_date, max(event_date) FILTER (ok) AS last_date
FROM (
    SELECT *, patient_id IS NOT NULL AND event_id IS NOT NULL AND event_date IS NOT NULL AS ok
    FROM delivered_events
)
GROUP BY file_name
"""

PATIENT_METRICS = f"""
WITH {HISTORY_STUDY_CTES}
SELECT patient_id, event_count, encounter_count, last_date, record_length FROM records
"""

COHORT_CODE_COUNTS = f"""
WITH {HISTORY_STUDY_CTES}
SELECT cohort, event_id, count(*) AS occurrences, count(DISTINCT patient_id) AS patients
FROM routed WHERE event_id IS NOT NULL GROUP BY ALL
"""

MOVING_WINDOW_COUNTS = f"""
WITH {build_study_ctes("patient_events", "(FROM mortality LIMIT 0)")}
SELECT patient_id, event_id, index_date, feature_value FROM counts JOIN records USING (patient_id)
"""

VECTOR_PREDICTIONS = f"""
WITH {SCORED_VECTOR_CTES}
SELECT vector_id, arrived.patient_id, probability, (probability > 0.5)::INTEGER AS predicted
FROM arrived LEFT JOIN ensemble_scores USING (vector_id)
"""

LATEST_PATIENT_RISK = f"""
WITH {SCORED_VECTOR_CTES}
SELECT patient_id, vector_id, probability, count(*) OVER (PARTITION BY patient_id) AS vectors
FROM ensemble_scores WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY observed_at DESC, vector_id DESC) = 1
"""

SITE_ALERTS = f"""
WITH {SCORED_VECTOR_CTES}
SELECT site_id, observed_at::DATE AS observed_date, count(*) AS vectors,
       count(*) FILTER (probability > 0.5) AS alerts, avg(probability) AS mean_probability
FROM ensemble_scores GROUP BY ALL
"""

MATCHED_FEEDBACK = f"""
WITH {SCORED_VECTOR_CTES}
SELECT feedback_id, vector_id, label, probability, (label = 1) = (probability > 0.5) AS agrees
FROM verdicts JOIN ensemble_scores USING (vector_id)
WHERE given_at BETWEEN observed_at AND observed_at + INTERVAL 72 HOURS
"""
