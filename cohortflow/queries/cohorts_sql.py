"""DuckDB SQL equivalents of :mod:`cohortflow.queries.cohorts`."""

from cohortflow.queries.shared_sql import HISTORY_STUDY_CTES

COHORT_EVENTS = f"WITH {HISTORY_STUDY_CTES} SELECT cohort, patient_id, event_id, event_date FROM routed"

DEAD_RECORD_METRICS = f"""
WITH {HISTORY_STUDY_CTES}
SELECT patient_id, event_count, encounter_count, record_length FROM records WHERE cohort = 'dead'
"""

DEAD_EVENTS = "SELECT * FROM patient_events SEMI JOIN mortality USING (patient_id)"

ALIVE_EVENTS = "SELECT * FROM patient_events ANTI JOIN mortality USING (patient_id)"

EVENTS_WITH_OUTCOMES = """
SELECT e.patient_id, event_id, event_date, value, outcome_date, label,
       m.patient_id IS NOT NULL AS matched
FROM patient_events e LEFT JOIN mortality m ON e.patient_id = m.patient_id
"""

MATCHED_EVENTS = """
SELECT patient_id, event_id, event_date, value, outcome_date, label
FROM patient_events JOIN mortality USING (patient_id)
"""

EVENTS_BY_MATCH = f"""
SELECT if(matched, 'dead', 'alive') AS cohort, patient_id, event_id, event_date, outcome_date
FROM ({EVENTS_WITH_OUTCOMES})
"""

PATIENT_LABELS = f"""
WITH {HISTORY_STUDY_CTES}
SELECT patient_id, label FROM records WHERE label = 0
UNION ALL
SELECT patient_id, label FROM mortality
"""
