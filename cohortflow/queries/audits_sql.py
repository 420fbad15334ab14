"""DuckDB SQL equivalents of :mod:`cohortflow.queries.audits`."""

from cohortflow.queries.shared_sql import HISTORY_STUDY_CTES

EVENT_QUALITY = f"""
WITH {HISTORY_STUDY_CTES},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, event_id, event_description, event_date, value
    ) AS copy_no
    FROM patient_events LEFT JOIN deaths USING (patient_id)
),
found AS (
    SELECT patient_id, unnest([
        if(patient_id IS NULL, 'null_patient', NULL),
        if(event_id IS NULL, 'null_code', NULL),
        if(event_date IS NULL, 'null_date', NULL),
        if(value IS NULL, 'null_value', NULL),
        if(NOT regexp_full_match(event_id, '(DIAG|DRUG|LAB)[0-9]+'), 'malformed_code', NULL),
        if(event_id[:4] IN ('DIAG', 'DRUG') AND value <> 1, 'value_not_one', NULL),
        if(event_date > outcome_date, 'after_death', NULL),
        if(copy_no > 1, 'repeated_row', NULL)
    ]) AS finding
    FROM numbered
),
findings AS (
    SELECT unnest([
        'null_patient', 'null_code', 'null_date', 'null_value',
        'malformed_code', 'value_not_one', 'after_death', 'repeated_row'
    ]) AS finding
)
SELECT findings.finding, count(found.finding) AS events, count(DISTINCT patient_id) AS patients
FROM findings LEFT JOIN found ON findings.finding = found.finding GROUP BY ALL
"""

_COHORT_SIZES = """
    count(*) FILTER (dead) AS dead_events, count(*) FILTER (alive) AS alive_events,
    count(DISTINCT patient_id) FILTER (dead) AS dead_patients,
    count(DISTINCT patient_id) FILTER (alive) AS alive_patients
"""

COHORT_DEFINITIONS = f"""
SELECT 'membership' AS cohort_rule, {_COHORT_SIZES}
FROM (
    SELECT patient_id, EXISTS (FROM mortality m WHERE m.patient_id = e.patient_id) AS dead,
           NOT EXISTS (FROM mortality m WHERE m.patient_id = e.patient_id) AS alive
    FROM patient_events e
)
UNION ALL
SELECT 'not_in', {_COHORT_SIZES}
FROM (
    SELECT patient_id, patient_id IN (SELECT patient_id FROM mortality) AS dead,
           patient_id NOT IN (SELECT patient_id FROM mortality) AS alive
    FROM patient_events
)
UNION ALL
SELECT 'label_join', {_COHORT_SIZES}
FROM (
    SELECT patient_id, label IS NOT NULL AS dead, label IS NULL AS alive
    FROM patient_events LEFT JOIN mortality USING (patient_id)
)
"""

COHORT_ATTRITION = f"""
WITH {HISTORY_STUDY_CTES}
SELECT label,
       CASE WHEN index_date IS NULL THEN 'no_index_date'
            WHEN event_date IS NULL THEN 'no_event_date'
            WHEN time_difference < 0 THEN 'after_index'
            WHEN time_difference > 2000 THEN 'before_window'
            WHEN value IS NULL THEN 'no_value'
            WHEN event_id IS NULL THEN 'no_code'
            ELSE 'kept' END AS fate,
       count(*) AS events, count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (lost) AS patients_lost
FROM (SELECT *, patient_id NOT IN (SELECT patient_id FROM counts) AS lost FROM aligned)
GROUP BY ALL
"""

LEAKAGE = f"""
WITH {HISTORY_STUDY_CTES},
per_patient AS (
    SELECT event_id, patient_id,
           count(*) FILTER (event_date BETWEEN outcome_date - 2030 AND outcome_date - 30) AS inside,
           count(*) FILTER (event_date > outcome_date - 30) AS later,
           count(*) FILTER (event_date > outcome_date) AS posthumous
    FROM routed WHERE event_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT event_id, sum(inside)::BIGINT AS in_window, sum(later)::BIGINT AS after_index,
       sum(posthumous)::BIGINT AS after_death,
       count(*) FILTER (later > 0 AND inside = 0) AS patients_only_after
FROM per_patient GROUP BY event_id HAVING after_index > 0
"""

WINDOW_SENSITIVITY = f"""
WITH {HISTORY_STUDY_CTES},
windows AS (
    SELECT observation_days, unnest([0, 30, 90]) AS prediction_days
    FROM (SELECT unnest([30, 365, 1000, 2000]) AS observation_days)
),
usable AS (SELECT * FROM aligned WHERE event_id IS NOT NULL AND value IS NOT NULL),
counted AS (
    SELECT * FROM usable JOIN windows
    ON time_difference + label * (30 - prediction_days) BETWEEN 0 AND observation_days
)
SELECT observation_days, prediction_days, count(event_id) AS events,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (label = 1) AS dead_patients,
       count(DISTINCT event_id) AS codes,
       count(DISTINCT (patient_id, event_id)) FILTER (event_id IS NOT NULL) AS cells
FROM windows LEFT JOIN counted USING (observation_days, prediction_days) GROUP BY ALL
"""

OUTCOME_ASSOCIATION = f"""
WITH {HISTORY_STUDY_CTES},
cells AS (
    SELECT event_id, count(*) FILTER (label = 1) AS dead_with,
           count(*) FILTER (label = 0) AS alive_with,
           (SELECT count(DISTINCT patient_id) FROM counts WHERE label = 1) - dead_with
               AS dead_without,
           (SELECT count(DISTINCT patient_id) FROM counts WHERE label = 0) - alive_with
               AS alive_without
    FROM counts GROUP BY event_id
)
SELECT *, (dead_with + 0.5e0) * (alive_without + 0.5e0)
              / ((alive_with + 0.5e0) * (dead_without + 0.5e0)) AS odds_ratio
FROM cells
"""

VOCABULARY_COVERAGE = f"""
WITH {HISTORY_STUDY_CTES}
SELECT event_id,
       CASE WHEN idx IS NULL THEN 'unknown' WHEN count(patient_id) = 0 THEN 'unused'
            ELSE 'used' END AS status,
       idx::INTEGER AS idx, coalesce(sum(feature_value), 0)::BIGINT AS events,
       count(patient_id) AS patients, count(*) FILTER (feature_value > divisor) AS patients_over
FROM counts FULL JOIN model_features USING (event_id) GROUP BY event_id, idx
"""
