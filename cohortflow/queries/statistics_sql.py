"""DuckDB SQL equivalents of the queries in :mod:`cohortflow.queries.statistics`."""

from cohortflow.queries.shared_sql import DELIVERY_STUDY_CTES, HISTORY_STUDY_CTES, date

_EVENT_AGGREGATES = """
    avg(event_count) AS avg_events, min(event_count) AS min_events, max(event_count) AS max_events
"""
_ENCOUNTER_AGGREGATES = """
    avg(encounter_count) AS avg_encounters, min(encounter_count) AS min_encounters,
    max(encounter_count) AS max_encounters
"""
_LENGTH_AGGREGATES = """
    avg(record_length) AS avg_length, median(record_length::DOUBLE) AS median_length,
    min(record_length) AS min_length, max(record_length) AS max_length
"""
_CODE_FREQUENCY_CTES = """
frequencies AS (
    SELECT cohort, event_id, count(*) AS occurrences
    FROM routed WHERE event_id IS NOT NULL GROUP BY ALL
),
commonest AS (
    SELECT cohort, category,
           row_number() OVER (
               PARTITION BY cohort, category ORDER BY occurrences DESC, event_id DESC
           )::INTEGER AS place,
           event_id, occurrences
    FROM (SELECT *, unnest(['DIAG', 'LAB', 'DRUG']) AS category FROM frequencies)
    WHERE contains(event_id, category)
    QUALIFY place <= 5
)"""
_REPORT_SELECT = """
SELECT metric, if(cohort = 'dead', 'Dead', 'Alive') AS cohort, avg(amount) AS average,
       max(amount)::DOUBLE AS maximum, min(amount)::DOUBLE AS minimum
FROM (
    SELECT 'event' AS metric, cohort, row_count AS amount FROM records
    UNION ALL
    SELECT 'encounter', cohort, encounter_count FROM records
)
GROUP BY ALL
"""

DESCRIPTIVE_TABLE = f"""
WITH {DELIVERY_STUDY_CTES}, {_CODE_FREQUENCY_CTES},
figures AS (
    SELECT cohort, {_EVENT_AGGREGATES}, {_ENCOUNTER_AGGREGATES}, {_LENGTH_AGGREGATES}
    FROM records GROUP BY cohort
),
lists AS (
    SELECT cohort,
           string_agg(event_id, ',' ORDER BY place) FILTER (category = 'DIAG') AS diag,
           string_agg(event_id, ',' ORDER BY place) FILTER (category = 'LAB') AS lab,
           string_agg(event_id, ',' ORDER BY place) FILTER (category = 'DRUG') AS drug
    FROM commonest GROUP BY cohort
)
SELECT figures.*, coalesce(diag, '') AS top_diag, coalesce(lab, '') AS top_lab,
       coalesce(drug, '') AS top_drug
FROM figures LEFT JOIN lists USING (cohort)
"""

DELIVERED_COHORT_REPORT = f"WITH {DELIVERY_STUDY_CTES} {_REPORT_SELECT}"

COHORT_REPORT = f"WITH {HISTORY_STUDY_CTES} {_REPORT_SELECT}"

COHORT_SUMMARY = f"""
WITH {HISTORY_STUDY_CTES}
SELECT cohort, count(*) AS patients, {_EVENT_AGGREGATES}, {_ENCOUNTER_AGGREGATES}, {_LENGTH_AGGREGATES}
FROM records GROUP BY cohort
"""

RECORD_METRICS = f"WITH {HISTORY_STUDY_CTES} SELECT * EXCLUDE (row_count, label, index_date) FROM records"

EVENT_COUNTS = f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, event_count FROM records"

ENCOUNTER_COUNTS = (
    f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, encounter_count FROM records"
)

RECORD_LENGTHS = (
    f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, record_length FROM records"
)

EVENT_COUNT_SUMMARY = f"WITH {HISTORY_STUDY_CTES} SELECT cohort, {_EVENT_AGGREGATES} FROM records GROUP BY cohort"

ENCOUNTER_COUNT_SUMMARY = f"""
WITH {HISTORY_STUDY_CTES} SELECT cohort, {_ENCOUNTER_AGGREGATES} FROM records GROUP BY cohort
"""

RECORD_LENGTH_SUMMARY = f"""
WITH {HISTORY_STUDY_CTES} SELECT cohort, {_LENGTH_AGGREGATES} FROM records GROUP BY cohort
"""

CODE_FREQUENCIES = (
    f"WITH {HISTORY_STUDY_CTES}, {_CODE_FREQUENCY_CTES} SELECT * FROM frequencies"
)

TOP_CODES = f"WITH {HISTORY_STUDY_CTES}, {_CODE_FREQUENCY_CTES} SELECT * FROM commonest"

CODE_DICTIONARY = """
WITH wordings AS (
    SELECT event_id, event_description, count(*) AS n
    FROM patient_events WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT event_id,
       first(event_description ORDER BY n DESC, event_description)
           FILTER (event_description IS NOT NULL) AS description,
       count(event_description) AS variants, sum(n)::BIGINT AS occurrences
FROM wordings GROUP BY event_id
"""

DIAGNOSES_AND_MEDICATIONS = """
SELECT * FROM patient_events WHERE contains(event_id, 'DIAG') OR contains(event_id, 'DRUG')
"""

FILLED_LAB_RESULTS = """
SELECT patient_id, event_id, event_date, coalesce(e.value, 0) AS value,
       e.value IS NULL AS was_missing
FROM patient_events e WHERE contains(event_id, 'LAB')
"""

IMPUTED_LAB_RESULTS = """
WITH labs AS (FROM patient_events WHERE contains(event_id, 'LAB')),
own_means AS (
    SELECT event_id, patient_id, avg(value) AS own_mean
    FROM labs WHERE patient_id IS NOT NULL AND isfinite(value) GROUP BY ALL
),
means AS (SELECT event_id, avg(own_mean) AS mean FROM own_means GROUP BY ALL HAVING count(*) > 10)
SELECT patient_id, event_id, event_date, coalesce(labs.value, mean) AS value,
       labs.value IS NULL AND mean IS NOT NULL AS imputed
FROM labs LEFT JOIN means USING (event_id)
"""

TEXT_ID_RECORDS = f"""
WITH parsed AS (
    SELECT f[1] AS patient_id, nullif(f[2], '') AS event_id, {date("f[4]")} AS event_date
    FROM (SELECT string_split(line, ',') AS f FROM event_lines) WHERE f[1] <> ''
)
SELECT patient_id,
       if(patient_id IN (SELECT split_part(line, ',', 1) FROM mortality_lines), 'dead', 'alive')
           AS cohort,
       count(event_id) AS event_count, count(DISTINCT event_date) AS encounter_count,
       (max(event_date) - min(event_date))::INTEGER AS record_length
FROM parsed GROUP BY patient_id
"""
