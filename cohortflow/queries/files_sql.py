"""DuckDB SQL equivalents of the queries in :mod:`cohortflow.queries.files`."""

from cohortflow.queries.shared_sql import (
    PARSED_DELIVERY_CTES,
    HISTORY_STUDY_CTES,
    SAMPLE_CTES,
    VECTOR_CTES,
    date,
    parse_integer_sql,
    parse_double_sql,
)

PARSED_EVENT_LINES = (
    f"WITH {PARSED_DELIVERY_CTES} SELECT * EXCLUDE (file_name) FROM delivered_events"
)

PARSED_DEATH_NOTICES = f"WITH {PARSED_DELIVERY_CTES} SELECT * FROM delivered_deaths"

DELIVERED_EVENTS = f"WITH {PARSED_DELIVERY_CTES} SELECT * EXCLUDE (line_id, file_name) FROM delivered_events"

DELIVERED_DEATHS = (
    f"WITH {PARSED_DELIVERY_CTES} SELECT * EXCLUDE (line_id) FROM delivered_deaths"
)

LINES_PER_PATIENT = f"""
WITH {PARSED_DELIVERY_CTES}
SELECT patient_id, count(*) AS lines, max(event_date) AS last_date
FROM delivered_events GROUP BY patient_id
"""

DEATHS_AS_EVENTS = """
SELECT patient_id, 'DEATH' AS event_id, NULL::VARCHAR AS event_description,
       outcome_date AS event_date, label::DOUBLE AS value
FROM mortality
"""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

VALIDATED_EVENT_LINES = f"""
WITH split AS (
    SELECT line_id, line, regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),)+') AS well_quoted,
           list_transform(
               regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1),
               lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
           ) AS f
    FROM event_lines
),
typed AS (
    SELECT line_id, {parse_integer_sql("f[1]")} AS patient_id, nullif(f[2], '') AS event_id,
           nullif(f[3], '') AS event_description, {date("f[4]")} AS event_date,
           {parse_double_sql("f[5]")} AS value,
           CASE WHEN line = '' THEN 'blank'
                WHEN NOT well_quoted THEN 'bad_quoting'
                WHEN len(f) <> 5 THEN 'bad_field_count'
                WHEN patient_id IS NULL THEN 'bad_patient_id'
                WHEN event_id IS NULL THEN 'missing_code'
                WHEN event_date IS NULL THEN 'bad_date'
                WHEN value IS NULL AND f[5] <> '' THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, * EXCLUDE (line_id, status) FROM typed WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM typed WHERE status <> 'ok'
"""

_WELL_FORMED_CTE = """
well_formed AS (
    SELECT line_id, dataset, label FROM tokens
    WHERE label IS NOT NULL
      AND line_id NOT IN (SELECT line_id FROM pairs WHERE idx IS NULL OR NOT is_pair)
)"""

SAMPLE_PAIRS = f"""
WITH {SAMPLE_CTES}, {_WELL_FORMED_CTE}
SELECT line_id, coalesce(pair_no, 0) AS pair_no, dataset, label, idx, value
FROM well_formed LEFT JOIN pairs USING (line_id)
"""

SAMPLE_VECTORS = f"""
WITH {SAMPLE_CTES}, {_WELL_FORMED_CTE},
gathered AS (
    SELECT line_id, list(struct_pack(idx, value) ORDER BY pair_no) AS features
    FROM pairs GROUP BY line_id
)
SELECT label, coalesce(features, []) AS features FROM well_formed LEFT JOIN gathered USING (line_id)
"""

SAMPLE_LINE_STATUS = f"""
WITH {SAMPLE_CTES},
unsorted AS (
    SELECT line_id FROM pairs QUALIFY idx <= lag(idx) OVER (PARTITION BY line_id ORDER BY pair_no)
)
SELECT line_id, status, if(status = 'ok', len(token) - 1, NULL)::INTEGER AS n_pairs,
       if(status = 'ok', line_id NOT IN (FROM unsorted), NULL) AS ascending
FROM checked
"""

NUMBERED_SAMPLE_LINES = f"""
WITH {HISTORY_STUDY_CTES} SELECT row_number() OVER (ORDER BY patient_id) AS line_id, line FROM sample_text
"""

FEEDBACK_SAMPLE_LINES = f"""
WITH {VECTOR_CTES}
SELECT vector_id,
       concat_ws(' ', label, string_agg(printf('%d:%.6f', idx, value), ' ' ORDER BY idx, value))
           AS line
FROM vectors JOIN last_verdicts USING (vector_id) LEFT JOIN entries USING (vector_id)
GROUP BY vector_id, label
"""

INDEXED_COUNT_LINES = f"""
WITH {HISTORY_STUDY_CTES}
SELECT row_number() OVER (ORDER BY patient_id, idx) AS line_no,
       concat_ws(',', patient_id, idx, feature_value) AS line
FROM scaled
"""
