"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses a string expression as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if invalid."""
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def date(expr: str) -> str:
    """Return SQL that parses a string expression as a date, or null if invalid."""
    well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {well_formed} AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"


PARSED_DELIVERY_CTES = f"""
delivered_events AS (
    SELECT line_id, file_name, {parse_integer_sql("f[1]")} AS patient_id, nullif(f[2], '') AS event_id,
           nullif(f[3], '') AS event_description, {date("f[4]")} AS event_date,
           {parse_double_sql("f[5]")} AS value
    FROM (SELECT *, string_split(line, ',') AS f FROM event_lines)
),
delivered_deaths AS (
    SELECT line_id, {parse_integer_sql("f[1]")} AS patient_id, {date("f[2]")} AS outcome_date,
           {parse_integer_sql("f[3]", "INTEGER")} AS label
    FROM (SELECT *, string_split(line, ',') AS f FROM mortality_lines)
)"""


def build_study_ctes(
    events_table: str, outcomes_table: str, window: str = "BETWEEN 0 AND 2000"
) -> str:
    """Build CTEs that derive cohorts, counts and sample lines from event and outcome tables."""
    return f"""
deaths AS (
    SELECT patient_id, min(outcome_date) AS outcome_date FROM {outcomes_table}
    WHERE patient_id IS NOT NULL GROUP BY patient_id
),
routed AS (
    SELECT e.*, d.outcome_date, if(d.patient_id IS NULL, 'alive', 'dead') AS cohort
    FROM {events_table} e LEFT JOIN deaths d ON e.patient_id = d.patient_id
    WHERE e.patient_id IS NOT NULL
),
records AS (
    SELECT patient_id, cohort, count(*) AS row_count, count(event_id) AS event_count,
           count(DISTINCT event_date) AS encounter_count, min(event_date) AS first_date,
           max(event_date) AS last_date, (last_date - first_date)::INTEGER AS record_length,
           (cohort = 'dead')::INTEGER AS label,
           if(cohort = 'dead', min(outcome_date) - 30, last_date) AS index_date
    FROM routed GROUP BY patient_id, cohort
),
aligned AS (
    SELECT patient_id, event_id, value, label, index_date, event_date,
           (index_date - event_date)::INTEGER AS time_difference
    FROM {events_table} JOIN records USING (patient_id)
),
observed AS (SELECT * FROM aligned WHERE value IS NOT NULL AND time_difference {window}),
counts AS (
    SELECT patient_id, event_id, label, count(*) AS feature_value
    FROM observed WHERE event_id IS NOT NULL GROUP BY ALL
),
vocabulary AS (
    SELECT event_id, (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx,
           max(feature_value) AS max_count
    FROM counts GROUP BY event_id
),
scaled AS (
    SELECT *, feature_value / max_count AS value FROM counts JOIN vocabulary USING (event_id)
),
deployed AS (
    SELECT counts.*, idx::INTEGER AS idx, feature_value / divisor AS value
    FROM counts JOIN model_features USING (event_id)
),
sample_text AS (
    SELECT patient_id,
           label || ' ' || string_agg(printf('%d:%.6f', idx, value), ' ' ORDER BY idx) AS line
    FROM scaled GROUP BY patient_id, label
)"""


HISTORY_STUDY_CTES = build_study_ctes("patient_events", "mortality")
DELIVERY_STUDY_CTES = f"{PARSED_DELIVERY_CTES}, {build_study_ctes('delivered_events', 'delivered_deaths')}"

SAMPLE_CTES = rf"""
tokens AS (
    SELECT *, {parse_double_sql("token[1]")} AS label
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS token FROM sample_lines)
),
pairs AS (
    SELECT line_id, pair_no::INTEGER AS pair_no,
           {parse_integer_sql("split_part(pair, ':', 1)", "INTEGER")} AS idx,
           {parse_double_sql("split_part(pair, ':', 2)")} AS value,
           regexp_full_match(pair, '[+-]?[0-9]+:[^:]+') AND value IS NOT NULL AS is_pair
    FROM (
        SELECT line_id, unnest(token[2:]) AS pair, unnest(range(1, len(token))) AS pair_no
        FROM tokens
    )
),
checked AS (
    SELECT *,
           CASE WHEN len(token) = 0 THEN 'blank'
                WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
                WHEN line_id IN (SELECT line_id FROM pairs WHERE NOT is_pair) THEN 'bad_pair'
                WHEN line_id IN (
                    SELECT line_id FROM pairs WHERE idx IS NULL OR idx NOT BETWEEN 0 AND 5674
                ) THEN 'bad_index'
                ELSE 'ok' END AS status
    FROM tokens
),
samples AS (SELECT line_id, dataset, site_id, label FROM checked WHERE status = 'ok')"""

VECTOR_CTES = """
arrived AS (SELECT DISTINCT ON (vector_id) * FROM patient_vectors),
entries AS (
    SELECT vector_id, entry.idx AS idx, entry.value AS value
    FROM (SELECT vector_id, unnest(features) AS entry FROM arrived)
),
vectors AS (
    SELECT * EXCLUDE (features) FROM arrived
    WHERE features IS NOT NULL AND vector_id NOT IN (
        SELECT vector_id FROM entries
        WHERE NOT coalesce(idx BETWEEN 0 AND 5674 AND isfinite(value), false)
    )
),
verdicts AS (SELECT DISTINCT * FROM physician_feedback WHERE label IN (0, 1)),
last_verdicts AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY given_at DESC, feedback_id DESC) = 1
)"""

WEIGHT_CTES = """
weights AS (
    SELECT model_id, unnest(range(len(weights))) AS idx, unnest(weights) AS weight
    FROM stored_models
)"""


def build_scoring_ctes(samples_table: str, features_table: str, join_key: str) -> str:
    """Build CTEs for each sample's per-model margin and probability, and the ensemble mean."""
    return f"""{WEIGHT_CTES},
margins AS (
    SELECT {join_key}, model_id, fsum(weight * value) AS margin
    FROM {samples_table} JOIN {features_table} USING ({join_key}) JOIN weights USING (idx) GROUP BY ALL
),
member_scores AS (
    SELECT s.*, coalesce(margin, 0) AS z, 1 / (1 + exp(least(-z, 709))) AS probability
    FROM (SELECT *, unnest((SELECT list(model_id) FROM stored_models)) AS model_id FROM {samples_table}) s
    LEFT JOIN margins USING ({join_key}, model_id)
),
ensemble_scores AS (
    SELECT * EXCLUDE (model_id, z, probability), avg(probability) AS probability
    FROM member_scores GROUP BY ALL
)"""


SCORED_SAMPLE_CTES = (
    f"{SAMPLE_CTES}, {build_scoring_ctes('samples', 'pairs', 'line_id')}"
)
SCORED_VECTOR_CTES = (
    f"{VECTOR_CTES}, {build_scoring_ctes('vectors', 'entries', 'vector_id')}"
)
