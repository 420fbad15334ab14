"""DuckDB SQL equivalents of :mod:`cohortflow.queries.merges`, using a full recompute."""

from cohortflow.queries.features_sql import COUNT_FEATURES
from cohortflow.queries.shared_sql import PARSED_DELIVERY_CTES, build_study_ctes

_COMBINED_CTES = f"""{PARSED_DELIVERY_CTES},
all_events AS (FROM patient_events UNION ALL BY NAME FROM delivered_events),
all_deaths AS (FROM mortality UNION ALL BY NAME FROM delivered_deaths)"""

MERGED_CODE_SUMMARY = f"""
WITH {_COMBINED_CTES}
SELECT patient_id, event_id, count(*) AS occurrences, max(event_date) AS last_date,
       CASE count(line_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS effect
FROM all_events WHERE patient_id IS NOT NULL AND event_id IS NOT NULL GROUP BY patient_id, event_id
"""

MERGED_REGISTER = f"""
WITH {_COMBINED_CTES}
SELECT patient_id, min(d.outcome_date) AS outcome_date,
       count(DISTINCT d.outcome_date) > 1 AS conflicting,
       CASE WHEN count(line_id) = count(*) THEN 'inserted'
            WHEN min(d.outcome_date) IS DISTINCT FROM min(d.outcome_date) FILTER (line_id IS NULL)
                THEN 'updated'
            ELSE 'unchanged' END AS effect
FROM all_deaths d WHERE patient_id IS NOT NULL GROUP BY patient_id
"""

CHANGED_COUNTS = f"""
WITH before AS ({COUNT_FEATURES}), {_COMBINED_CTES}, {build_study_ctes("all_events", "all_deaths")}
SELECT patient_id, event_id, coalesce(before.feature_value, 0) AS old_count,
       coalesce(counts.feature_value, 0) AS new_count
FROM before FULL JOIN counts USING (patient_id, event_id)
WHERE old_count <> new_count
"""
