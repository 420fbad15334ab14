"""DuckDB SQL equivalents of :mod:`cohortflow.queries.features`, excluding random sampling."""

from cohortflow.queries.cohorts_sql import PATIENT_LABELS
from cohortflow.queries.shared_sql import (
    DELIVERY_STUDY_CTES,
    HISTORY_STUDY_CTES,
    build_study_ctes,
)

DELIVERED_SAMPLE_LINES = f"WITH {DELIVERY_STUDY_CTES} SELECT * FROM sample_text"

INDEX_DATES = (
    f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, label, index_date FROM records"
)

ALIGNED_EVENTS = (
    f"WITH {HISTORY_STUDY_CTES} SELECT * EXCLUDE (index_date, event_date) FROM aligned"
)

OBSERVED_EVENTS = (
    f"WITH {HISTORY_STUDY_CTES} SELECT * EXCLUDE (index_date, event_date) FROM observed"
)

EVENTS_WITH_VALUES = "SELECT * FROM patient_events WHERE value IS NOT NULL"

COUNT_FEATURES = (
    f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, event_id, feature_value FROM counts"
)

VOCABULARY = f"WITH {HISTORY_STUDY_CTES} SELECT * FROM vocabulary"

DEPLOYED_FEATURE_MAXIMA = f"""
WITH {HISTORY_STUDY_CTES} SELECT idx, max(feature_value) AS divisor FROM deployed GROUP BY idx
"""

INDEXED_COUNTS = (
    f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, idx, feature_value FROM scaled"
)

SCALED_FEATURES = f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, idx, value FROM scaled"

DEPLOYED_FEATURES = (
    f"WITH {HISTORY_STUDY_CTES} SELECT patient_id, idx, value FROM deployed"
)

RESCALED_DEPLOYED_FEATURES = f"""
WITH {HISTORY_STUDY_CTES}
SELECT patient_id, idx, feature_value / max(feature_value) OVER (PARTITION BY idx) AS value
FROM deployed
"""

DEPLOYED_VECTORS = f"""
WITH {HISTORY_STUDY_CTES}
SELECT patient_id, list(struct_pack(idx, value) ORDER BY idx) AS features
FROM deployed GROUP BY patient_id
"""

LABELLED_DEPLOYED_VECTORS = f"""
SELECT DISTINCT patient_id, label, features
FROM ({DEPLOYED_VECTORS}) JOIN ({PATIENT_LABELS}) USING (patient_id)
"""

LABELLED_VECTORS = f"""
WITH {HISTORY_STUDY_CTES}
SELECT patient_id, label, list(struct_pack(idx, value) ORDER BY idx) AS features
FROM scaled GROUP BY patient_id, label
"""

UNCUT_SAMPLE_LINES = f"""
WITH {build_study_ctes("patient_events", "mortality", window="<= 2000")} SELECT * FROM sample_text
"""
