"""DuckDB SQL equivalents of the queries in :mod:`cohortflow.queries.scoring`."""

from cohortflow.queries.shared_sql import (
    HISTORY_STUDY_CTES,
    SCORED_SAMPLE_CTES,
    SCORED_VECTOR_CTES,
    VECTOR_CTES,
    WEIGHT_CTES,
    build_scoring_ctes,
)


def _build_roc_ctes(
    scores: str,
    curve_key: str,
    curve_keys_query: str = "SELECT DISTINCT curve FROM rounded",
) -> str:
    """Build CTEs for ROC points (from cumulative counts) and rank-based AUC per ``curve_key``."""
    return f"""
rounded AS (SELECT {curve_key} AS curve, label, round(probability, 9) AS score FROM {scores}),
tally AS (
    SELECT curve, score, count(*) FILTER (label = 1) AS hits, count(*) FILTER (label = 0) AS misses
    FROM rounded GROUP BY ALL
    UNION ALL
    SELECT *, NULL, 0, 0 FROM ({curve_keys_query})
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY curve ORDER BY score)
                  + (count(*) OVER (PARTITION BY curve, score) - 1) / 2 AS middle_rank
    FROM rounded
),
areas AS (
    SELECT curve, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(middle_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY curve
),
running AS (
    SELECT curve, row_number() OVER falling - 1 AS point, score AS threshold,
           (sum(hits) OVER falling)::BIGINT AS tp, (sum(misses) OVER falling)::BIGINT AS fp
    FROM tally WINDOW falling AS (PARTITION BY curve ORDER BY score DESC NULLS FIRST)
),
points AS (
    SELECT *, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
    FROM running LEFT JOIN areas USING (curve)
)"""


_TEST_MEMBER_SCORES = "member_scores WHERE dataset = 'testing'"
_TEST_ENSEMBLE_SCORES = "ensemble_scores WHERE dataset = 'testing'"
_LABELLED_ENSEMBLE_SCORES = "ensemble_scores JOIN last_verdicts USING (vector_id)"

MEMBER_PREDICTIONS = f"""
WITH {SCORED_VECTOR_CTES}
SELECT vector_id, model_id, probability, (probability > 0.5)::INTEGER AS predicted
FROM member_scores
"""

TESTING_PREDICTIONS = f"""
WITH {SCORED_SAMPLE_CTES}
SELECT line_id, label, probability, (probability > 0.5)::INTEGER AS predicted
FROM {_TEST_ENSEMBLE_SCORES}
"""

PATIENT_SCORES = f"""
WITH {HISTORY_STUDY_CTES},
living AS (
    SELECT patient_id, index_date, count(idx)::INTEGER AS n_features
    FROM records LEFT JOIN deployed USING (patient_id)
    WHERE cohort = 'alive' AND index_date IS NOT NULL GROUP BY ALL
),
{build_scoring_ctes("living", "deployed", "patient_id")}
SELECT *, (probability > 0.5)::INTEGER AS predicted FROM ensemble_scores
"""

RISK_EXPLANATIONS = f"""
WITH {VECTOR_CTES}, {WEIGHT_CTES},
mean_weights AS (SELECT idx, avg(weight) AS weight FROM weights GROUP BY idx),
totals AS (
    SELECT vector_id, idx, sum(value) AS value
    FROM vectors JOIN entries USING (vector_id) GROUP BY ALL
)
SELECT vector_id,
       row_number() OVER (
           PARTITION BY vector_id ORDER BY weight * value DESC, idx
       )::INTEGER AS place,
       idx::INTEGER AS idx, event_id, weight * value AS contribution
FROM totals JOIN mean_weights USING (idx) JOIN model_features USING (idx)
WHERE weight * value > 0
QUALIFY place <= 3
"""

MEMBER_CURVES = f"""
WITH {SCORED_SAMPLE_CTES}, {_build_roc_ctes(_TEST_MEMBER_SCORES, "model_id", "SELECT model_id FROM stored_models")}
SELECT curve AS model_id, point, threshold, fpr, tpr, auc FROM points
"""

ENSEMBLE_CURVE = f"""
WITH {SCORED_SAMPLE_CTES}, {_build_roc_ctes(_TEST_ENSEMBLE_SCORES, "0", "SELECT 0")}
SELECT point, threshold, fpr, tpr, auc FROM points
"""

AUC_BY_SITE = f"""
WITH {SCORED_SAMPLE_CTES}, {_build_roc_ctes(_TEST_MEMBER_SCORES, "struct_pack(model_id, site_id)")}
SELECT curve.model_id, curve.site_id, positives, negatives, auc FROM areas
"""

ENSEMBLE_VERSUS_MEMBERS = f"""
WITH {SCORED_SAMPLE_CTES},
opinions AS (
    SELECT model_id::VARCHAR AS scorer, label, probability FROM {_TEST_MEMBER_SCORES}
    UNION ALL
    SELECT 'ensemble', label, probability FROM {_TEST_ENSEMBLE_SCORES}
),
{_build_roc_ctes("opinions", "scorer")},
scorers AS (SELECT model_id::VARCHAR AS curve FROM stored_models UNION ALL SELECT 'ensemble')
SELECT curve AS scorer,
       count(*) FILTER (score > 0.5 AND label = 1) AS tp,
       count(*) FILTER (score > 0.5 AND label = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
       count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
       any_value(auc) AS auc
FROM scorers LEFT JOIN rounded USING (curve) LEFT JOIN areas USING (curve) GROUP BY curve
"""

LOG_LIKELIHOOD = f"""
WITH {SCORED_SAMPLE_CTES},
losses AS (
    SELECT model_id, dataset, count(*) AS n_lines,
           fsum(greatest(z, 0) - label * z + ln(1 + exp(-abs(z)))) AS nll
    FROM member_scores GROUP BY ALL
),
slopes AS (
    SELECT model_id, dataset, idx, fsum((probability - label) * value) AS slope
    FROM member_scores JOIN pairs USING (line_id) GROUP BY ALL
)
SELECT losses.*, sqrt(coalesce(sum(slope * slope), 0)) AS gradient_norm
FROM losses LEFT JOIN slopes USING (model_id, dataset) GROUP BY ALL
"""

OPERATING_THRESHOLDS = f"""
WITH {SCORED_SAMPLE_CTES}, {_build_roc_ctes(_TEST_ENSEMBLE_SCORES, "0", "SELECT 0")}
SELECT max_fpr_percent, threshold, tp, fp
FROM (SELECT *, unnest([1, 5, 10, 20]) AS max_fpr_percent FROM points)
WHERE 100 * fp <= max_fpr_percent * coalesce(negatives, 0)
QUALIFY point = max(point) OVER (PARTITION BY max_fpr_percent)
"""

RISK_CALIBRATION = f"""
WITH {SCORED_VECTOR_CTES}
SELECT least(floor(10 * score), 9)::INTEGER AS band, count(*) AS vectors,
       sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg(label) AS observed_rate
FROM (SELECT label, round(probability, 9) AS score FROM {_LABELLED_ENSEMBLE_SCORES}) GROUP BY band
"""

LIVE_CURVE = f"""
WITH {SCORED_VECTOR_CTES}, {_build_roc_ctes(_LABELLED_ENSEMBLE_SCORES, "0", "SELECT 0")}
SELECT point, threshold, fpr, tpr, auc FROM points
"""

LIVE_AUC_BY_SITE = f"""
WITH {SCORED_VECTOR_CTES}, {_build_roc_ctes(_LABELLED_ENSEMBLE_SCORES, "site_id")}
SELECT curve AS site_id, positives, negatives, auc FROM areas
"""

AUC_UNCERTAINTY = f"""
WITH {SCORED_SAMPLE_CTES},
opinions AS (
    SELECT line_id, label, model_id::VARCHAR AS scorer, round(probability, 9) AS score
    FROM {_TEST_MEMBER_SCORES}
    UNION ALL
    SELECT line_id, label, 'ensemble', round(probability, 9) FROM {_TEST_ENSEMBLE_SCORES}
),
placements AS (
    SELECT a.scorer, a.line_id, a.label,
           avg(0.5 + sign(a.score - b.score) * (a.label - 0.5)) AS placement
    FROM opinions a JOIN opinions b ON a.scorer = b.scorer AND a.label <> b.label GROUP BY ALL
),
by_label AS (
    SELECT a.scorer, a.label, avg(a.placement) AS area, var_samp(a.placement) / count(*) AS spread,
           avg(a.placement - e.placement) AS lead,
           var_samp(a.placement - e.placement) / count(*) AS lead_spread
    FROM placements a JOIN placements e ON a.line_id = e.line_id AND e.scorer = 'ensemble'
    GROUP BY ALL
),
figures AS (
    SELECT scorer, avg(area) AS auc, sqrt(sum(spread)) AS auc_se, avg(lead) AS difference,
           sqrt(sum(lead_spread)) AS difference_se
    FROM by_label GROUP BY scorer HAVING count(spread) = 2
)
SELECT * FROM (SELECT model_id::VARCHAR AS scorer FROM stored_models UNION ALL SELECT 'ensemble')
LEFT JOIN figures USING (scorer)
"""

DAILY_RISK = f"""
WITH {HISTORY_STUDY_CTES},
days AS (
    SELECT row_number() OVER (ORDER BY patient_id, index_date) AS day_id, * FROM (
        SELECT DISTINCT patient_id, event_date AS index_date,
               coalesce(outcome_date - event_date <= 30, false)::INTEGER AS label
        FROM routed
        WHERE event_date IS NOT NULL AND (cohort = 'alive' OR event_date <= outcome_date)
    )
),
known AS (
    SELECT day_id, idx, count(*) AS events, count(*) / divisor AS value
    FROM days JOIN patient_events e USING (patient_id) JOIN model_features USING (event_id)
    WHERE e.value IS NOT NULL AND index_date - event_date BETWEEN 0 AND 2000
    GROUP BY day_id, idx, divisor
),
{build_scoring_ctes("days", "known", "day_id")},
{_build_roc_ctes("ensemble_scores", "0")}
SELECT patient_id, index_date, label, coalesce(events, 0)::BIGINT AS events, probability,
       (SELECT auc FROM areas) AS auc
FROM ensemble_scores
LEFT JOIN (SELECT day_id, sum(events) AS events FROM known GROUP BY day_id) USING (day_id)
"""
