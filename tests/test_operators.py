"""Unit tests for individual operators, using small inputs with known expected results."""

import math
import random
import struct
from datetime import date

import pytest
from hypothesis import given, settings as hypothesis_settings, strategies
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from cohortflow import schemas, settings
from cohortflow.functions.decimals import format_six_decimals
from cohortflow.operators import cohorts, roc, statistics
from cohortflow.operators.features import build_samples
from cohortflow.operators.scoring import Scorer, predict_label
from cohortflow.operators.timeline import StudyWindow
from cohortflow.session import create_local_dataframe
from cohortflow.sources.delimited import (
    conform_to_event_schema,
    read_stage,
    write_stage,
)
from cohortflow.sources.svmlight import (
    read_svmlight,
    with_svmlight_line,
    write_svmlight,
)
from tests import by_hand
from tests.compare import assert_rows, collect_rows

EVENTS_SCHEMA = "patient_id long, event_id string, event_date date, value double"
OUTCOMES_SCHEMA = "patient_id long, outcome_date date, label int"
SCORES_SCHEMA = "label int, probability double"
INDEX_DAY = date(2010, 1, 1)
DEATH_DAY = date(2010, 1, 31)


@pytest.mark.parametrize(
    "window, expected",
    [
        (StudyWindow(), {1: "0 0:0.500000", 2: "1 0:1.000000 1:1.000000"}),
        (
            StudyWindow(include_after_index=True),
            {
                1: "0 0:0.500000",
                2: "1 0:1.000000 1:1.000000 2:1.000000",
                3: "1 1:1.000000",
            },
        ),
        (StudyWindow(observation_days=0, prediction_days=0), {3: "1 0:1.000000"}),
    ],
)
def test_study_window_boundaries(spark, window, expected):
    events = [
        (1, "LAB1", INDEX_DAY, None),
        (1, "DIAG1", date(2004, 7, 11), 1.0),
        (1, "DIAG1", date(2004, 7, 10), 1.0),
        (2, "DIAG1", INDEX_DAY, 1.0),
        (2, "DIAG1", INDEX_DAY, 1.0),
        (2, "LAB1", date(2009, 12, 31), 0.0),
        (2, "DRUG1", date(2010, 1, 2), 1.0),
        (3, "DRUG1", DEATH_DAY, 1.0),
    ]
    outcomes = create_local_dataframe(
        spark, [(patient_id, DEATH_DAY, 1) for patient_id in (2, 3, 9)], OUTCOMES_SCHEMA
    )
    samples = build_samples(
        create_local_dataframe(spark, events, EVENTS_SCHEMA), outcomes, window
    )
    assert_rows(
        with_svmlight_line(samples).select("patient_id", "line"), expected.items()
    )


def test_median_record_length_is_interpolated(spark):
    visits = [
        (1, date(2009, 12, 26)),
        (1, INDEX_DAY),
        (2, date(2004, 3, 17)),
        (2, INDEX_DAY),
    ]
    events = create_local_dataframe(
        spark,
        [(patient_id, "LAB1", day, 1.0) for patient_id, day in visits],
        EVENTS_SCHEMA,
    )
    summary = statistics.summarize_record_lengths(
        events, create_local_dataframe(spark, [], OUTCOMES_SCHEMA)
    )
    assert_rows(summary, [("alive", 1061.0, 1061.0, 6, 2116)])


@pytest.mark.parametrize("register", [[], [1], [1, None], [None]])
def test_null_aware_alive_events_match_sql_not_in(spark, register):
    events = create_local_dataframe(
        spark, [(1,), (2,), (2,), (None,)], "patient_id long"
    )
    outcomes = create_local_dataframe(
        spark, [(patient_id,) for patient_id in register], "patient_id long"
    )
    not_in_sql = (
        "SELECT * FROM {events} WHERE patient_id NOT IN (SELECT * FROM {outcomes})"
    )
    expected = spark.sql(not_in_sql, events=events, outcomes=outcomes)
    assert_rows(
        cohorts.alive_events(events, outcomes, null_aware=True), collect_rows(expected)
    )


def test_conform_to_event_schema_maps_and_casts_columns(spark):
    rows = [("7", 12, "2710-04-03", 3), (" 8", None, "2710-4-3", None)]
    visits = create_local_dataframe(
        spark, rows, "subject string, code int, day string, value int"
    )
    column_mapping = {"patient_id": "subject", "event_id": "code", "event_date": "day"}
    events = conform_to_event_schema(visits, column_mapping)
    assert events.schema == schemas.EVENTS
    assert_rows(events, [(7, "12", None, date(2710, 4, 3), 3.0), (None,) * 5])
    with pytest.raises(ValueError):
        conform_to_event_schema(visits, {"patient": "subject"})


def test_stage_file_round_trips_edge_case_strings(spark, tmp_path):
    texts = [None, "", " padded ", "a,b", 'say "ah"', '"', "back\\slash", "#hash", "Ü"]
    df = create_local_dataframe(
        spark, [(text, 1) for text in texts], "text string, number int"
    )
    write_stage(df, str(tmp_path / "stage"))
    assert_rows(read_stage(spark, str(tmp_path / "stage"), df.schema), collect_rows(df))


def test_svmlight_round_trip(spark, tmp_path):
    rows = [
        (1.0, [(0, 0.5), (70_000, -2.25)]),
        (-1.0, []),
        (0.25, [(3, 0.0), (3, 1e9)]),
    ]
    samples = create_local_dataframe(
        spark, rows, f"label double, features {schemas.SPARSE_VECTOR}"
    )
    write_svmlight(samples, str(tmp_path / "samples"))
    assert_rows(read_svmlight(spark, str(tmp_path / "samples")), rows)


def test_format_six_decimals_matches_printf(spark):
    rng = random.Random(0)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(600)]
    values = [a / b for b in range(1, 700) for a in range(1, b + 1)]
    values += [
        (rng.randrange(10**digits) + 0.5) / 1e6
        for digits in range(16)
        for _ in range(500)
    ]
    values += [
        rng.uniform(-1, 1) * 10**power for power in range(-9, 25) for _ in range(200)
    ]
    values += [2.0**power for power in range(-30, 70)] + [
        -0.0,
        1e8,
        1e18,
        1.7976931348623157e308,
    ]
    values += filter(math.isfinite, random_doubles)
    df = create_local_dataframe(
        spark, [(value,) for value in values], "value double"
    ).repartition(4)
    formatted = collect_rows(df.withColumn("text", format_six_decimals(col("value"))))
    assert [(value, text) for value, text in formatted if text != f"{value:.6f}"] == []


def test_roc_with_tied_scores(spark):
    rows = [(1, 0.9), (1, 0.7), (0, 0.7), (0, 0.5), (1, 0.3), (0, 0.1)]
    scores = create_local_dataframe(spark, rows, SCORES_SCHEMA)
    threshold_counts = [
        (None, 0, 0),
        (0.9, 0, 1),
        (0.7, 1, 2),
        (0.5, 2, 2),
        (0.3, 2, 3),
        (0.1, 3, 3),
    ]
    expected = [
        (i, threshold, fp / 3, tp / 3, 13 / 18)
        for i, (threshold, fp, tp) in enumerate(threshold_counts)
    ]
    assert_rows(roc.roc_curve(scores), expected)
    assert [row.predicted for row in predict_label(scores).collect()] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    assert roc.roc_auc(scores).first().auc == pytest.approx(evaluator.evaluate(scores))


def test_roc_curve_handles_single_class_and_null_groups(spark):
    scores = create_local_dataframe(
        spark, [(1, 1.0, None), (0, 0.0, "b")], f"{SCORES_SCHEMA}, ward string"
    )
    expected = [
        (None, 0, None, None, 0.0, None),
        (None, 1, 1.0, None, 1.0, None),
        ("b", 0, None, 0.0, None, None),
        ("b", 1, 0.0, 1.0, None, None),
    ]
    assert_rows(roc.roc_curve(scores, ["ward"]), expected)


def test_threshold_is_null_when_top_score_exceeds_false_positive_budget(spark):
    scores = create_local_dataframe(
        spark, [(0, 0.9), (1, 0.9), (1, 0.8), (0, 0.1)], SCORES_SCHEMA
    )
    assert_rows(
        roc.find_operating_thresholds(scores, [49, 50]),
        [(49, None, 0, 0), (50, 0.8, 2, 1)],
    )


@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.tuples(strategies.integers(0, 1), strategies.integers(0, 4000))
    )
)
def test_auc_equals_fraction_of_concordant_pairs(spark, pairs):
    rows = [(label, raw_score / 4000) for label, raw_score in pairs]
    auc_df = roc.roc_auc(create_local_dataframe(spark, rows, SCORES_SCHEMA)).select(
        "auc"
    )
    assert_rows(auc_df, [(by_hand.auc(rows),)])


@pytest.mark.parametrize("limit", [0, 100])
def test_scorer_handles_extreme_empty_and_null_vectors(spark, configure, limit):
    configure(settings.BROADCAST_WEIGHTS.key, limit)
    models = create_local_dataframe(
        spark, [(4, 0.01, 0.0, 0, [8.0, -4.0])], schemas.MODELS
    )
    vectors = [
        [(0, 1e308), (1, 1e308)],
        [(1, 1e6)],
        [],
        None,
        [(0, 1.0), (1, 1.0), (1, 1.0)],
    ]
    schema = f"number int, features {schemas.SPARSE_VECTOR}"
    samples = create_local_dataframe(spark, list(enumerate(vectors)), schema)
    assert_rows(
        Scorer(models).ensemble_probability(samples),
        enumerate([1.0, 0.0, 0.5, None, 0.5]),
    )


@pytest.mark.parametrize("widths", [[], [1, 2]])
def test_scorer_rejects_missing_models_or_mismatched_dimensions(spark, widths):
    rows = [(n_features, 0.01, 0.0, 0, [0.0] * n_features) for n_features in widths]
    with pytest.raises(ValueError):
        Scorer(create_local_dataframe(spark, rows, schemas.MODELS))
