"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, date_add, floor, lit, log2, sqrt, when

from cohortflow import schemas
from cohortflow.operators import roc, sketches
from cohortflow.queries import estimates, scoring, scoring_sql, statistics_sql
from cohortflow.queries.shared_sql import HISTORY_STUDY_CTES
from cohortflow.session import create_local_dataframe
from tests.compare import assert_rows, collect_rows, run_sql


def assert_within_rank_error(
    estimate: float, values: tuple, quantile: float, error: float
) -> None:
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def make_large_events_df(spark, code_expr):
    """Generate enough synthetic events to exceed the capacity of the sketches."""
    return spark.range(300_000).select(
        (col("id") % 100_003).alias("patient_id"),
        concat(lit("LAB"), code_expr.cast("string")).alias("event_id"),
        date_add(lit("3000-01-01"), (col("id") % 2).cast("int")).alias("event_date"),
        (col("id") * 7919 % 300_000).cast("double").alias("value"),
    )


def test_cohort_quantiles(spark, folder):
    sql = f"""
        WITH {HISTORY_STUDY_CTES}
        SELECT cohort, measure, list(amount) FROM (
            UNPIVOT records
            ON event_count AS events, encounter_count AS encounters, record_length AS length
            INTO NAME measure VALUE amount
        ) GROUP BY ALL
    """
    values = {row[:2]: row[2] for row in collect_rows(run_sql(folder, sql))}
    result = collect_rows(estimates.approx_cohort_quantiles(spark, folder))
    expected_keys = [(*key, pct) for key in values for pct in (25, 50, 75, 90, 99)]
    assert_rows([row[:3] for row in result], expected_keys)
    for cohort, measure, pct, patient_count, estimate in result:
        assert patient_count == len(values[cohort, measure])
        assert_within_rank_error(estimate, values[cohort, measure], pct / 100, 0.005)


def test_lab_quantiles(spark, folder):
    sql = f"""
        WITH {HISTORY_STUDY_CTES} SELECT cohort, event_id, list(value) FROM routed
        WHERE starts_with(event_id, 'LAB') AND isfinite(value) GROUP BY ALL
    """
    values = {row[:2]: row[2] for row in collect_rows(run_sql(folder, sql))}
    result = collect_rows(estimates.approx_lab_quantiles(spark, folder))
    assert_rows(
        [row[:3] for row in result],
        [(*key, len(group)) for key, group in values.items()],
    )
    for cohort, code, _, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.05, 0.5, 0.95)):
            assert_within_rank_error(estimate, values[cohort, code], probability, 0.01)


def test_lab_quantiles_for_high_frequency_code(spark):
    empty_outcomes_df = create_local_dataframe(spark, [], schemas.OUTCOMES.toDDL())
    (row,) = sketches.estimate_lab_quantiles(
        make_large_events_df(spark, lit(1)), empty_outcomes_df
    ).collect()
    assert row[3:] == pytest.approx((15_000, 150_000, 285_000), abs=301)


def test_distinct_counts_are_exact_below_sketch_capacity(spark, folder):
    sql = """
        SELECT event_id, count(*) AS a, count(DISTINCT patient_id) AS b,
               count(DISTINCT (patient_id, event_date)) FILTER (event_date IS NOT NULL) AS c
        FROM patient_events WHERE patient_id IS NOT NULL AND event_id IS NOT NULL GROUP BY ALL
    """
    assert_rows(
        estimates.approx_code_reach(spark, folder), collect_rows(run_sql(folder, sql))
    )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = make_large_events_df(spark, floor(log2(col("id") + 1)))
    result = collect_rows(sketches.estimate_code_distinct_counts(events_df.coalesce(1)))
    duplicated_result_df = sketches.estimate_code_distinct_counts(
        events_df.union(events_df).repartition(5)
    )
    assert_rows(
        duplicated_result_df,
        [(code, 2 * count, *distinct) for code, count, *distinct in result],
    )
    for _, count, patient_count, encounter_count in result:
        assert patient_count == pytest.approx(min(count, 100_003), rel=0.03)
        assert encounter_count == pytest.approx(count, rel=0.03)


def assert_frequent_codes(result: list[tuple], counts: list[tuple]) -> None:
    actual = {row[:2]: row[2:] for row in result}
    totals = {
        name: sum(row[2] for row in counts if row[0] == name)
        for name in ("alive", "dead")
    }
    assert len(actual) == len(result) and set(actual) <= {row[:2] for row in counts}
    for cohort, code, count in counts:
        if (cohort, code) in actual:
            assert count >= 0.004 * totals[cohort]
            expected_count = pytest.approx(count, abs=0.001 * totals[cohort])
            assert actual[cohort, code] == (expected_count, totals[cohort])
        else:
            assert count * 200 < totals[cohort]


def test_frequent_codes(spark, folder):
    counts = collect_rows(run_sql(folder, statistics_sql.CODE_FREQUENCIES))
    assert_frequent_codes(
        collect_rows(estimates.approx_frequent_codes(spark, folder)), counts
    )


def test_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    events_df = make_large_events_df(
        spark, when(bucket < 64, floor(sqrt(bucket))).otherwise(-col("id"))
    )
    counts = collect_rows(events_df.groupBy(lit("alive"), "event_id").count())
    empty_outcomes_df = create_local_dataframe(spark, [], schemas.OUTCOMES.toDDL())
    result = collect_rows(
        sketches.estimate_frequent_codes(events_df, empty_outcomes_df)
    )
    assert len(result) == 6
    assert_frequent_codes(result, counts)


def assert_downsampled_curve(downsampled: list[tuple], exact: list[tuple]) -> None:
    points, thresholds, fpr, tpr, aucs = zip(*sorted(downsampled))
    assert points == tuple(range(len(downsampled))) and 2 <= len(downsampled) <= 1001
    assert all(np.diff(thresholds) < 0) and thresholds[0] > 1
    assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1)
    expected_points = [row[1:4] for row in exact if row[1] in set(thresholds)]
    assert_rows([row[1:4] for row in downsampled if row[0]], expected_points)
    assert list(set(aucs)) == [pytest.approx(np.trapezoid(tpr, fpr))]
    assert aucs[0] == pytest.approx(exact[0][4], abs=0.001)


def test_downsampled_ensemble_roc_curve(spark, folder):
    exact = collect_rows(run_sql(folder, scoring_sql.ENSEMBLE_CURVE))
    downsampled = collect_rows(scoring.approx_roc_curve(spark, folder))
    if exact[0][4] is None:
        assert not downsampled
    else:
        assert_downsampled_curve(downsampled, exact)


def test_downsampling_keeps_endpoints_of_large_tie_group(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 9000)
    scores = np.where(rng.random(9000) < 0.4, 0.5, rng.beta(2 + 3 * labels, 4))
    rows = list(zip(labels.tolist(), scores.tolist()))
    curve_df = roc.roc_curve(
        create_local_dataframe(spark, rows, "label int, probability double")
    )
    assert_downsampled_curve(
        collect_rows(roc.downsample_roc_curve(curve_df)), collect_rows(curve_df)
    )
