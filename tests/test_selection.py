"""Test the jobs that train models to convergence against Newton's method on dense matrices."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortflow.queries import features_sql, training
from cohortflow.sources.parquet import load_models, load_vocabulary
from tests import by_hand
from tests.compare import assert_binomial, assert_rows, collect_rows, run_sql
from tests.test_gradient import objective


def assert_optimal(
    weights, reported_objective: float, samples: list[by_hand.Sample], mu: float
) -> None:
    assert reported_objective == pytest.approx(
        objective(np.array(weights), samples, mu), rel=1e-9
    )
    assert reported_objective <= objective(
        by_hand.fit_newton(samples, mu), samples, mu
    ) * (1 + 1e-6)


def test_refits_with_best_penalty_on_train_and_test_sets(spark, hostile, tmp_path):
    train_set, test_set = (
        by_hand.samples(hostile, split) for split in ("training", "testing")
    )
    result = training.select_penalty_job(spark, hostile, str(tmp_path))
    *candidates, final_model = sorted(result.collect())
    assert [row.mu for row in candidates] == [0.00001, 0.0001, 0.001, 0.01]
    for row in candidates:
        assert_optimal(row.weights, row.objective, train_set, row.mu)
        expected_auc = by_hand.auc(
            by_hand.compute_ensemble_scores([np.array(row.weights)], test_set)
        )
        assert (row.n_seen, row.auc) == (len(train_set), pytest.approx(expected_auc))
    _, best_mu = max((row.auc, row.mu) for row in candidates)
    assert (final_model.model_id, final_model.mu, final_model.auc) == (4, best_mu, None)
    assert_optimal(
        final_model.weights, final_model.objective, train_set + test_set, best_mu
    )

    (saved,) = load_models(spark, f"{tmp_path}/model").collect()
    assert (saved.mu, saved.n_seen, saved.weights) == (
        best_mu,
        len(train_set + test_set),
        final_model.weights,
    )
    assert set(pq.read_table(tmp_path / "roc")["model_id"].to_pylist()) == {0, 1, 2, 3}
    assert pq.read_table(tmp_path / "training.rejected").num_rows


def test_selects_largest_penalty_for_empty_input(spark, empty):
    result = training.select_penalty_job(spark, empty).drop("weights")
    expected_mus = [0.00001, 0.0001, 0.001, 0.01, 0.01]
    assert_rows(result, [(*pair, 0, None, None) for pair in enumerate(expected_mus)])


def test_ensemble_and_single_model_predictions_match_newton_reference(
    spark, hostile, tmp_path
):
    train_set, test_set = (
        by_hand.samples(hostile, split) for split in ("training", "testing")
    )
    result = training.ensemble_versus_single_job(
        spark, hostile, str(tmp_path)
    ).collect()
    rows_by_id = {row.line_id: row for row in result}
    expected_labels = sorted(
        (sample.key, sample.label) for sample in train_set + test_set
    )
    assert sorted((row.line_id, row.label) for row in result) == expected_labels
    assert all(rows_by_id[sample.key].members == [] for sample in test_set)
    bags = [
        [sample for sample in train_set if k in rows_by_id[sample.key].members]
        for k in range(5)
    ]
    for bag in bags:
        assert_binomial(len(bag), len(train_set), 0.4)

    for name, sample_sets in (("single", [train_set]), ("ensemble", bags)):
        optimal_weights = [
            by_hand.fit_newton(samples, 0.0001) for samples in sample_sets
        ]
        expected = by_hand.compute_ensemble_scores(
            optimal_weights, train_set + test_set
        )
        actual = [
            (s.label, rows_by_id[s.key][f"{name}_probability"])
            for s in train_set + test_set
        ]
        assert np.quantile(np.abs(np.subtract(actual, expected))[:, 1], 0.95) < 0.003
        assert result[0][f"{name}_auc"] == pytest.approx(
            by_hand.auc(actual[len(train_set) :])
        )
    assert [
        pq.read_table(tmp_path / name).num_rows for name in ("members", "single")
    ] == [5, 1]
    assert set(pq.read_table(tmp_path / "roc")["scorer"].to_pylist()) == {
        "single",
        "ensemble",
    }


def test_train_from_history_fits_one_weight_per_vocabulary_entry(
    spark, hostile, tmp_path
):
    result = (
        training.train_from_history_job(spark, hostile, str(tmp_path))
        .orderBy("idx")
        .collect()
    )
    vocabulary = collect_rows(run_sql(hostile, features_sql.VOCABULARY))
    assert_rows([row[:3] for row in result], vocabulary)
    assert_rows(load_vocabulary(spark, f"{tmp_path}/model_features"), vocabulary)
    vectors = collect_rows(run_sql(hostile, features_sql.LABELLED_VECTORS))
    samples = [
        by_hand.Sample(key, 0, label, features) for key, label, features in vectors
    ]
    weights = [row.weight for row in result]
    assert_optimal(weights, result[0].objective, samples, 0.0001)
    assert result[0].n_seen == len(samples)
    assert load_models(spark, f"{tmp_path}/models").first().weights == weights


@pytest.mark.parametrize(
    "query", [training.ensemble_versus_single_job, training.train_from_history_job]
)
def test_returns_no_rows_for_empty_input(spark, empty, query):
    assert query(spark, empty).collect() == []
