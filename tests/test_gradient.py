"""Tests for full-batch gradient training against reference loops and Newton's method."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cohortflow import schemas
from cohortflow.learning import gradient
from cohortflow.learning.optimizer import minimise
from cohortflow.learning.selection import cross_validate
from cohortflow.learning.tasks.sums import answer_probes, pack_blocks, reduce_partition
from cohortflow.queries import training
from cohortflow.session import create_local_dataframe
from cohortflow.sources.parquet import load_models
from cohortflow.sources.warehouse import Warehouse
from tests import by_hand
from tests.compare import assert_rows, collect_rows
from tests.tables import N_FEATURES

SAMPLES_SCHEMA = f"key long, site long, label double, features {schemas.SPARSE_VECTOR}"


def objective(weights: np.ndarray, data: list[by_hand.Sample], mu: float) -> float:
    return by_hand.mean_loss(weights, data) + mu * weights @ weights


def fit_weights(spark, data: list[by_hand.Sample], mu: float) -> np.ndarray:
    return np.array(
        gradient.train_logistic(create_local_dataframe(spark, data, SAMPLES_SCHEMA), mu)
        .first()
        .weights
    )


def fit_weights_locally(data: list[by_hand.Sample], mu: float) -> np.ndarray:
    """Fit without Spark by calling the executor code directly, for cases that need many passes."""
    columns = {
        "label": [sample.label for sample in data],
        "members": [[0]] * len(data),
        "idx": [[idx for idx, _ in sample.pairs] for sample in data],
        "value": [[value for _, value in sample.pairs] for sample in data],
    }
    blocks = list(pack_blocks([pa.record_batch(columns)], 1, N_FEATURES))

    def run_pass(probes: dict) -> np.ndarray:
        (totals,) = reduce_partition(
            blocks, lambda part: answer_probes(part, probes, N_FEATURES)
        )
        return np.frombuffer(totals["total"][0].as_py())

    return gradient.run_optimizers([minimise(N_FEATURES, mu, 1e-6)], run_pass, 5000)[
        0
    ].weights


def add_unscaled_copies(data: list[by_hand.Sample], count: int) -> list[by_hand.Sample]:
    rng = random.Random(count)
    unscaled = []
    scales = [10 ** rng.uniform(1, 7) for _ in range(count)]
    for sample, scale in zip(rng.sample(data, count), scales):
        pairs = [(idx, value * scale) for idx, value in sample.pairs]
        unscaled.append(sample._replace(label=rng.choice([0.0, 1.0]), pairs=pairs))
    return data + unscaled


def test_gradient_descent_matches_reference_after_twenty_steps(spark, folder):
    data = by_hand.samples(folder, "training")
    weights = by_hand.gradient_descent(data, 20)
    loss = by_hand.mean_loss(weights, data)
    expected = [(idx, weight, loss) for idx, weight in enumerate(weights)]
    assert_rows(training.batch_gradient_descent(spark, folder), expected)


def test_tree_aggregation_over_many_partitions(spark, hostile, monkeypatch):
    monkeypatch.setattr("cohortflow.learning.blocks._FAN_IN", 3)
    samples_df = Warehouse(spark, hostile).samples("training").repartition(12)
    model = gradient.batch_gradient_descent(samples_df, steps=2).first()
    expected = by_hand.gradient_descent(by_hand.samples(hostile, "training"), 2)
    np.testing.assert_allclose(model.weights, expected, rtol=1e-10, atol=1e-12)


def test_converged_fit_reaches_the_optimum(spark, hostile, tmp_path):
    data = by_hand.samples(hostile, "training")
    result = sorted(
        collect_rows(
            training.train_logistic_converged(spark, hostile, f"{tmp_path}/fit")
        )
    )
    weights = np.array([row[1] for row in result])
    optimal_weights = by_hand.fit_newton(data, 0.0001)
    final_objective = objective(weights, data, 0.0001)
    assert final_objective <= objective(optimal_weights, data, 0.0001) * (1 + 1e-6)
    assert_rows({row[2:] for row in result}, [(final_objective, len(data))])
    assert not weights[optimal_weights == 0].any()
    assert load_models(spark, f"{tmp_path}/fit").first().weights == list(weights)


def test_converged_fit_without_samples(spark, empty):
    result = collect_rows(training.train_logistic_converged(spark, empty))
    assert {row[1:] for row in result} == {(0.0, None, 0)}


@pytest.mark.parametrize("unscaled", [12, 80])
def test_fit_converges_with_unscaled_samples(hostile, unscaled):
    data = add_unscaled_copies(by_hand.samples(hostile, "training"), unscaled)
    data += [data[-1]] * 50 + [data[-2]._replace(label=1 - data[-2].label)]
    optimum = objective(by_hand.fit_newton(data, 0.0001), data, 0.0001)
    assert objective(fit_weights_locally(data, 0.0001), data, 0.0001) <= optimum * (
        1 + 1e-6
    )


@pytest.mark.parametrize("size", [1e12, 1e300])
def test_extreme_feature_value_acts_as_constraint(size):
    data = [
        by_hand.Sample(n, 0, float(n % 3 == 0), [(n % 4, 1.0), (4, 0.5)])
        for n in range(40)
    ]
    extreme, baseline = (
        data + [by_hand.Sample(40, 0, 1.0, [(1, value)])] for value in (size, 1e9)
    )
    optimum = objective(by_hand.fit_newton(baseline, 0.01), baseline, 0.01)
    assert objective(fit_weights_locally(extreme, 0.01), extreme, 0.01) <= optimum * (
        1 + 1e-6
    )


def test_fit_and_cross_validation_meet_tolerances_with_many_unscaled_samples(spark):
    rng, data = random.Random(0), []
    for key in range(4000):
        pairs = [(idx, rng.random()) for idx in rng.sample(range(8), 3)]
        label = float(rng.random() < 0.2 + 0.5 * dict(pairs).get(7, 0))
        if key % 3:
            pairs[0] = (rng.choice([0, 1 + int(label)]), rng.uniform(490_000, 510_000))
        data.append(by_hand.Sample(key, 0, label, pairs))
    samples_df = create_local_dataframe(spark, data, SAMPLES_SCHEMA).coalesce(2)
    weights = np.array(
        gradient.train_logistic(samples_df, 0.0001, n_features=8).first().weights
    )
    optimum = objective(by_hand.fit_newton(data, 0.0001), data, 0.0001)
    assert objective(weights, data, 0.0001) <= optimum * (1 + 1e-6)

    for row in cross_validate(
        samples_df, "key", [0.001], folds=2, n_features=8
    ).collect():
        validation_data = data[row.fold :: 2]
        train_data = data[1 - row.fold :: 2]
        loss = by_hand.mean_loss(by_hand.fit_newton(train_data, 0.001), validation_data)
        assert row.log_loss == pytest.approx(loss, rel=1e-3)


def test_fit_raises_when_not_converged(spark, hostile):
    samples_df = Warehouse(spark, hostile).samples("training")
    with pytest.raises(gradient.ConvergenceError):
        gradient.fit_logistic_models(samples_df, lit([0]), [0.0001], max_passes=3)


def test_unregularized_fit_recovers_log_odds(spark):
    data = [by_hand.Sample(n, 0, float(n < 3), [(0, 1.0)]) for n in range(4)]
    assert fit_weights(spark, data, 0.0)[0] == pytest.approx(np.log(3), abs=5e-3)


def test_cross_validation(spark, hostile):
    data = by_hand.samples(hostile, "training")
    result = {
        row[:2]: row[2:]
        for row in collect_rows(training.cross_validate_model(spark, hostile))
    }
    assert sorted(result) == list(product((0.0001, 0.001, 0.01), range(5)))
    for (mu, fold), actual in result.items():
        validation_data = [sample for sample in data if sample.key % 5 == fold]
        train_data = [sample for sample in data if sample.key % 5 != fold]
        loss = by_hand.mean_loss(by_hand.fit_newton(train_data, mu), validation_data)
        assert actual == (
            len(train_data),
            len(validation_data),
            pytest.approx(loss, rel=1e-3),
        )


def test_cross_validation_without_samples(spark, empty):
    expected = [
        (*pair, 0, 0, None) for pair in product((0.0001, 0.001, 0.01), range(5))
    ]
    assert_rows(training.cross_validate_model(spark, empty), expected)


def make_partly_unscaled_samples(
    count: int, every: int, width: int
) -> list[by_hand.Sample]:
    """Generate synthetic samples, where one in ``every`` has all its values multiplied by 1e6."""
    rng, data = random.Random(0), []
    for key in range(count):
        scale = 1e6 if key % every == 0 else 1.0
        pairs = [(idx, scale * rng.random()) for idx in rng.sample(range(width), 8)]
        probability = 0.2 + 0.08 * sum(idx % 2 for idx, _ in pairs)
        data.append(by_hand.Sample(key, 0, float(rng.random() < probability), pairs))
    return data


def test_fit_converges_quickly_with_fully_unscaled_samples(spark):
    data = make_partly_unscaled_samples(3000, every=30, width=300)
    samples_df = create_local_dataframe(spark, data, SAMPLES_SCHEMA).coalesce(1)
    model = gradient.fit_logistic_models(
        samples_df, lit([0]), [0.0001], 300, max_passes=300
    ).first()
    optimum = objective(by_hand.fit_newton(data, 0.0001), data, 0.0001)
    assert objective(np.array(model.weights), data, 0.0001) <= optimum * (1 + 1e-6)


def test_fit_includes_outliers_beyond_tracking_limit(spark, monkeypatch):
    monkeypatch.setattr("cohortflow.learning.walls._MAX_HELD", 3)
    data = make_partly_unscaled_samples(200, every=40, width=12)
    data += data[:1] * 20
    samples_df = create_local_dataframe(spark, data, SAMPLES_SCHEMA).coalesce(1)
    model = gradient.train_logistic(samples_df, 0.01, n_features=12).first()
    optimum = objective(by_hand.fit_newton(data, 0.01), data, 0.01)
    assert objective(np.array(model.weights), data, 0.01) <= optimum * (1 + 1e-6)
