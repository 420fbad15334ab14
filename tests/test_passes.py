"""Test a single model's SGD pass over a segment against a dense reference, without Spark."""

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.learning.tasks.passes import pack_steps, run_sorted, run_steps

WIDTH, ETA, MU = 12, 0.1, 0.01


def make_random_steps(count: int, labelled_fraction: float) -> pa.Table:
    rng = np.random.default_rng(5)
    lengths = rng.integers(0, 6, count)
    unlabelled_mask = rng.random(count) >= labelled_fraction
    return pa.table(
        {
            "position": np.arange(count),
            "sample_id": np.arange(count) + 100,
            "label": pa.array(
                rng.integers(0, 2, count).astype(float), mask=unlabelled_mask
            ),
            "idx": [rng.integers(0, WIDTH, length) for length in lengths],
            "value": [rng.random(length) for length in lengths],
        }
    )


@pytest.mark.parametrize("labelled_share", [0, 0.02, 0.5, 1])
def test_predictions_reflect_exactly_the_preceding_updates(labelled_share):
    steps = make_random_steps(10_500, labelled_share)
    weights = np.linspace(-1, 1, WIDTH)
    n_seen = 3
    expected = []
    model = {"model_id": 7, "eta": ETA, "mu": MU, "n_seen": n_seen, "weights": weights}
    for step in steps.to_pylist():
        features = np.bincount(np.array(step["idx"], int), step["value"], WIDTH)
        probability = 1 / (1 + np.exp(-weights @ features))
        if step["label"] is None:
            expected.append((7, step["sample_id"], n_seen, probability))
        else:
            weights = (1 - 2 * ETA * MU) * weights + ETA * (
                step["label"] - probability
            ) * features
            n_seen += 1

    *predictions, trained_model = run_steps(model, steps[::-1], "l2").to_pylist()
    columns = ("model_id", "sample_id", "n_seen", "probability")
    np.testing.assert_allclose(
        [[row[name] for name in columns] for row in predictions], expected
    )
    np.testing.assert_allclose(trained_model["weights"], weights)
    assert trained_model["n_seen"] == n_seen
    assert all(row["weights"] is None for row in predictions)


def test_run_sorted_consumes_batches_lazily():
    steps = make_random_steps(1000, 0.5)
    consumed_batches = []
    table = steps.append_column("model_id", pa.array([7] * len(steps)))
    table = table.append_column("weights", pa.nulls(len(steps), pa.list_(pa.float64())))

    def iter_batches():
        for batch in table.to_batches(100):
            consumed_batches.append(batch)
            yield batch

    sgd_params = {"eta": ETA, "mu": MU, "n_features": WIDTH, "penalty": "l2"}
    output = run_sorted(pack_steps(iter_batches()), sgd_params)
    first_batch = next(output)
    assert len(consumed_batches) == 1
    model = sgd_params | {"model_id": 7, "n_seen": 0, "weights": np.zeros(WIDTH)}
    assert pa.Table.from_batches([first_batch, *output]) == run_steps(
        model, steps, "l2"
    )
