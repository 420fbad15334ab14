"""Test that train/test splits and bagging are correctly distributed and partition-independent."""

from collections import defaultdict
from itertools import combinations

import pytest

from cohortflow.operators.sampling import (
    compute_bagging_ratio,
    bagging_sample,
    train_test_split,
)
from cohortflow.queries import features
from tests import tables
from tests.compare import assert_binomial, assert_rows, collect_rows


def test_split_preserves_all_lines_and_holds_out_20_percent(spark, folder):
    lines = tables.read(folder, "sample_lines")
    result = collect_rows(features.train_test_split(spark, folder))
    assert_rows(
        [row[:2] for row in result], [(row["line_id"], row["line"]) for row in lines]
    )
    test_ids = {line_id for line_id, _, split in result if split == "testing"}
    assert_binomial(len(test_ids), len(lines), 0.2)
    for column in ("site_id", "dataset"):
        for value in {row[column] for row in lines}:
            group_ids = {row["line_id"] for row in lines if row[column] == value}
            assert_binomial(len(group_ids & test_ids), len(group_ids), 0.2)


@pytest.mark.parametrize(
    "query, chance",
    [(features.bagging_sample, 0.4), (features.bagging_sample_quantized, 0.6)],
)
def test_bags_contain_stripped_training_lines(spark, folder, query, chance):
    rows = [
        row
        for row in tables.read(folder, "sample_lines")
        if row["dataset"] == "training"
    ]
    lines = {row["line_id"]: row["line"].strip(" \t\n\v\f\r") for row in rows}
    bags = defaultdict(list)
    for model_id, line_id, line in collect_rows(query(spark, folder)):
        assert line == lines[line_id] and model_id in range(5)
        bags[model_id].append(line_id)
    for member in range(5):
        assert len(set(bags[member])) == len(bags[member])
        assert_binomial(len(bags[member]), len(lines), chance)


def test_bags_and_split_are_sampled_independently(spark):
    count = 200_000
    sampled = collect_rows(
        bagging_sample(train_test_split(spark.range(count), "id"), "id")
    )
    bags = [
        {key for model_id, key, _ in sampled if model_id == member}
        for member in range(5)
    ]
    for bag_a, bag_b in combinations(bags, 2):
        assert_binomial(len(bag_a & bag_b), count, 0.16)
        assert_binomial(len({key + 1 for key in bag_a} & bag_b), count, 0.16)
    assert_binomial(len(set.intersection(*bags)), count, 0.4**5)
    assert_binomial(
        sum(row[0] == 0 and row[2] == "testing" for row in sampled), count, 0.08
    )


@pytest.mark.parametrize("draw", [train_test_split, bagging_sample])
def test_sampling_depends_only_on_key_and_seed(spark, draw):
    df = spark.range(500, numPartitions=1)
    baseline = collect_rows(draw(df, "id"))
    assert_rows(draw(df.orderBy(-df.id).repartition(7), "id"), baseline)
    assert set(collect_rows(draw(df, "id", seed=1))) != set(baseline)


@pytest.mark.parametrize(
    "ratio, used", [(0.4, 0.4), (0.41, 0.6), (0.5, 0.6), (1.0, 1.0)]
)
def test_quantized_bagging_ratio_rounds_up(ratio, used):
    assert compute_bagging_ratio(5, ratio, quantize=True) == used


def test_rejects_invalid_sampling_parameters(spark):
    with pytest.raises(ValueError):
        train_test_split(spark.range(1), "id", test_fraction=1.5)
    with pytest.raises(ValueError):
        bagging_sample(spark.range(1), "id", n_models=0)
