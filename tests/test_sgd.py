"""Test SGD training against plain Python reference implementations."""

import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from cohortflow import schemas, settings
from cohortflow.learning.averaging import train_averaged
from cohortflow.learning.relay import init_numbered_models, relay
from cohortflow.learning.selection import sweep_hyperparameters
from cohortflow.learning.sgd import (
    BaggingConfig,
    SgdConfig,
    continue_training,
    fit_sgd,
    shuffle_per_model,
    train_ensemble,
    train_sgd,
    train_sgd_by_group,
)
from cohortflow.learning.tasks.passes import pack_steps
from cohortflow.operators.sampling import bagging_sample
from cohortflow.queries import training
from cohortflow.session import create_local_dataframe
from cohortflow.sources.warehouse import Warehouse
from tests import by_hand, tables
from tests.compare import assert_binomial, assert_rows, collect_rows

SAMPLES_SCHEMA = f"key long, label double, features {schemas.SPARSE_VECTOR}"


def collect_weights_by_model(models) -> dict[int, np.ndarray]:
    return {row.model_id: np.array(row.weights) for row in models.collect()}


@pytest.mark.parametrize(
    "mu, penalty, expected",
    [
        (0.0, "l2", [0.25, -0.140604687, -0.382316718]),
        (0.0, "active_abs", [0.25, -0.140604687, -0.382316718]),
        (0.1, "active_abs", [0.25, -0.146854687, -0.408877186]),
        (0.1, "l2", [0.18225, -0.124014796, -0.320180624]),
    ],
)
def test_sgd_matches_hand_computed_weights(spark, mu, penalty, expected):
    rows = [
        (4, 1.0, []),
        (2, 0.0, [(1, 1.0), (2, 1.0)]),
        (1, 1.0, [(0, 1.0), (1, 0.5)]),
        (3, 0.0, [(2, 0.5)]),
    ]
    model = train_sgd(
        create_local_dataframe(spark, rows, SAMPLES_SCHEMA),
        ["key"],
        SgdConfig(0.5, mu, 3, penalty),
    ).first()
    assert (model.eta, model.mu, model.n_seen) == (0.5, mu, 4)
    assert model.weights == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "label, pairs",
    [(-1.0, []), (None, []), (1.0, [(3, 1.0)]), (1.0, [(-1, 1.0)]), (1.0, [(0, None)])],
)
def test_rejects_invalid_samples(spark, label, pairs):
    with pytest.raises(PythonException):
        train_sgd(
            create_local_dataframe(spark, [(1, label, pairs)], SAMPLES_SCHEMA),
            ["key"],
            SgdConfig(n_features=3),
        )


@pytest.mark.parametrize("settings", [{"eta": 0}, {"mu": -1}, {"penalty": "l1"}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SgdConfig(**settings)


def test_trains_single_pass_in_file_order(spark, any_scale):
    data = by_hand.samples(any_scale, "training")
    expected = [
        (idx, weight, len(data)) for idx, weight in enumerate(by_hand.sgd(data))
    ]
    assert_rows(training.train_model_job(spark, any_scale), expected)


@pytest.mark.parametrize(
    "query, train",
    [
        (training.train_sgd_by_site, by_hand.sgd),
        (training.train_sgd_active_penalty, by_hand.sgd_active_penalty),
    ],
)
def test_trains_one_model_per_site(spark, any_scale, query, train):
    data = by_hand.samples(any_scale, "training")
    expected = []
    for site in {sample.site for sample in data}:
        site_samples = [sample for sample in data if sample.site == site]
        weights = train(site_samples, 0.01, 0.001)
        seen_indices = {idx for sample in site_samples for idx, _ in sample.pairs}
        expected += [
            (site, idx, weights[idx], len(site_samples)) for idx in seen_indices
        ]
    assert_rows(query(spark, any_scale), expected)


def test_updates_deployed_models_from_latest_feedback(spark, any_scale):
    vectors = by_hand.vectors(any_scale)
    feedback_rows = by_hand.read_valid_feedback(any_scale)
    latest = {feedback["vector_id"]: feedback for feedback in feedback_rows}
    data = [
        by_hand.Sample(0, 0, feedback["label"], vectors[feedback["vector_id"]]["pairs"])
        for feedback in feedback_rows
        if feedback["vector_id"] in vectors
        and latest[feedback["vector_id"]] is feedback
    ]
    expected = [
        (model["model_id"], idx, weight, len(data))
        for model in tables.read(any_scale, "stored_models")
        for idx, weight in enumerate(
            by_hand.sgd(data, model["eta"], model["mu"], model["weights"])
        )
    ]
    assert_rows(training.update_models_from_feedback(spark, any_scale), expected)


def test_hyperparameter_sweep_matches_reference(spark, any_scale):
    train_data, test_data = (
        by_hand.samples(any_scale, split) for split in ("training", "testing")
    )
    expected = []
    for eta, mu in product((0.001, 0.01, 0.1), (0.0, 0.001, 0.01)):
        weights = by_hand.sgd(train_data, eta, mu)
        auc = by_hand.auc(by_hand.compute_ensemble_scores([weights], test_data))
        expected.append((eta, mu, np.linalg.norm(weights), auc))
    assert_rows(training.sweep_hyperparameters(spark, any_scale), expected)


def test_each_member_trains_on_exactly_its_bag(spark, any_scale):
    samples = Warehouse(spark, any_scale).samples("training")
    bags = bagging_sample(samples, "line_id")
    shuffled = shuffle_per_model(
        bags, "line_id", array(col("model_id").cast("long")), 6505
    ).toPandas()
    samples_by_key = {
        sample.key: sample for sample in by_hand.samples(any_scale, "training")
    }
    weights_by_model = collect_weights_by_model(train_ensemble(samples, "line_id"))
    assert sorted(weights_by_model) == [0, 1, 2, 3, 4]
    for model_id, weights in weights_by_model.items():
        bag = shuffled[shuffled.model_id == model_id].sort_values("turn")
        expected = by_hand.sgd([samples_by_key[key] for key in bag.line_id])
        np.testing.assert_allclose(weights, expected, rtol=1e-10, atol=1e-12)


def test_segment_count_depends_on_max_samples_per_model(spark, configure):
    configure(settings.SEGMENT_ROWS.key, 10)
    samples = create_local_dataframe(
        spark, [(key, 1.0, [(0, 1.0)]) for key in range(200)], SAMPLES_SCHEMA
    )
    site = array(floor(col("key") / 20))
    segments = list(relay(samples, site, ["key"], sgd=SgdConfig(n_features=1)))
    assert [
        [row.n_seen for row in segment.models.collect()] for segment in segments
    ] == [[10] * 10, [20] * 10]


def test_supports_string_group_keys(spark):
    rows = [
        (1, 1.0, [(0, 1.0)], "west"),
        (2, 0.0, [(0, 1.0)], "east"),
        (3, 1.0, [], None),
    ]
    samples = create_local_dataframe(spark, rows, f"{SAMPLES_SCHEMA}, ward string")
    models = train_sgd_by_group(
        samples, "ward", ["key"], SgdConfig(eta=1, n_features=1)
    )
    expected = [(0, "east", [-0.5]), (1, "west", [0.5])]
    assert_rows(models.select("model_id", "ward", "weights"), expected)


def test_samples_are_shuffled_independently_per_member(spark, hostile):
    shuffled = shuffle_per_model(
        spark.range(10_000), "id", lit(list(range(30))), 6505
    ).toArrow()
    sort_keys = shuffled["turn"].to_numpy().reshape(10_000, 30).T
    assert np.abs(np.corrcoef(sort_keys) - np.eye(30)).max() < 0.05
    samples = Warehouse(spark, hostile).samples("training")
    weights_by_model = collect_weights_by_model(
        train_ensemble(samples, "line_id", BaggingConfig(members=2, ratio=1.0))
    )
    assert not np.allclose(weights_by_model[0], weights_by_model[1])


def test_empty_bag_produces_zero_weight_model(spark, hostile):
    samples = Warehouse(spark, hostile).samples("training")
    weights_by_model = collect_weights_by_model(
        train_ensemble(samples, "line_id", BaggingConfig(members=3, ratio=0.0))
    )
    assert len(weights_by_model) == 3 and not any(
        weights.any() for weights in weights_by_model.values()
    )


def test_ensemble_job_is_deterministic_with_distinct_members(spark, typical, configure):
    first_run = collect_rows(training.train_ensemble_job(spark, typical))
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    assert_rows(training.train_ensemble_job(spark, typical), first_run)
    n_seen_by_model = {model_id: n_seen for model_id, _, _, n_seen in first_run}
    assert len(first_run) == 5 * tables.N_FEATURES
    for n_seen in n_seen_by_model.values():
        assert_binomial(n_seen, len(by_hand.samples(typical, "training")), 0.4)
    assert (
        len(
            {
                sum(row[2] for row in first_run if row[0] == model_id)
                for model_id in n_seen_by_model
            }
        )
        == 5
    )


def test_ensemble_sweep_agrees_with_independent_bagging(spark, typical):
    train_data, test_data = (
        by_hand.samples(typical, split) for split in ("training", "testing")
    )
    rng = random.Random(0)

    def train_member(ratio: float) -> np.ndarray:
        bag = [sample for sample in train_data if rng.random() < ratio]
        return by_hand.sgd(rng.sample(bag, len(bag)))

    model_pools = {
        ratio: [train_member(ratio) for _ in range(40)] for ratio in (0.2, 0.4, 0.8)
    }
    result = collect_rows(training.sweep_ensemble_settings(spark, typical))
    assert sorted(row[:2] for row in result) == list(product((3, 5, 10), model_pools))
    for n_members, ratio, n_seen, auc in result:
        assert_binomial(n_seen, n_members * len(train_data), ratio)
        ensembles = [rng.sample(model_pools[ratio], n_members) for _ in range(12)]
        reference_aucs = [
            by_hand.auc(by_hand.compute_ensemble_scores(ensemble, test_data))
            for ensemble in ensembles
        ]
        assert abs(auc - np.mean(reference_aucs)) <= 0.005 + 5 * np.std(reference_aucs)


def test_ensemble_sweep_handles_empty_input(spark, empty):
    expected = [(*params, 0, None) for params in product((3, 5, 10), (0.2, 0.4, 0.8))]
    assert_rows(training.sweep_ensemble_settings(spark, empty), expected)


@pytest.mark.parametrize("shards", [8, 32])
def test_shard_averaging_reaches_sequential_sgd_loss(spark, typical, shards):
    train_data = by_hand.samples(typical, "training")
    samples = Warehouse(spark, typical).samples("training")
    (model,) = train_averaged(samples, "line_id", shards=shards).collect()
    assert model.n_seen == len(train_data)
    # Exclude unscaled samples: a single one dominates the mean loss and would only reward small weights.
    test_data = by_hand.samples(typical, "testing")
    test_data = [
        sample for sample in test_data if all(value <= 1 for _, value in sample.pairs)
    ]
    for eval_data in (train_data, test_data):
        sequential_loss = by_hand.mean_loss(by_hand.sgd(train_data), eval_data)
        assert (
            by_hand.mean_loss(np.array(model.weights), eval_data)
            <= 1.02 * sequential_loss
        )


def test_sharded_ensemble_preserves_bags_and_reaches_sequential_sgd_loss(
    spark, typical
):
    samples_by_key = {
        sample.key: sample for sample in by_hand.samples(typical, "training")
    }
    bags = bagging_sample(
        Warehouse(spark, typical).samples("training"), "line_id"
    ).toPandas()
    result = (
        training.train_sharded_ensemble(spark, typical).toPandas().sort_values("idx")
    )
    for model_id in range(5):
        bag = [samples_by_key[key] for key in bags[bags.model_id == model_id].line_id]
        model_rows = result[result.model_id == model_id]
        assert set(model_rows.n_seen) == {len(bag)}
        sequential_loss = by_hand.mean_loss(by_hand.sgd(bag), bag)
        assert (
            by_hand.mean_loss(model_rows.weight.to_numpy(), bag)
            <= 1.005 * sequential_loss
            < np.log(2)
        )


def test_shard_averaging_maintains_auc_with_unscaled_samples(spark, hostile):
    train_data, test_data = (
        by_hand.samples(hostile, split) for split in ("training", "testing")
    )
    model = train_averaged(
        Warehouse(spark, hostile).samples("training"), "line_id", shards=4
    )
    averaged_auc, sequential_auc = (
        by_hand.auc(by_hand.compute_ensemble_scores([weights], test_data))
        for weights in (np.array(model.first().weights), by_hand.sgd(train_data))
    )
    assert averaged_auc > sequential_auc - 0.03


def test_averaged_model_has_one_row_per_feature(spark, folder):
    result = collect_rows(training.train_sgd_averaged(spark, folder))
    assert sorted(row[0] for row in result) == list(range(tables.N_FEATURES))
    assert {row[2] for row in result} == {len(by_hand.samples(folder, "training"))}
    assert any(row[1] for row in result) == bool(result[0][2])


def test_handles_indices_beyond_16_bits_and_null_features(spark):
    rows = [(1, 1.0, [(40_000, 1.0), (70_000, 0.5)]), (2, 0.0, None)]
    model = train_sgd(
        create_local_dataframe(spark, rows, SAMPLES_SCHEMA),
        ["key"],
        SgdConfig(1, 0, 70_001),
    ).first()
    nonzero_weights = {
        idx: weight for idx, weight in enumerate(model.weights) if weight
    }
    assert (model.n_seen, nonzero_weights) == (2, {40_000: 0.5, 70_000: 0.25})


@pytest.fixture
def segment_files(configure, monkeypatch, tmp_path):
    """Use 400-sample training segments and return a function that lists their Parquet files."""
    configure(settings.SEGMENT_ROWS.key, 400)
    monkeypatch.setattr(
        "cohortflow.operators.ordering.scratch_path", lambda _: f"{tmp_path}/all"
    )
    return lambda: list(tmp_path.glob("all/segment=*/*.parquet"))


def make_random_samples(count: int) -> list[by_hand.Sample]:
    rng = random.Random(1)
    rows = [
        [(idx, rng.random()) for idx in rng.sample(range(5000), 40)]
        for _ in range(count)
    ]
    return [
        by_hand.Sample(key, key % 2, float(key % 3 == 0), row)
        for key, row in enumerate(rows)
    ]


def make_samples_df(spark, data: list[by_hand.Sample]):
    return create_local_dataframe(
        spark,
        [(sample.key, sample.label, sample.pairs) for sample in data],
        SAMPLES_SCHEMA,
    )


def test_shared_samples_are_stored_once_for_all_models(spark, segment_files):
    data = make_random_samples(600)
    models = continue_training(
        make_samples_df(spark, data), ["key"], init_numbered_models(spark, 3)
    )
    actual = list(collect_weights_by_model(models).values())
    np.testing.assert_allclose(actual, [by_hand.sgd(data)] * 3, rtol=1e-10, atol=1e-12)
    assert sum(pq.read_metadata(path).num_rows for path in segment_files()) == len(data)


def test_sweep_stores_samples_once_for_all_hyperparameters(spark, segment_files):
    data = make_random_samples(600)
    curves = sweep_hyperparameters(
        make_samples_df(spark, data), make_samples_df(spark, data[:9]), ["key"]
    )
    param_grid = product((0.001, 0.01, 0.1), (0.0, 0.001, 0.01))
    expected = [
        (*params, np.linalg.norm(by_hand.sgd(data, *params))) for params in param_grid
    ]
    assert_rows(curves.select("eta", "mu", "weight_norm").distinct(), expected)
    assert sum(pq.read_metadata(path).num_rows for path in segment_files()) == len(data)


def test_bags_use_far_less_storage_than_one_copy_per_member(
    spark, segment_files, tmp_path
):
    samples = make_samples_df(spark, make_random_samples(600)).coalesce(1)
    models = train_ensemble(samples, "key", BaggingConfig(members=12, ratio=1.0))
    assert [row.n_seen for row in models.collect()] == [600] * 12
    samples.write.parquet(f"{tmp_path}/once")
    single_copy_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("once/*.parquet")
    )
    assert (
        0 < sum(path.stat().st_size for path in segment_files()) < 4 * single_copy_bytes
    )


def test_site_models_predict_and_train_across_packed_segments(spark, segment_files):
    data = make_random_samples(1000)
    key = col("key")
    samples = make_samples_df(spark, data).withColumn(
        "label", when(key % 99 > 0, col("label"))
    )
    segments = list(relay(samples, array(key % 2), ["key"], sample_id=key))
    expected = []
    for unlabeled in data[::99]:
        prior_samples = [
            sample
            for sample in data[unlabeled.site : unlabeled.key : 2]
            if sample.key % 99
        ]
        margin = sum(
            by_hand.sgd(prior_samples)[[*dict(unlabeled.pairs)]]
            * [*dict(unlabeled.pairs).values()]
        )
        expected.append(
            (
                unlabeled.key,
                unlabeled.site,
                len(prior_samples),
                1 / (1 + np.exp(-margin)),
            )
        )
    first, second = (segment.predictions for segment in segments)
    assert_rows(first.union(second), expected)
    assert pq.read_schema(segment_files()[0]).field("values").type == "binary"


def make_wide_samples_df(spark):
    """Build 600 samples with 1,000 features each (7 MB in a single partition)."""
    features = transform(
        sequence(lit(0), lit(999)),
        lambda idx: struct(idx.alias("idx"), (col("key") / 600).alias("value")),
    )
    keys = spark.range(600, numPartitions=1).toDF("key")
    return keys.withColumns({"label": col("key") % 2.0, "features": features})


def with_batch_size_limit(task):
    """Wrap ``task`` so that it raises on any input Arrow batch of 3 MB or more."""

    def check_batch_size(batch):
        if batch.nbytes >= 3_000_000:
            raise ValueError(f"Python was handed {batch.nbytes} bytes at once")
        return batch

    return lambda batches: task(map(check_batch_size, batches))


@pytest.fixture
def no_batch_size(spark, configure):
    """Unset the Arrow batch size config for this test, since the text operators leave it set."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure(key, spark.conf.get(key))
    spark.conf.unset(key)


@pytest.fixture
def small_packing(configure, monkeypatch, no_batch_size):
    """Use 400-sample training segments and enforce the batch size limit when packing them."""
    configure(settings.SEGMENT_ROWS.key, 400)
    monkeypatch.setattr(
        "cohortflow.learning.relay.pack_steps", with_batch_size_limit(pack_steps)
    )


@pytest.mark.parametrize("kind", ["shared", "grouped", "drawn", "bagged"])
def test_wide_samples_are_packed_in_small_batches(spark, small_packing, kind):
    key = col("key")
    samples = make_wide_samples_df(spark).withColumns(
        {"site": floor(key / 500), "turn": key / 600}
    )
    trainers = {
        "shared": lambda: train_sgd(samples, ["key"]),
        "grouped": lambda: train_sgd_by_group(samples, "site", ["key"]),
        "drawn": lambda: fit_sgd(samples, lit([0]), ["turn"], drawn_order=True),
        "bagged": lambda: train_ensemble(
            samples, "key", BaggingConfig(members=1, ratio=1.0)
        ),
    }
    assert sum(model.n_seen for model in trainers[kind]().collect()) == 600


def test_sweep_scores_wide_samples_in_small_batches(spark, no_batch_size):
    samples = make_wide_samples_df(spark)
    test_samples = samples.mapInArrow(with_batch_size_limit(iter), samples.schema)
    curves = sweep_hyperparameters(
        make_samples_df(spark, make_random_samples(9)), test_samples, ["key"]
    )
    assert curves.where("point = 0 AND auc IS NOT NULL").count() == 9
