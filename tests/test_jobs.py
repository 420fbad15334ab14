"""End-to-end tests for batch job outputs and idempotency."""

import csv
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortflow import schemas
from cohortflow.cli import main
from cohortflow.learning.sgd import SgdConfig
from cohortflow.plans.evaluation import run_evaluate_ensemble, run_evaluate_models
from cohortflow.plans.features import (
    export_indexed_counts,
    fit_on_training_split,
    run_feature_etl,
)
from cohortflow.plans.prediction import run_mortality_prediction, run_vector_scoring
from cohortflow.plans.statistics import run_cohort_report, run_cohort_statistics
from cohortflow.plans.training import METHODS, run_train_ensemble, run_train_model
from cohortflow.queries import features, features_sql, files_sql, training
from cohortflow.queries.shared_sql import DELIVERY_STUDY_CTES
from cohortflow.sources.catalog import register_external_table
from cohortflow.sources.parquet import load_models, load_vocabulary
from cohortflow.sources.warehouse import Warehouse
from tests import by_hand, tables
from tests.compare import (
    assert_binomial,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    text_lines,
)


@pytest.fixture(scope="module")
def raw_files(spark, hostile) -> tuple[str, str]:
    return (
        Warehouse(spark, hostile).event_files(),
        Warehouse(spark, hostile).outcome_files(),
    )


@pytest.fixture
def sample_file(tmp_path) -> str:
    path = tmp_path / "samples.txt"
    path.write_text("1 0:1 1:0.5\n0 1:1 2:1\n-1 0:1\n0 2:0.5\n1 3:1\n1\n")
    return str(path)


def test_statistics_rerun_replaces_views(spark, raw_files, tmp_path):
    run_cohort_statistics(spark, *raw_files)
    contents = {"events": "1,LAB1,,2710-04-03,\n1,,,2710-04-06,\n2,X\n", "dead": "1\n"}
    for name, text in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "file.csv").write_text(text)
    run_cohort_statistics(spark, str(tmp_path / "events"), str(tmp_path / "dead"))
    expected = {
        "dead_event_counts": [(1, 1)],
        "dead_encounter_counts": [(1, 2)],
        "dead_record_lengths": [(1, 3)],
        "alive_event_counts": [(2, 1)],
        "alive_encounter_counts": [(2, 0)],
        "alive_record_lengths": [(2, None)],
        "alive_events": [(2, "X", None, None, None)],
        "mortality": [(1, None, None)],
    }
    for view, rows in expected.items():
        assert_rows(spark.sql(f"SELECT * FROM {view}"), rows)
    spark.sql("DROP TABLE events_text")
    assert (tmp_path / "events" / "file.csv").exists() and text_lines(raw_files[0])


def test_register_external_table_does_not_drop_managed_table(spark, raw_files):
    spark.range(3).write.saveAsTable("precious_text")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "precious", raw_files[0], schemas.EVENTS)
    assert spark.table("precious_text").count() == 3


def test_reports_are_queryable_with_sql(spark, raw_files):
    report = collect_rows(run_cohort_report(spark, *raw_files))
    for metric in ("event", "encounter"):
        metric_df = spark.sql(
            f"SELECT Mortality, Average_{metric}, Max_{metric}, Min_{metric} FROM {metric}_report"
        )
        assert_rows(metric_df, [row[1:] for row in report if row[0] == metric])


def test_feature_etl_builds_sample_lines_from_raw_files(spark, any_scale):
    samples_df = features.feature_etl_job(spark, any_scale)
    assert_matches_sql(
        samples_df.drop("split"), any_scale, features_sql.DELIVERED_SAMPLE_LINES
    )
    splits = [row.split for row in samples_df.collect()]
    assert set(splits) <= {"training", "testing"}
    assert_binomial(splits.count("testing"), len(splits), 0.2)


def test_feature_etl_rerun_writes_sorted_stages_without_duplicates(
    spark, hostile, raw_files, tmp_path, as_if_huge
):
    run_feature_etl(spark, *raw_files, str(tmp_path), seed=1)
    (tmp_path / "counts" / "_SUCCESS").unlink()
    (tmp_path / "counts" / "_temporary").mkdir()
    samples = sorted(collect_rows(run_feature_etl(spark, *raw_files, str(tmp_path))))

    select_events = "SELECT patient_id, event_id, value, label, time_difference FROM"
    stage_queries = {
        "alive_events": f"{select_events} aligned WHERE label = 0",
        "dead_events": f"{select_events} aligned WHERE label = 1",
        "filtered_events": f"{select_events} observed",
        "counts": "SELECT patient_id, event_id, feature_value FROM counts",
        "indexed_counts": "SELECT patient_id, idx, feature_value FROM scaled",
        "scaled_values": "SELECT patient_id, idx, value FROM scaled",
    }
    for stage, query in stage_queries.items():
        rows = collect_rows(
            run_sql(
                hostile, f"WITH {DELIVERY_STUDY_CTES} {query} ORDER BY 1, 2 NULLS FIRST"
            )
        )
        expected = [
            ["" if field is None else str(field) for field in row] for row in rows
        ]
        actual = list(csv.reader(text_lines(tmp_path / stage)))
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert sorted(actual) == sorted(expected)
    codes = collect_rows(
        run_sql(
            hostile, f"WITH {DELIVERY_STUDY_CTES} SELECT idx, event_id FROM vocabulary"
        )
    )
    assert text_lines(tmp_path / "vocabulary") == [
        f"{idx} {code}" for idx, code in sorted(codes)
    ]
    assert text_lines(tmp_path / "samples") == [line for _, line, _ in samples]
    for dataset in ("training", "testing"):
        assert text_lines(tmp_path / dataset) == [
            line for _, line, split in samples if split == dataset
        ]


def test_indexed_counts_are_sorted_across_files(spark, hostile, tmp_path, as_if_huge):
    export_indexed_counts(*Warehouse(spark, hostile).history, str(tmp_path / "counts"))
    expected = sorted(collect_rows(run_sql(hostile, files_sql.INDEXED_COUNT_LINES)))
    assert len(list((tmp_path / "counts").glob("part-*"))) > 1
    assert text_lines(tmp_path / "counts") == [line for _, line in expected]


def test_vocabulary_is_fitted_on_training_split_only(spark, any_scale):
    result = features.training_fitted_features(spark, any_scale).collect()
    counts = collect_rows(run_sql(any_scale, features_sql.COUNT_FEATURES))
    assert_rows(
        [(row.patient_id, row.event_id, row.feature_count) for row in result], counts
    )
    splits = {(row.patient_id, row.split) for row in result}
    assert len(splits) == len(dict(splits))
    assert_binomial(sum(split == "testing" for _, split in splits), len(splits), 0.2)

    max_counts = dict(
        sorted((r.event_id, r.feature_count) for r in result if r.split == "training")
    )
    code_to_idx = {
        code: idx for idx, code in enumerate(sorted(max_counts, key=str.encode))
    }
    for row in result:
        value = (
            row.feature_count / max_counts[row.event_id]
            if row.event_id in code_to_idx
            else None
        )
        assert (row.idx, row.value) == (code_to_idx.get(row.event_id), value)


def test_fitted_vocabulary_is_saved_for_scoring(spark, hostile, tmp_path):
    path = str(tmp_path / "vocabulary")
    fitted = (
        fit_on_training_split(*Warehouse(spark, hostile).history, path)
        .dropna()
        .collect()
    )
    expected = {
        (row.event_id, row.idx, round(row.feature_value / row.value)) for row in fitted
    }
    assert_rows(load_vocabulary(spark, path), expected)


@pytest.mark.parametrize("method", METHODS)
def test_trained_model_is_saved_and_evaluated(
    spark, sample_file, tmp_path, method, caplog
):
    model_path = str(tmp_path / "model")
    result_path = str(tmp_path / "roc")
    (model,) = run_train_model(
        spark, sample_file, model_path, SgdConfig(0.5, 0.1, 3), method
    ).collect()
    assert (model.mu, model.n_seen, len(model.weights)) == (0.1, 4, 3)
    assert load_models(spark, model_path).collect() == [model]

    curve_df = run_evaluate_models(spark, model_path, sample_file, result_path)
    assert_rows(curve_df, collect_rows(pq.read_table(result_path)))
    assert {row.auc for row in curve_df.collect()} == {1.0}
    expected_rejects = [
        ("samples.txt", "-1 0:1", "bad_label"),
        ("samples.txt", "1 3:1", "bad_index"),
    ]
    for path in (model_path, result_path):
        rejected_df = spark.read.parquet(f"{path}.rejected").select(
            "file_name", "line", "status"
        )
        assert_rows(rejected_df, expected_rejects)
        assert f"2 unusable sample lines are listed in {path}.rejected" in caplog.text


def test_ensemble_training_is_idempotent(spark, hostile, tmp_path):
    warehouse = Warehouse(spark, hostile)
    path = str(tmp_path / "models")
    training_files = warehouse.sample_files("training", in_order=True)
    first_run = collect_rows(run_train_ensemble(spark, training_files, path))
    run_train_ensemble(spark, training_files, path)
    Path(path, "_STARTED").write_text("a marker of some scheduler")
    assert len(first_run) == 5
    assert_rows(load_models(spark, path), first_run)

    curve_df = run_evaluate_ensemble(
        spark, path, warehouse.sample_files("testing"), f"{tmp_path}/roc"
    )
    member_weights = [np.array(model[-1]) for model in first_run]
    scores = by_hand.compute_ensemble_scores(
        member_weights, by_hand.samples(hostile, "testing")
    )
    assert curve_df.first().auc == pytest.approx(by_hand.auc(scores))


def test_pipeline_auc_matches_its_predictions(spark, any_scale):
    result = training.mortality_prediction_job(spark, any_scale).collect()
    samples = collect_rows(run_sql(any_scale, features_sql.LABELLED_VECTORS))
    assert_rows(
        [(row.patient_id, row.label) for row in result], [row[:2] for row in samples]
    )
    auc = by_hand.auc(
        [(row.label, row.probability) for row in result if row.split == "testing"]
    )
    assert_rows([(row.auc,) for row in result], [(auc,)] * len(result))


def test_pipeline_is_deterministic_and_close_to_reference_ensemble(
    spark, typical, tmp_path
):
    history = Warehouse(spark, typical).history
    first_run = collect_rows(run_mortality_prediction(*history, str(tmp_path)))
    assert_rows(run_mortality_prediction(*history, str(tmp_path)), first_run)
    splits = {patient_id: split for patient_id, _, split, _, _ in first_run}
    for dataset in ("training", "testing"):
        assert len(text_lines(tmp_path / dataset)) == list(splits.values()).count(
            dataset
        )
    n_features = len(text_lines(tmp_path / "vocabulary"))
    models = load_models(spark, f"{tmp_path}/models").collect()
    assert [len(model.weights) for model in models] == [n_features] * 5
    assert set(pq.read_table(tmp_path / "roc")["auc"].to_pylist()) == {first_run[0][-1]}

    vectors = collect_rows(run_sql(typical, features_sql.LABELLED_VECTORS))
    data = {
        key: by_hand.Sample(key, 0, label, pairs)
        for key, label, pairs in sorted(vectors)
    }
    rng, member_weights = random.Random(0), []
    for _ in range(30):
        bag = [
            s
            for s in data.values()
            if splits[s.key] == "training" and rng.random() < 0.4
        ]
        member_weights.append(by_hand.sgd(rng.sample(bag, len(bag))))
    expected = by_hand.compute_ensemble_scores(
        member_weights, [data[row[0]] for row in first_run]
    )
    assert (
        np.mean([abs(row[3] - score) for row, (_, score) in zip(first_run, expected)])
        < 0.015
    )


def test_invalid_vectors_are_reported_without_duplicates(spark, hostile, tmp_path):
    warehouse = Warehouse(spark, hostile)
    run_vector_scoring(warehouse.vectors, warehouse.models, str(tmp_path / "invalid"))
    report = spark.read.parquet(str(tmp_path / "invalid")).collect()
    input_ids = {row["vector_id"] for row in tables.read(hostile, "patient_vectors")}
    invalid_ids = input_ids - set(by_hand.vectors(hostile))
    assert sorted(row.vector_id for row in report) == sorted(invalid_ids)
    assert {row.reason for row in report} == {"no_features", "bad_index", "bad_value"}


def test_cli_commands_run_end_to_end(spark, hostile, raw_files, tmp_path, capsys):
    inputs = " ".join(raw_files)
    commands = {
        f"ingest {raw_files[0]} OUT/loaded": "bad_quoting",
        f"watch {raw_files[0]} OUT/landed": "part-00000",
        f"statistics {inputs}": "top_drug",
        f"report {inputs} --save OUT/report": "encounter",
        f"features {inputs} OUT/etl --observation-days 365 --test-fraction 0.5 --text-ids": "training",
        "train OUT/etl/training OUT/model --eta 0.1 --n-features 30": "0.1",
        "evaluate OUT/model OUT/etl/testing OUT/roc": "auc",
        "train-ensemble OUT/etl/training OUT/bag --members 2 --ratio 0.3 --quantize": "n_seen",
        "evaluate-ensemble OUT/bag OUT/etl/testing OUT/roc": "auc",
        f"predict-mortality {inputs} OUT/all --members 2": "auc",
        f"score {inputs} OUT/all/model_features OUT/all/models OUT/risk": "probability",
        f"backtest {inputs} OUT/all/model_features OUT/all/models OUT/back --text-ids": "auc",
        f"train-from-history {inputs} OUT/fit --l2 1": "objective",
        "select-penalty OUT/etl/training OUT/etl/testing OUT/best --mus 1,2": "objective",
        "compare-bagging OUT/etl/training OUT/etl/testing OUT/both --l2 1": "single_auc",
        f"query merge_death_notices {hostile} --state OUT/register": "conflicting",
    }
    for command, expected_output in commands.items():
        main(command.replace("OUT", str(tmp_path)).split())
        assert expected_output in capsys.readouterr().out
    weight_counts = [
        len(weights) for weights in pq.read_table(tmp_path / "bag")["weights"]
    ]
    assert weight_counts == [len(text_lines(tmp_path / "etl" / "vocabulary"))] * 2
    assert pq.read_table(tmp_path / "report").num_rows == 4


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("statistics HERE/nowhere HERE", "does not exist"),
        ("train HERE/nowhere HERE/model", "does not exist"),
        ("train HERE/samples.txt HERE", "not the output of a Spark job"),
        ("train HERE/samples.txt HERE/model --eta -1", "eta must be positive"),
        ("query top_codes HERE --state HERE/state", "keeps no state"),
    ],
)
def test_invalid_command_exits_with_error_message(
    spark, sample_file, tmp_path, command, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        main(command.replace("HERE", str(tmp_path)).split())
    assert [str(path) for path in tmp_path.iterdir()] == [sample_file]
