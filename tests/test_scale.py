"""Scalability tests for skew handling, broadcast size limits and physical plan efficiency."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cohortflow import settings
from cohortflow.operators import ordering
from cohortflow.operators.features import window_counts
from cohortflow.operators.joins import KeySet, lookup_join, measure_size_bytes
from cohortflow.operators.ordering import (
    add_row_numbers,
    iter_ordered_segments,
    sort_rows,
)
from cohortflow.operators.scoring import Scorer, predict_label
from cohortflow.operators.statistics import get_top_codes
from cohortflow.queries import features, files, scoring, statistics
from cohortflow.session import create_local_dataframe
from cohortflow.sources.catalog import register_views
from cohortflow.sources.store import Table, TableStore
from cohortflow.sources.text import read_numbered_lines
from cohortflow.sources.warehouse import Warehouse
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(rows: DataFrame) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def max_partition_fraction(rows: DataFrame) -> float:
    sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key: int | None, count: int = 16_000) -> DataFrame:
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    return spark.range(count, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    facts = make_skewed_df(spark, 7, 1000).union(make_skewed_df(spark, None, 1000))
    rows = [(7, "a"), (7, "a"), (7, "b"), (9, "c"), (None, "d"), (-1, "e")]
    rows += [(key, "many") for key in (11, None) for _ in range(200)] + [
        (7, "many")
    ] * 20
    lookup = create_local_dataframe(spark, rows, "key long, name string")
    assert_rows(
        lookup_join(facts, lookup, "key", how),
        collect_rows(facts.join(lookup, "key", how)),
    )


@pytest.mark.parametrize("hot", [7, None])
def test_join_balances_partitions_with_skewed_facts(spark, as_if_huge, configure, hot):
    configure("spark.sql.shuffle.partitions", 16)
    lookup = spark.range(1000).select(col("id").alias("key"), "id")
    assert (
        max_partition_fraction(
            lookup_join(make_skewed_df(spark, hot), lookup, "key", "left")
        )
        < 0.15
    )


def test_join_balances_partitions_with_skewed_lookup(spark, as_if_huge, configure):
    configure("spark.sql.shuffle.partitions", 16)
    facts = spark.range(1000).select(col("id").alias("key"), "id")
    assert (
        max_partition_fraction(
            lookup_join(facts, make_skewed_df(spark, 7), "key", "left")
        )
        < 0.15
    )


def test_sort_balances_partitions_with_skewed_key(spark, as_if_huge, configure):
    configure("spark.sql.shuffle.partitions", 16)
    sorted_df = sort_rows(make_skewed_df(spark, 7), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    keys, partition_ids = zip(*sorted_df.collect())
    assert list(keys) == sorted(keys)
    assert max(map(partition_ids.count, set(partition_ids))) < 0.15 * len(keys)


def test_lookup_is_broadcast_only_within_size_limit(
    spark, as_if_huge, configure, plan_of
):
    lookup = create_local_dataframe(
        spark, [(1, "x" * 1000), (2, None)], "key long, name string"
    )
    size_bytes = measure_size_bytes(lookup)
    assert size_bytes > 1000
    for limit, expect_shuffle in ((size_bytes, False), (size_bytes - 1, True)):
        configure(settings.BROADCAST_BYTES.key, limit)
        plan = plan_of(lookup_join(make_skewed_df(spark, 1), lookup, "key"))
        assert ("SortMergeJoin" in plan) == expect_shuffle


def test_sparse_key_lookup_skips_most_stored_rows(spark, tmp_path):
    table = Table("visits", "patient_id long")
    with TableStore(spark, str(tmp_path)).commit() as commit:
        permuted_id = (col("id") * 7919 % 10**6).alias("patient_id")
        stored_df = commit.write(
            table, spark.range(10**6, numPartitions=1).select(permuted_id)
        )
    matched_df = KeySet(
        spark.range(5, 10**6, 333_000).toDF("patient_id"), "patient_id"
    ).select(stored_df)
    assert len(matched_df.collect()) == 4
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 10**5


@pytest.mark.parametrize("count", [0, 5, 1500])
def test_key_set_selects_matching_rows_for_any_key_count(spark, count):
    keys = KeySet(spark.range(-count, count, 2), "id")
    assert_rows(
        keys.select(spark.range(-2000, 2000)),
        [(key,) for key in range(-count, count, 2)],
    )


def test_rows_are_numbered_across_partitions(spark, as_if_huge):
    numbered_df = add_row_numbers(
        spark.range(0, 3000, 3).repartition(5), ["id"], "place", start=1
    )
    assert_rows(numbered_df, [(3 * i, i + 1) for i in range(1000)])


def test_segments_are_bounded_consecutive_and_complete(spark):
    segments = iter_ordered_segments(spark.range(1000).repartition(3), ["id"], size=150)
    ids_by_segment = [
        sorted(row.id for row in segment.collect()) for segment in segments
    ]
    assert sum(ids_by_segment, []) == list(range(1000))
    assert max(map(len, ids_by_segment)) <= 200


@pytest.mark.parametrize(
    "query",
    [
        statistics.cohort_summary,
        statistics.top_codes,
        features.labelled_vectors,
        files.load_event_files,
        scoring.explain_patient_risk,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, typical, plan_of, query
):
    plan = plan_of(query(spark, typical))
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scoring_uses_one_vectorized_udf_without_shuffle(spark, typical, plan_of):
    warehouse = Warehouse(spark, typical)
    scores = predict_label(
        Scorer(warehouse.models).ensemble_probability(warehouse.vectors)
    )
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan_of(scores), re.M)
    expensive_nodes = [
        node for node in plan_nodes if re.search("Python|Exchange|Join", node)
    ]
    assert expensive_nodes == ["ArrowEvalPython"]


@pytest.mark.parametrize("query", [scoring.auc_by_site, scoring.roc_curve])
def test_roc_plan_has_no_cross_join_or_single_partition(spark, typical, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(query(spark, typical))
    )


def test_summary_scans_three_event_columns_once(spark, typical, plan_of):
    plan = plan_of(statistics.cohort_summary(spark, typical))
    read_schemas = re.findall(r"ReadSchema: (.*event_id.*)", plan)
    assert read_schemas == ["struct<patient_id:bigint,event_id:string,event_date:date>"]


def test_count_features_pushes_down_filters_and_shuffles_once(spark, typical, plan_of):
    plan = plan_of(features.count_features(spark, typical))
    assert re.search(r"PushedFilters: .*IsNotNull\(value\)", plan)
    assert "event_description" not in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def watched(rows: DataFrame):
    """Return an instrumented version of ``rows`` and a function that reports its scan count."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)
    total_rows = rows.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return (
        rows.mapInArrow(count_rows, rows.schema),
        lambda: rows_read.value / total_rows,
    )


def test_top_codes_scans_events_once_without_broadcast(spark, hostile, as_if_huge):
    events, get_scan_count = watched(Warehouse(spark, hostile).events)
    assert get_top_codes(events, Warehouse(spark, hostile).outcomes).collect()
    assert get_scan_count() == 1


def test_window_counts_scans_twice_and_shuffles_once_without_broadcast(
    spark, typical, configure
):
    configure(settings.BROADCAST_BYTES.key, 0)
    configure(settings.HOT_KEY_ROWS.key, 5000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    events, get_scan_count = watched(Warehouse(spark, typical).events)
    counts = window_counts(events, Warehouse(spark, typical).outcomes)
    n_output_rows = len(counts.collect())
    assert get_scan_count() == 2

    shuffle_row_counts = []
    stack = [counts._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_row_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
    assert sum(n_rows > n_output_rows / 10 for n_rows in shuffle_row_counts) == 1


def test_register_views_does_not_scan_inputs(spark, hostile):
    (events, event_scans), (outcomes, outcome_scans) = map(
        watched, Warehouse(spark, hostile).history
    )
    register_views(events, outcomes)
    assert event_scans() == outcome_scans() == 0


def test_statistics_job_parses_event_files_once(spark, hostile, plan_of):
    plan = plan_of(statistics.cohort_statistics_job(spark, hostile))
    assert "mortality_text" in plan and "events_text" not in plan


def test_line_is_split_once_when_fields_are_reused(spark, typical, plan_of):
    filtered_df = files.load_event_files(spark, typical).dropna(
        subset=["patient_id", "event_date"]
    )
    assert plan_of(filtered_df).count("split(") == 1


@pytest.mark.parametrize("runs_per_block", [4, 10_000])
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, monkeypatch, tmp_path, runs_per_block
):
    monkeypatch.setattr(ordering, "_RUNS_PER_BLOCK", runs_per_block)
    configure("spark.sql.files.maxPartitionBytes", 64)
    for part, numbers in enumerate([range(1, 120), range(120, 121), range(121, 400)]):
        (tmp_path / f"part-{part}.txt").write_text(
            "".join(f"{number}\n" for number in numbers)
        )
    lines = read_numbered_lines(spark, str(tmp_path)).select("line_id", "line")
    assert sorted(lines.collect()) == [
        (number, str(number)) for number in range(1, 400)
    ]
