import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from cohortflow.llm.mixing import MixtureConfig, mix_sources
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, prose

SOURCES = ["web"] * 40 + ["books"] * 6 + ["", "", None, "code"]
ROWS = [(k, prose(k, 5 + k % 11), SOURCES[k % 50]) for k in range(1500)]


def make_documents_df(spark, rows=ROWS):
    return make_corpus_df(spark, rows, ", source string")


def count_tokens_by_source(rows) -> Counter:
    totals = Counter()
    for _, text, source, *_ in rows:
        totals[source] += len((text or "").encode().split()) + 1
    return totals


@pytest.fixture(scope="module")
def mixed(spark) -> list:
    return mix_sources(
        make_documents_df(spark), MixtureConfig(target_entropy=0.8, max_epochs=9)
    ).collect()


def test_weights_are_temperature_scaled_to_target_entropy(mixed):
    weights = {row.source: row.source_weight for row in mixed}
    scaled = {
        source: n_tokens ** mixed[0].exponent
        for source, n_tokens in count_tokens_by_source(ROWS).items()
    }
    assert weights == pytest.approx(
        {key: scaled[key] / sum(scaled.values()) for key in scaled}
    )
    entropy = -sum(weight * math.log(weight) for weight in weights.values())
    assert entropy == pytest.approx(0.8 * math.log(5), abs=1e-5)


def test_each_source_fills_token_budget_within_one_document(mixed):
    budget = count_tokens_by_source(ROWS).total()
    sampled_tokens = count_tokens_by_source(mixed)
    for source, weight in {(row.source, row.source_weight) for row in mixed}:
        assert 0 <= round(weight * budget) - sampled_tokens[source] < 16


def test_documents_repeat_only_after_full_source_epoch(mixed):
    sample_counts = Counter(row.doc_id for row in mixed)
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert max(sample_counts.values()) > 1
    for source in set(SOURCES):
        counts_in_source = [
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts_in_source) - min(counts_in_source) <= 1


def test_mix_position_interleaves_sources(mixed):
    assert all(0 <= row.mix_position <= 1 for row in mixed)
    first_half_tokens = count_tokens_by_source(
        row for row in mixed if row.mix_position < 0.5
    )
    for source, n_tokens in count_tokens_by_source(mixed).items():
        assert 0.25 < first_half_tokens[source] / n_tokens < 0.75


def test_result_is_independent_of_partitioning_and_broadcast(spark, mixed, as_if_huge):
    result_df = mix_sources(
        make_documents_df(spark, ROWS[::-1]),
        MixtureConfig(target_entropy=0.8, max_epochs=9),
    )
    assert sorted(result_df.select("doc_id", "epoch").collect()) == sorted(
        (row.doc_id, row.epoch) for row in mixed
    )


def test_max_epochs_limits_upsampling(spark):
    config = MixtureConfig(target_entropy=1, max_epochs=2, token_budget=1500)
    result = mix_sources(make_documents_df(spark), config, tokens=lit(1)).collect()
    assert 0 < result[0].exponent < 1
    assert Counter(row.source for row in result)["code"] == 2 * 30


def test_proportional_mixture_preserves_edge_case_rows(spark):
    rows = [
        (*row, source) for row, source in zip(make_edge_case_rows(), ["a", None] * 7)
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = mix_sources(docs_df, MixtureConfig(target_entropy=0, budget_share=1))
    assert result_df.columns == [
        *docs_df.columns,
        "source_weight",
        "exponent",
        "mix_position",
    ]
    actual = result_df.select("doc_id", "text", "source", "epoch", "weight").collect()
    assert Counter(map(tuple, actual)) == Counter((*row, 0, "extra") for row in rows)


def test_single_source_is_fully_sampled(spark):
    rows = [(k, text, "web") for k, text, _ in ROWS[:100]]
    result_df = mix_sources(make_documents_df(spark, rows)).select("doc_id", "epoch")
    assert sorted(result_df.collect()) == [(k, 0) for k in range(100)]


def test_budget_share_below_one_downsamples(spark):
    rows = [(k, text, "web") for k, text, _ in ROWS[:100]]
    assert (
        mix_sources(
            make_documents_df(spark, rows), MixtureConfig(budget_share=0.8), lit(1)
        ).count()
        == 80
    )


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(
            make_documents_df(spark), MixtureConfig(max_epochs=2, budget_share=3)
        )


def test_empty_input(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []
