import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cohortflow.llm.importance import fit_log_ratios, resample
from cohortflow.llm.queries import quality_selection
from cohortflow.llm.tasks.ngrams import ngram_buckets
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, prose


def test_ngram_buckets_are_consistent_and_collision_free():
    text = prose(0, 60_000) + " Ka!! ka, KA | ka|lo"
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    ngrams = [*tokens, *zip(tokens, tokens[1:])]
    buckets = ngram_buckets(text.encode(), 2**62).tolist()
    assert len(buckets) == len(ngrams)
    assert len(set(zip(ngrams, buckets))) == len(set(ngrams)) == len(set(buckets))


def test_weights_and_ranks_match_reference(spark):
    rows = [
        *[(k, prose(k, 50).upper() if k % 3 else prose(k, 50)) for k in range(60)],
        *make_edge_case_rows(),
    ]
    buckets = {text: ngram_buckets((text or "").encode(), 64) for _, text in rows}
    raw_freqs, target_freqs = (
        np.bincount(np.concatenate([buckets[text] for _, text in corpus]), minlength=64)
        for corpus in (rows, rows[:60:3])
    )
    raw_freqs = (raw_freqs + 1) / (raw_freqs + 1).sum()
    expected = np.log(
        (target_freqs + 64 * raw_freqs) / (target_freqs.sum() + 64) / raw_freqs
    )
    docs_df = make_corpus_df(spark, rows)
    assert fit_log_ratios(
        docs_df, make_corpus_df(spark, rows[:60:3]), 64
    ) == pytest.approx(expected)

    ranked = resample(docs_df, expected, 0.25).orderBy("rank").collect()
    assert Counter((row.doc_id, round(row.log_weight, 6)) for row in ranked) == Counter(
        (doc_id, round(float(expected[buckets[text]].sum()), 6))
        for doc_id, text in set(rows)
    )
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: -row.gumbel_key)
    assert all(row.selected == (row.rank <= round(len(ranked) / 4)) for row in ranked)


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(1024)
    log_ratios[ngram_buckets(b"heavy", 1024)] = math.log(3)
    docs_df = make_corpus_df(
        spark, [(k, "heavy" if k % 2 else "light") for k in range(40_000)]
    )
    sampled_df = resample(docs_df, log_ratios, 0.03).filter("selected")
    assert sampled_df.agg(avg(col("doc_id") % 2)).first()[0] == pytest.approx(
        0.75, abs=0.04
    )


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, typical):
    labels_df = spark.read.parquet(f"{typical}/labels.parquet")
    by_quality = (
        quality_selection(spark, typical).join(labels_df, "doc_id").groupBy("quality")
    )
    selection_rates = dict(by_quality.agg(avg(col("selected").cast("int"))).collect())
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.2


def test_empty_input(spark):
    empty_df = make_corpus_df(spark, [])
    log_ratios = fit_log_ratios(empty_df, empty_df)
    assert not log_ratios.any()
    assert resample(empty_df, log_ratios, 0.5).collect() == []
