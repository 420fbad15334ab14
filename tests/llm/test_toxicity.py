import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg

from cohortflow.llm.queries import toxicity_scores
from cohortflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from cohortflow.session import create_local_dataframe
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for real insults.
INSULTS = ["grack", "Snurf,", "vexlo", "vexmi", "vexta", "BLÖRP!"]


def toxic_prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_examples(doc_ids: range) -> list[tuple[int, str]]:
    return [
        (k, (prose if k % 5 else toxic_prose)(k, 20 + k * 37 % 400)) for k in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (k, toxic_prose(0, 100) + " a harmless signature") for k in range(500, 700)
    ]
    labels = [(k, int(k % 5 == 0 or k >= 500)) for k in range(700)]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (5, 1),
        (9000, 0),
        (9001, 0),
        (9020, 0),
    ]
    docs_df = make_corpus_df(
        spark, make_examples(range(400)) + duplicates + make_edge_case_rows()
    )
    return train_toxicity(docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    scored = score_toxicity(
        make_corpus_df(spark, make_examples(range(1000, 1300))), model
    ).collect()
    assert all(
        (row.score >= TOXICITY_THRESHOLD) == (row.doc_id % 5 == 0) for row in scored
    )


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    clean_rows = [(2, "a harmless signature " * 9), *make_edge_case_rows()]
    docs_df = make_corpus_df(
        spark, [(1, f"{prose(1, 60_000)} {toxic_prose(2, 5000)}"), *clean_rows]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert Counter((*row[:2], row.score) for row in filtered_df.collect()) == Counter(
        (*row, "extra") for row in clean_rows
    )


def test_query_on_held_out_documents(spark, typical):
    labels_df = spark.read.parquet(f"{typical}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, typical).filter("held_out").join(labels_df, "doc_id")
    )
    rejection_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert rejection_rates[1] >= 0.75 and rejection_rates[0] <= 0.02


def test_empty_documents_and_labels(spark):
    empty_model = train_toxicity(
        make_corpus_df(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(make_corpus_df(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(make_corpus_df(spark, [(1, "grack")]), empty_model).first().score
        == 0.5
    )


def test_single_class_labels_drop_no_documents(spark):
    docs_df = make_corpus_df(spark, make_examples(range(20)))
    model = train_toxicity(
        docs_df,
        create_local_dataframe(spark, [(k, 0) for k in range(20)], LABELS_SCHEMA),
    )
    assert drop_toxic(docs_df, model).count() == 20
