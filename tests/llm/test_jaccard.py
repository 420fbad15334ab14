import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from cohortflow.llm.components import EDGE_SCHEMA, connected_components
from cohortflow.llm.corpus import digest, store
from cohortflow.llm.jaccard import (
    _build_signature_sets,
    drop_near_duplicates,
    similar_documents,
)
from cohortflow.llm.queries import near_duplicate_groups
from cohortflow.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from cohortflow.llm.tasks.partenum import PartEnum, total_counts
from cohortflow.session import create_local_dataframe
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = []
    for left, right in combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            pairs.append((left, right))
    return pairs


def find_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        roots = [low if root == high else root for root in roots]
    return roots


def make_near_duplicate_texts(
    seed: int, sizes: tuple[int, ...], n_variants: int
) -> list[str]:
    """Generate chain and star clusters of edited or truncated texts, many near the threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        cluster = [prose(seed + size, size).split()]
        for _ in range(n_variants):
            words = list(rng.choice([cluster[0], cluster[-1]]))
            for _ in range(rng.randint(0, 1 + size // 25)):
                words[rng.randrange(len(words))] = prose(rng.getrandbits(30), 1)
            cluster.append(
                words[: rng.choice([len(words)] * 3 + [1 + len(words) * 4 // 5])]
            )
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold", ["3/10", "3/4", "9/10", "1"])
def test_similar_sets_share_a_signature_after_pruning(threshold):
    texts = make_near_duplicate_texts(1, (3, 9, 30, 250, 290, 540), 20)
    texts += [
        " ".join(map(str, range(size + 2))) for size in (192, 255, 256, 257, 341, 342)
    ]
    scheme = PartEnum(Fraction(threshold), 3, shards=1)
    block = pa.table(
        {"block": [0] * len(texts), "node": range(len(texts)), "text": texts}
    )
    signature_table = scheme.describe_block(
        block, total_counts(scheme.count_block(block))
    )
    signature_sets = [
        set(signatures or ())
        for signatures in signature_table["signatures"].to_pylist()
    ]
    pairs = find_similar_pairs([shingles(text, 3) for text in texts], scheme.threshold)
    assert pairs and all(
        signature_sets[left] & signature_sets[right] for left, right in pairs
    )


def test_shared_boilerplate_generates_no_candidates():
    texts = [f"{prose(0, 80)} {prose(seed, 200)}" for seed in range(1, 100)]
    scheme = PartEnum(Fraction(3, 4), 5)
    block = pa.table(
        {"block": [0] * len(texts), "node": range(len(texts)), "text": texts}
    )
    signature_table = scheme.describe_block(
        block, total_counts(scheme.count_block(block))
    )
    assert signature_table["signatures"].null_count == len(texts)


def test_groups_match_brute_force_reference(spark, as_if_huge):
    texts = make_near_duplicate_texts(
        2, (4, 12, 40, 270), 25
    ) + make_near_duplicate_texts(3, (120,), 150)
    texts += [f"{prose(7, 40)} {prose(seed, seed % 12)}" for seed in range(60)]
    texts += ["One two", "one\tTWO", "É", "é", *[prose(8, 50)] * 100, prose(4, 30)]
    texts += ["a b c d e f g", "a b c d e f g h", prose(1, 46_000), prose(1, 30_000)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    sets = [shingles(text) for _, text in rows]
    roots = find_component_roots(len(rows), find_similar_pairs(sets, Fraction(3, 4)))
    expected = [
        (row[0], len(shingle_set), rows[root][0])
        for row, shingle_set, root in zip(rows, sets, roots)
    ]

    result_df = similar_documents(make_corpus_df(spark, rows), tile_shingles=4000)
    actual = result_df.select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    edge_cases = make_edge_case_rows()
    docs_df = make_corpus_df(
        spark, [(5, prose(9, 90)), (3, prose(9, 99)), (None, prose(9, 99)), *edge_cases]
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        {(3, prose(9, 99)), *edge_cases}
    )


def test_both_text_passes_share_one_shuffle(spark):
    docs_df = make_corpus_df(spark, [(k, prose(k, 20)) for k in range(20)])
    columns = {
        "node": col("doc_id"),
        "digest": digest(col("text")),
        "bytes": length("text"),
    }
    signatures_df = _build_signature_sets(
        store(docs_df.withColumns(columns)), Fraction(3, 4), 5
    )
    assert len(signatures_df.collect()) == 20
    assert "ReusedExchange" in get_physical_plan(signatures_df)


def test_query_matches_reference_sql(spark, typical):
    assert_matches_sql(
        near_duplicate_groups(spark, typical), typical, NEAR_DUPLICATE_GROUPS
    )


def test_connected_components_on_path_and_star_graphs(spark, as_if_huge):
    nodes = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *[(nodes[100], leaf) for leaf in nodes[101:]],
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA)
    ).collect()
    expected = [
        edge
        for edge in enumerate(find_component_roots(200, edges))
        if edge[0] != edge[1]
    ]
    assert sorted(actual) == expected


def test_empty_input(spark):
    assert similar_documents(make_corpus_df(spark, [])).collect() == []
