import math
from collections import defaultdict

import numpy as np
import pytest

from cohortflow.llm.neighbours import TreeConfig, nearest_neighbours
from cohortflow.session import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def test_recall_generalizes_beyond_calibration_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=6000)] + rng.normal(
        size=(6000, 16)
    )
    points = (points * rng.uniform(0.7, 1.4, (6000, 1))).astype(np.float32)
    points[1::3] = points[1]
    vectors_df = table(spark, list(enumerate(points.tolist())))
    config = TreeConfig(8, 16, sample_rows=3000, calibration_queries=100, tile_rows=500)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, settings=config
    )

    neighbours_by_query = defaultdict(list)
    points = points.astype(float)
    for row in result_df.orderBy("rank").collect():
        neighbours_by_query[row.query_id].append(row)
    recalls = []
    for query_id in range(0, 6000, 10):
        rows, scores = (
            neighbours_by_query[query_id],
            (points * points[query_id]).cumsum(axis=1)[:, -1],
        )
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ground_truth = np.argsort(-scores, kind="stable")[:10]
        recalls.append(np.isin(ground_truth, [row.vec_id for row in rows]).mean())
    assert np.mean(recalls) >= 0.9
    assert neighbours_by_query[0][0].leaf_visits < 0.5 * 2000 / config.leaf_size


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [2, 0]),
        (3, [-5, 0]),
        (4, [-1, 3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    )
    actual = (
        nearest_neighbours(vectors_df, vectors_df).orderBy("query_id", "rank").collect()
    )
    assert [row.vec_id for row in actual] == [3, 2, 4, 3, 1, 4, 1, 2, 4, 1, 2, 3]
    assert [row.score for row in actual[:3]] == [2.0, 1.0, -1.0]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_vectors_or_queries(spark, rows):
    result_df = nearest_neighbours(table(spark, rows), table(spark, []))
    assert result_df.columns == ["query_id", "rank", "vec_id", "score", "leaf_visits"]
    assert result_df.collect() == []
