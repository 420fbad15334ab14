"""Nearest neighbours by inner product in a hierarchical k-means tree (Muja and Lowe, 2009).

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf. Each
query traverses the tree in best-bin-first order and is routed only to the tiles containing the
leaves it visits. The number of leaf visits is calibrated against exact results for a query sample.

Input DataFrames must have ``vec_id`` and ``embedding`` columns.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from cohortflow.llm.corpus import SEED, bounded_sample, store, store_narrow, probe_tiles
from cohortflow.llm.tasks.batches import to_matrix
from cohortflow.llm.tasks.kmeans_tree import LeafTile, QueryRouter, Tree
from cohortflow.session import broadcast_with_code, create_local_dataframe

_NEIGHBOURS_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, leaf_visits int"
)


@dataclass(frozen=True)
class TreeConfig:
    """Tree shape and per-machine size limits.

    The tree is fitted on at most ``sample_rows`` vectors, with about ``leaf_size`` per leaf.
    Calibration uses at most ``calibration_queries`` queries. A task holds ``tile_rows`` vectors.
    """

    branching: int = 16
    leaf_size: int = 32
    sample_rows: int = 32_768
    calibration_queries: int = 256
    tile_rows: int = 16_384


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    settings: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours by inner product.

    Returns ``query_id``, 1-based ``rank``, ``vec_id``, a double-precision ``score``, and the number
    of ``leaf_visits`` needed to reach ``recall`` during calibration. If a query has fewer than
    ``k`` candidates, all are returned. Ties go to the smaller id; the query's own id is excluded.

    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored. If either input is empty, so is the
    result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    lengths = (
        _filter_valid_vectors(vectors).groupBy(size("vector").alias("length")).count()
    )
    most_common = lengths.orderBy(desc("count"), "length").first()
    if most_common is None:
        return create_local_dataframe(vectors.sparkSession, [], _NEIGHBOURS_SCHEMA)
    index = TreeIndex(
        store(_deduplicate_vectors(vectors, most_common.length)), settings
    )
    queries = store_narrow(_deduplicate_vectors(queries, most_common.length))
    query_sample = store(
        bounded_sample(queries, "vec_id", settings.calibration_queries)
    )
    visits = index.calibrate(query_sample, k, recall)
    return (
        index.search(queries, k, visits)
        .drop("leaf")
        .withColumn("leaf_visits", lit(visits))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(df).filter(size("vector") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


class TreeIndex:
    """A k-means tree index over a non-empty DataFrame of ``vec_id`` and ``vector``."""

    def __init__(self, df: DataFrame, settings: TreeConfig):
        spark = df.sparkSession
        sample = to_matrix(
            bounded_sample(df, "vec_id", settings.sample_rows).toArrow()["vector"]
        )
        self.tree = tree = Tree.fit(
            sample, settings.branching, settings.leaf_size, SEED
        )
        assign_leaf = arrow_udf(
            lambda vectors: pa.array(tree.leaves(to_matrix(vectors))), "int"
        )
        assigned = store(df.withColumn("leaf", assign_leaf("vector")))

        leaf_sizes = dict(sorted(assigned.groupBy("leaf").count().collect()))
        tiles = _assign_leaves_to_tiles(leaf_sizes, settings.tile_rows)
        spans = [(leaf, span.start, len(span)) for leaf, span in tiles.items()]
        layout = broadcast(
            create_local_dataframe(spark, spans, "leaf int, first long, lanes long")
        )
        tile = (col("first") + pmod(xxhash64("vec_id"), "lanes")).alias("tile")
        self._rows = assigned.join(layout, "leaf").select(*assigned.columns, tile)
        self._router = broadcast_with_code(spark, QueryRouter(tree, leaf_sizes, tiles))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's top ``k`` matches in its first ``visits`` leaves, with ``leaf``."""
        router = self._router
        routed_queries = queries.mapInArrow(
            lambda batches: router.value.visits(batches, visits, k + 1),
            "vec_id long, vector array<double>, tile long, leaves array<int>",
        )
        schema = "query_id long, vec_id long, leaf int, score double"
        candidates = probe_tiles(
            self._rows, routed_queries, lambda rows: LeafTile(rows, k), schema
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        top_k = ranked.filter(col("rank") <= k)
        return top_k.select("query_id", "rank", "vec_id", "score", "leaf")

    def calibrate(self, query_sample: DataFrame, k: int, recall: float) -> int:
        """Return the fewest leaf visits that reach the target ``recall`` on a small query sample.

        The ground truth comes from visiting every leaf, which compares the sample with all rows.
        """
        exact = self.search(query_sample, k, len(self.tree.children))
        true_leaves = exact.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("leaf")
        )
        ranks = []
        for _, vector, leaves in query_sample.join(true_leaves, "vec_id").collect():
            visit_order = self.tree.best_bin_first(to_matrix(pa.array([vector]))[0])
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(visit_order, 1)}
            ranks += [rank_by_leaf[leaf] for leaf in leaves]
        return sorted(ranks)[math.ceil(recall * len(ranks)) - 1] if ranks else 1


def _assign_leaves_to_tiles(
    leaf_sizes: dict[int, int], tile_rows: int
) -> dict[int, range]:
    """Pack adjacent leaves into shared tiles, splitting oversized leaves across several tiles."""
    tiles, tile, row_count = {}, 0, 0
    for leaf, leaf_size in leaf_sizes.items():
        if row_count and row_count + leaf_size > tile_rows:
            tile, row_count = tile + 1, 0
        tiles[leaf] = range(tile, tile + math.ceil(leaf_size / tile_rows))
        tile = tiles[leaf][-1]
        row_count = row_count + leaf_size
    return tiles
