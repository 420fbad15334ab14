"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from cohortflow.llm.corpus import store_narrow
from cohortflow.llm.tasks.forests import contract
from cohortflow.operators.joins import FIELD_BYTES, lookup_join

EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each ``node`` to ``root``, its component's minimum id.

    Roots are omitted from the output. Each iteration contracts edges within partitions, hooks each
    node to its smallest neighbour, and redirects all edges to those parents. The edge count never
    grows, and the edges of a high-degree node are never gathered into a single task.
    """
    while True:
        edges = store_narrow(
            edges.select("node", "other").distinct().mapInArrow(contract, EDGE_SCHEMA)
        )
        endpoints = edges.unionByName(edges.select(col("other").alias("node")), True)
        hooks = endpoints.groupBy("node").agg(
            F.min("other").alias("up"), count("*").alias("degree")
        )
        hooks = store_narrow(hooks.dropna())
        n_hooked, n_unconverged = hooks.agg(
            count("*"), count_if(col("degree") > 1)
        ).first()
        if not n_unconverged:
            return edges.withColumnRenamed("other", "root")
        parents = hooks.drop("degree")
        size_bytes = n_hooked * 2 * FIELD_BYTES
        edges = lookup_join(edges, parents, "node", size=size_bytes)
        edges = lookup_join(
            edges, parents.toDF("other", "other_up"), "other", "left", size_bytes
        )
        is_parent_edge = col("other") == col("up")
        edges = edges.select(
            when(is_parent_edge, col("node")).otherwise(col("up")).alias("node"),
            coalesce("other_up", "other").alias("other"),
        )
