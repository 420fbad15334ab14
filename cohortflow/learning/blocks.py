"""Cache training data as packed blocks for iterative training, and aggregate over them."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from cohortflow.learning.tasks.arrays import Batches
from cohortflow.learning.tasks.sums import (
    SampleBlock,
    add_totals,
    pack_blocks,
    reduce_partition,
)
from cohortflow.session import (
    SMALL_ARROW_BATCH_CONFIG,
    broadcast_with_code,
    default_settings,
)

_TASKS_PER_CORE = 4

# Maximum number of partial sums merged by a single task or by the driver.
_FAN_IN = 32


@contextmanager
def packed(
    samples: DataFrame, members: Column, n_models: int, n_features: int
) -> Iterator[DataFrame]:
    """Yield the samples and their model assignments as cached blocks, preserving partitioning.

    The cache keeps its lineage, so blocks on a lost executor are recomputed from the source.
    """
    flattened = samples.select(
        col("label").cast("double"),
        members.cast("array<int>").alias("members"),
        col("features.idx").alias("idx"),
        col("features.value").alias("value"),
    )
    schema = ", ".join(f"{name} binary" for name in SampleBlock._fields)
    blocks = flattened.mapInArrow(
        partial(pack_blocks, n_models=n_models, n_features=n_features), schema
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def coalesce_blocks(blocks: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, since every task returns a model-sized sum."""
    return blocks.coalesce(
        blocks.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE
    )


def sum_partitions(
    blocks: DataFrame, reducer: Callable[..., np.ndarray], *args
) -> np.ndarray:
    """Sum ``reducer(blocks, *args)`` over all partitions into a flat array by tree aggregation.

    The arguments and the result scale with model size, not with the number of samples.
    """
    broadcast_args = broadcast_with_code(blocks.sparkSession, args)

    def sum_partition(batches: Batches) -> Batches:
        return reduce_partition(
            batches, lambda partition: reducer(partition, *broadcast_args.value)
        )

    partials = blocks.mapInArrow(sum_partition, "total binary")
    n_partitions = blocks.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        branches = partials.withColumn("branch", spark_partition_id() % n_partitions)
        grouped = branches.repartitionById(n_partitions, "branch").groupBy("branch")
        partials = grouped.applyInArrow(add_totals, "total binary")
    try:
        with default_settings(blocks.sparkSession, SMALL_ARROW_BATCH_CONFIG):
            totals = [np.frombuffer(row.total) for row in partials.collect()]
    finally:
        broadcast_args.destroy()
    return sum(totals, reducer(iter(()), *args).ravel())
