"""Shared streaming utilities: exactly-once commits, deduplication and multi-stream input."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.joins import KeySet
from cohortflow.session import default_settings
from cohortflow.sources.scratch import materialize, scratch_scope
from cohortflow.sources.store import Commit, Table, TableStore


def commit_batches(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store in one commit, exactly once."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # Spark replays an interrupted batch on restart; it must still run to update the state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.commit(batch_id) as commit:
            process_batch(commit, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with default_settings(
        stream.sparkSession, _get_state_store_config(stream.sparkSession)
    ):
        return writer.start(checkpointLocation=f"{store.path}/checkpoint")


def write_stream_to_table(
    stream: DataFrame, store: TableStore, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start appending a stream to a table, or upserting a streaming aggregate into a keyed table."""
    mode = "update" if table.key else "append"
    return commit_batches(
        stream, store, lambda commit, batch: commit.write(table, batch), interval, mode
    )


def commit_multi_stream_batches(
    streams: dict[str, DataFrame],
    store: TableStore,
    process_batch: Callable[..., object],
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`commit_batches`, but for multiple named streams.

    Calls ``process_batch(commit, **batches)`` with one DataFrame per stream.
    """
    nested_streams = [
        df.select(struct("*").alias(name)) for name, df in streams.items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), nested_streams
    )

    def split_and_process(commit: Commit, batch: DataFrame) -> None:
        materialized = materialize(batch, store.spark)
        batches = {
            name: materialized.dropna(subset=[name]).select(f"{name}.*")
            for name in streams
        }
        process_batch(commit, **batches)

    return commit_batches(combined, store, split_and_process, interval)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive.

    Streaming deduplication has no partial aggregation, so all rows for a hot key would go to one
    task. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def append_new_keys(commit: Commit, table: Table, df: DataFrame, key: str) -> DataFrame:
    """Append and return one row for each ``key`` that is not already in the table."""
    new_rows = df.dropDuplicates([key])
    if commit.has(table):
        existing_keys = KeySet(df, key).select(commit.read(table).select(key))
        new_rows = new_rows.join(existing_keys, key, "anti")
    return commit.write(table, new_rows)


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return settings for a RocksDB state store with at least one partition per core.

    RocksDB is used because the state outgrows the heap. The partition count is fixed on the first
    run, when a cluster may not have all its cores yet, so a minimum applies outside local mode.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else 200
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions)),
    }
