"""Global sorting and row numbering without moving all rows to a single partition."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from cohortflow.operators.joins import FIELD_BYTES, lookup_join
from cohortflow.session import default_settings, create_local_dataframe
from cohortflow.sources.filesystem import Location
from cohortflow.sources.scratch import materialize, scratch_path

_FILES_PER_SEGMENT = 2

# A task keeps up to this many writers open, with small row groups, before falling back to a sort.
_SEGMENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "48"}
_SEGMENT_WRITE_OPTIONS = {"parquet.block.size": 4 * 1024 * 1024, "compression": "zstd"}

# Part file numbers are padded to five digits; beyond this limit they would not sort by name.
_MAX_SORTED_PARTS = 100_000

# Up to this many run lengths are collected to the driver; more are summed in blocks of about this
# size.
_RUNS_PER_BLOCK = 10_000


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ``df`` in ascending order, or return it unchanged if ``order_by`` is empty.

    Ties are broken by input partition id, so that a heavily skewed sort key is still split across
    several range partitions.
    """
    if not order_by:
        return df
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*order_by, "_origin"]
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_SORTED_PARTS
    ):
        return with_partition_id.orderBy(*sort_keys).drop("_origin")
    partitioned = with_partition_id.repartitionByRange(_MAX_SORTED_PARTS, *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).drop("_origin")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers as column ``name``. ``order_by`` must be a unique sort key."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return add_presorted_row_numbers(
        sorted_df.withColumn("_range", spark_partition_id()), ["_range"], name, start
    )


def add_presorted_row_numbers(
    df: DataFrame, run_cols: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Number rows that are already sorted within runs, such as file splits or range partitions.

    A run is a contiguous sequence of rows in one partition. ``run_cols`` identify and order the
    runs and are dropped from the result.
    """
    id_cols = {name: monotonically_increasing_id(), "_run": xxhash64(*run_cols)}
    materialized = materialize(df.withColumns(id_cols))
    runs = materialized.groupBy(*run_cols, "_run").agg(
        F.min(name).alias("_first"), count("*").alias("_length")
    )
    collected_runs = runs.orderBy(*run_cols).take(_RUNS_PER_BLOCK + 1)
    if len(collected_runs) <= _RUNS_PER_BLOCK:
        run_starts = accumulate(
            (run["_length"] for run in collected_runs), initial=start
        )
        offsets = [
            (run["_run"], run_start - run["_first"])
            for run, run_start in zip(collected_runs, run_starts)
        ]
        offsets_df = create_local_dataframe(
            df.sparkSession, offsets, "_run long, _shift long"
        )
        with_offsets = lookup_join(
            materialized, offsets_df, "_run", size=len(offsets) * 2 * FIELD_BYTES
        )
    else:
        with_offsets = lookup_join(
            materialized,
            _compute_run_offsets(materialize(runs), run_cols, start),
            "_run",
        )
    return with_offsets.withColumn(name, col(name) + col("_shift")).drop(
        *run_cols, "_run", "_shift"
    )


def _compute_run_offsets(
    runs: DataFrame, run_cols: Sequence[str], start: int
) -> DataFrame:
    """Compute each run's offset (``_shift``) from prefix sums within and across blocks of runs."""
    partitioned = runs.repartitionByRange(
        math.ceil(runs.count() / _RUNS_PER_BLOCK), *run_cols
    )
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    block_ids, block_lengths = zip(
        *sorted(blocks.groupBy("_block").sum("_length").collect())
    )
    block_starts = list(zip(block_ids, accumulate(block_lengths, initial=start)))
    block_starts_df = create_local_dataframe(
        runs.sparkSession, block_starts, "_block int, _start long"
    )
    joined = lookup_join(
        blocks, block_starts_df, "_block", size=len(block_starts) * 2 * FIELD_BYTES
    )
    run_end = col("_start") + F.sum("_length").over(
        Window.partitionBy("_block").orderBy(*run_cols)
    )
    offset = run_end - col("_length") - col("_first")
    return materialize(joined.select("_run", offset.alias("_shift")))


def iter_ordered_segments(
    df: DataFrame, order_by: Sequence[str], size: int, by: str | None = None
) -> Iterator[DataFrame]:
    """Iterate over consecutive segments of up to ``size`` rows in ``order_by`` order.

    With ``by``, a segment has up to ``size`` rows per group. Rows within a segment are unordered.
    """
    grouped = df.withColumn("_group", lit(0) if by is None else col(by))
    numbered = add_row_numbers(grouped, ["_group", *order_by], "_place")
    group_starts = materialize(
        numbered.groupBy("_group").agg(F.min("_place").alias("_first"))
    )
    segment = floor((col("_place") - col("_first")) / size).alias("segment")
    joined = lookup_join(numbered, group_starts, "_group")
    return materialize_segments(joined.select(*df.columns, segment), size)


def materialize_segments(df: DataFrame, size: int) -> Iterator[DataFrame]:
    """Eagerly write ``df`` partitioned by ``segment``, then lazily read the segments back in order.

    Every ``size`` rows are split across several files so that they can be read in parallel.
    """
    spark = df.sparkSession
    scratch_dir = Location(spark, scratch_path(spark))
    writer = df.write.option("maxRecordsPerFile", math.ceil(size / _FILES_PER_SEGMENT))
    with default_settings(spark, _SEGMENT_WRITER_CONFIG):
        writer.options(**_SEGMENT_WRITE_OPTIONS).parquet(
            scratch_dir.path, partitionBy="segment"
        )
    partition_dirs = [
        name for name in scratch_dir.names() if name.startswith("segment=")
    ]
    partition_dirs.sort(key=lambda name: int(name.removeprefix("segment=")))
    schema = df.drop("segment").schema
    return (
        spark.read.schema(schema).parquet((scratch_dir / name).path)
        for name in partition_dirs
    )
