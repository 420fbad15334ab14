"""Shared helpers for corpus operators: document keys, sampling, tiled joins and materialization.

A corpus is a DataFrame with ``doc_id`` and ``text``. Both may contain nulls and duplicates.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from cohortflow.functions.draws import hash_uniform
from cohortflow.llm.tasks.batches import probe_partition
from cohortflow.session import default_settings
from cohortflow.sources.scratch import scratch_path, scratch_scope

SEED = 17

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PARTITIONS_PER_NARROW_FILE = 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_STORE_CONF = {
    # Shuffle files are not reused once the result is materialized, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of text, which both the JVM and Python
    buffer several times off-heap. The setting is not restored, because a lazy result is evaluated
    after its operator returns.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def document_key() -> Column:
    """Build the ``doc`` key: ``doc_id``, then a text hash to disambiguate duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text``; 64 bits would collide on the lines of a large corpus."""
    return struct(xxhash64(text).alias("high"), xxhash64(lit(SEED), text).alias("low"))


def nest_row(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding ``columns`` or replacing fields of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those with the lowest hash of the unique ``key``."""
    sample_hash = hash_uniform(SEED, "sample", col(key))
    # Without this prefilter, every partition would send its own top rows to the final task.
    candidates = df.filter(sample_hash * df.count() < 1.1 * max_rows + 100)
    return candidates.orderBy(sample_hash, key).limit(max_rows)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_rows`` documents labelled 0 or 1.

    Documents are sampled by a hash of the id. An id with multiple labels or texts gets the maximum
    of each.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, "doc_id", max_rows))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def probe_tiles(
    build_df: DataFrame, probe_df: DataFrame, make_probe_fn: Callable, schema: str
) -> DataFrame:
    """Match ``probe_df`` rows against the ``build_df`` rows of the same ``tile``.

    ``make_probe_fn(build_rows)`` returns a function that maps a probe batch to result batches.
    Each tile's build side must be of bounded size. Unlike in a cogroup, the probe side is streamed,
    so it can be arbitrarily large.
    """
    combined = build_df.withColumn("visiting", lit(False)).unionByName(
        probe_df.withColumn("visiting", lit(True)), allowMissingColumns=True
    )
    ordered = combined.repartition("tile").sortWithinPartitions("tile", "visiting")
    return ordered.mapInArrow(
        lambda batches: probe_partition(batches, make_probe_fn), schema
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, so that it survives executor loss."""
    spark = df.sparkSession
    path = path or scratch_path(spark)
    limit_arrow_batch_size(spark)
    with default_settings(spark, _STORE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_narrow(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize narrow rows, such as keys and counts, with :func:`store`, avoiding small files.

    Shuffle partitions are sized for full texts. With many partitions per core, writing a file for
    each costs far more than repartitioning.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions > cores * _PARTITIONS_PER_NARROW_FILE:
        df = df.repartition(partitions // _PARTITIONS_PER_NARROW_FILE)
    return store(df, path)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step(df, ...)`` to materialize its narrow result and clean up its scratch data."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return store_narrow(step(df, *args, **kwargs), path)

    return wrapper
