"""Skew-aware joins between a large fact table and a lookup table."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cohortflow import settings
from cohortflow.sources.scratch import materialize

# Conservative in-memory size estimates for a fixed-width field and an array element.
FIELD_BYTES = 16
_ELEMENT_BYTES = 32

# Up to this many keys are inlined in an IN predicate, which Spark pushes down to the scan.
_MAX_LISTED_KEYS = 1000

# Only this many of the most frequent keys are salted. Any other key has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 100_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``key``: ``inner``, ``left``, ``semi`` or ``anti``.

    A small lookup is broadcast to avoid shuffling the facts; otherwise both sides are shuffled with
    hot keys salted. Unless its ``size`` in bytes is given, the lookup is scanned an extra time to
    measure it, so materialize it first if it is expensive to compute.
    """
    size = measure_size_bytes(lookup) if size is None else size
    if size <= settings.BROADCAST_BYTES.of(lookup.sparkSession):
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how)


def lookup_join_with_counts(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Perform an inner :func:`lookup_join`, using precomputed counts to skip the hot key scan.

    ``lookup`` must have one row per key, with that key's number of fact rows in ``row_count``. If
    the facts are shuffled, the result includes the salt (``lane``) and the key's salt bucket count
    (``lanes``); aggregating by key and salt then needs no further shuffle.
    """
    lookup_values = lookup.drop("row_count")
    if can_broadcast(lookup_values):
        return facts.join(broadcast(lookup_values), key)
    key_counts = lookup.select(key, col("row_count").alias("count"))
    hot_keys = broadcast(
        materialize(
            _select_hot_keys(key_counts, key, "lanes").withColumnRenamed("_hot", key)
        )
    )
    left = facts.join(hot_keys, key, "left").withColumn(
        "lane", spark_partition_id() % _salt_bucket_count("lane")
    )
    right = lookup_values.join(hot_keys, key, "left").withColumn(
        "lanes", _salt_bucket_count("lane")
    )
    right = right.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    return left.drop("lanes").join(right, [key, "lane"])


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether the measured size of ``lookup`` is within the broadcast threshold."""
    return measure_size_bytes(lookup) <= settings.BROADCAST_BYTES.of(
        lookup.sparkSession
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` by scanning it rather than relying on statistics."""
    return df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    size = lit(FIELD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        return size + coalesce(array_size(value), lit(0)).cast("long") * _ELEMENT_BYTES
    return size


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) in proportion to its row count.

    When a key is hot on one side, each of its rows there is assigned one salt bucket, and its rows
    on the other side are replicated to every bucket. The salt is derived from the input partition
    id, which also spreads duplicate rows and is stable across task retries.
    """
    hot_keys = _find_hot_keys(facts, key, "_fact_lanes")
    if how in ("semi", "anti"):
        lookup, hot_keys = lookup.select(key).distinct(), hot_keys.withColumn(
            "_lookup_lanes", lit(1)
        )
    else:
        hot_keys = hot_keys.join(
            _find_hot_keys(lookup.dropna(subset=key), key, "_lookup_lanes"),
            "_hot",
            "full",
        )
    hot_keys = broadcast(materialize(hot_keys))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.join(hot_keys, col(key).eqNullSafe(col("_hot")), "left")
            .withColumn(salt_col, spark_partition_id() % _salt_bucket_count(salt_col))
            .withColumn(
                other_salt_col,
                explode(sequence(lit(0), _salt_bucket_count(other_salt_col) - 1)),
            )
        )

    join_keys = [key, "_fact_lane", "_lookup_lane"]
    left = add_salt(facts, "_fact_lane", "_lookup_lane")
    right = add_salt(lookup, "_lookup_lane", "_fact_lane").select(
        *lookup.columns, *join_keys[1:]
    )
    joined = left.join(right.withColumn("_found", lit(True)), join_keys, how)
    if how == "left":
        # A replicated fact row may match in only some salt buckets; drop its unmatched copies.
        joined = joined.filter(
            col("_found") | (_salt_bucket_count("_lookup_lane") == 1)
        )
    return joined.drop("_hot", "_found", "_fact_lanes", "_lookup_lanes", *join_keys[1:])


def _salt_bucket_count(salt_col: str) -> Column:
    return coalesce(f"{salt_col}s", lit(1))


def _find_hot_keys(df: DataFrame, key: str, bucket_count_col: str) -> DataFrame:
    return _select_hot_keys(df.groupBy(key).count(), key, bucket_count_col)


def _select_hot_keys(
    key_counts: DataFrame, key: str, bucket_count_col: str
) -> DataFrame:
    rows_per_bucket = settings.HOT_KEY_ROWS.of(key_counts.sparkSession)
    n_buckets = least(
        ceil(col("count") / rows_per_bucket), lit(_MAX_SALT_BUCKETS)
    ).cast("int")
    return (
        key_counts.filter(col("count") > rows_per_bucket)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(col(key).alias("_hot"), n_buckets.alias(bucket_count_col))
    )


class KeySet:
    """The distinct integer keys of a materialized DataFrame, used to filter larger tables."""

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self._keys = df.select(key).dropna().distinct()

    @cached_property
    def _summary(self) -> tuple[int, int | None, int | None]:
        return self._keys.agg(count("*"), F.min(self.key), F.max(self.key)).first()

    @cached_property
    def _listed(self) -> str:
        return ", ".join(f"{key}L" for (key,) in self._keys.collect())

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these keys, pushing the key list or key range down to the scan."""
        n_keys, min_key, max_key = self._summary
        size = n_keys * FIELD_BYTES
        if n_keys == 0:
            return df.filter(lit(False))
        if n_keys <= _MAX_LISTED_KEYS and size <= settings.BROADCAST_BYTES.of(
            df.sparkSession
        ):
            return df.filter(f"{self.key} IN ({self._listed})")
        in_range = df.filter(col(self.key).between(min_key, max_key))
        return lookup_join(in_range, self._keys, self.key, "semi", size).select(
            df.columns
        )
