"""Deterministic hash-based sampling.

``rand(seed)`` depends on partitioning, so a task retry or a different cluster size can change
its results. These functions hash the row key instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def hash_random_bits(seed: int, salt: str, *keys: Column) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values."""
    return xxhash64(lit(seed).cast("long"), lit(salt), *keys)


def hash_uniform(seed: int, salt: str, *keys: Column) -> Column:
    """Return a deterministic value per key, uniformly distributed in [0, 1)."""
    return shiftrightunsigned(hash_random_bits(seed, salt, *keys), 11) / float(2**53)


def sample_model_ids(key: Column, model_ids: range, ratio: float, seed: int) -> Column:
    """Sample the ``model_ids`` for a row, each independently with probability ``ratio``."""
    if not model_ids or not 0 <= ratio <= 1:
        raise ValueError(
            "bagging needs at least one member and a ratio between 0 and 1"
        )
    id_array = lit(list(model_ids)).cast("array<long>")
    return F.filter(
        id_array, lambda model_id: hash_uniform(seed, "bag", key, model_id) < ratio
    )
