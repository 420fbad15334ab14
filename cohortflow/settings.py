"""Size limits that can be tuned per cluster through the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark setting that affects the execution strategy but never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast.
BROADCAST_BYTES = Limit("spark.cohortflow.broadcastBytes", 64 * 1024 * 1024)

# Row count at which a join key is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Limit("spark.cohortflow.hotKeyRows", 1_000_000)

# Maximum number of weights, across all models, to broadcast for scoring. Above it, join by index.
BROADCAST_WEIGHTS = Limit("spark.cohortflow.broadcastWeights", 8_000_000)

# Number of samples between model checkpoints in an SGD pass.
SEGMENT_ROWS = Limit("spark.cohortflow.segmentRows", 250_000)

# Input bytes that a streaming source reads per micro-batch.
BATCH_BYTES = Limit("spark.cohortflow.batchBytes", 4 * 1024 * 1024 * 1024)
