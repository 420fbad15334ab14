"""Parquet I/O for typed results: models, vocabularies, curves and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortflow import schemas
from cohortflow.sources.filesystem import publish_output


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing any existing output, and read it back."""
    spark = df.sparkSession
    publish_output(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Write one row per model, including its learning rate and penalty, and read them back."""
    save_table(models.select("model_id", "eta", "mu", "n_seen", "weights"), path)
    return load_models(models.sparkSession, path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load all models from a file or folder, ignoring marker files.

    Externally trained models may lack ``n_seen``, the training sample count; it defaults to 0.
    """
    return spark.read.schema(schemas.MODELS).parquet(path).fillna({"n_seen": 0})


def save_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    """Write event codes, feature indices and divisors for later scoring, and read them back."""
    save_table(vocabulary.select("event_id", col("idx").cast("long"), "divisor"), path)
    return load_vocabulary(vocabulary.sparkSession, path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Load the mapping from ``event_id`` to feature ``idx`` and count-scaling ``divisor``."""
    vocabulary = spark.read.schema(schemas.VOCABULARY).parquet(path)
    return vocabulary.withColumn("idx", col("idx").cast("int"))
