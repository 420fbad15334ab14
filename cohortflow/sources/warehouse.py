"""Access to the clinical tables stored in a single directory as ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortflow import schemas, settings
from cohortflow.sources.parquet import load_models, load_vocabulary
from cohortflow.sources.scratch import scratch_path
from cohortflow.sources.svmlight import parse_samples
from cohortflow.sources.text import write_lines


class Warehouse:
    """Reads each table (a Parquet file or directory) with its declared schema.

    With ``streaming``, growing tables are read as streams; models and vocabulary remain static.
    """

    def __init__(self, spark: SparkSession, folder: str, streaming: bool = False):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.streaming = streaming

    @property
    def events(self) -> DataFrame:
        """The stored event history. Duplicate rows count as separate events."""
        return self._table("patient_events", schemas.EVENTS)

    @property
    def outcomes(self) -> DataFrame:
        """The mortality records."""
        return self._table("mortality", schemas.OUTCOMES)

    @property
    def history(self) -> tuple[DataFrame, DataFrame]:
        """Events and outcomes, the first two arguments of most operators."""
        return self.events, self.outcomes

    @property
    def event_lines(self) -> DataFrame:
        """Raw event files, one row per line."""
        return self._lines("event_lines", schemas.DELIVERED_LINES)

    @property
    def outcome_lines(self) -> DataFrame:
        """Raw mortality files, one row per line."""
        return self._table("mortality_lines", schemas.DELIVERED_LINES)

    @property
    def vectors(self) -> DataFrame:
        """Feature vectors submitted for scoring."""
        return self._table("patient_vectors", schemas.VECTORS)

    @property
    def feedback(self) -> DataFrame:
        """Physician feedback on the submitted vectors."""
        return self._table("physician_feedback", schemas.FEEDBACK)

    @property
    def models_path(self) -> str:
        """The path of the deployed ensemble."""
        return f"{self.folder}/stored_models.parquet"

    @property
    def models(self) -> DataFrame:
        """The deployed ensemble."""
        return load_models(self.spark, self.models_path)

    @property
    def vocabulary(self) -> DataFrame:
        """The feature vocabulary of the deployed ensemble."""
        return load_vocabulary(self.spark, f"{self.folder}/model_features.parquet")

    def sample_lines(self, dataset: str | None = None) -> DataFrame:
        """Return labelled SVMLight text, one row per line, optionally filtered by ``dataset``."""
        lines = self._lines("sample_lines", schemas.SAMPLE_LINES)
        return lines if dataset is None else lines.filter(col("dataset") == dataset)

    def samples(self, dataset: str | None = None) -> DataFrame:
        """Parse :meth:`sample_lines` and return the valid samples."""
        return parse_samples(self.sample_lines(dataset))

    def event_files(self) -> str:
        """Export the raw event lines to a scratch directory and return its path."""
        return self._unpack(self.event_lines)

    def outcome_files(self) -> str:
        """Export the raw mortality lines to a scratch directory and return its path."""
        return self._unpack(self.outcome_lines)

    def sample_files(self, dataset: str | None = None, in_order: bool = False) -> str:
        """Export a dataset's SVMLight lines to a scratch directory and return its path."""
        return self._unpack(self.sample_lines(dataset), in_order)

    def _unpack(self, lines: DataFrame, in_order: bool = False) -> str:
        path = scratch_path(self.spark)
        write_lines(lines, path, order_by=["line_id"] if in_order else [])
        return path

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        if not self.streaming:
            return self.spark.read.schema(schema).parquet(
                f"{self.folder}/{name}.parquet"
            )
        # A streaming file source needs a directory or a glob, and only a glob can match a single file.
        escaped_folder = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.folder)
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", settings.BATCH_BYTES.of(self.spark))
            .parquet(f"{escaped_folder}/{{{name}}}.parquet")
        )

    def _lines(self, name: str, schema: str) -> DataFrame:
        """Read a table of text lines, repartitioning batch reads that have few partitions.

        Parsing costs far more than shuffling, and few row groups would limit parallelism.
        """
        lines = self._table(name, schema)
        parallelism = self.spark.sparkContext.defaultParallelism
        if self.streaming or lines.rdd.getNumPartitions() > parallelism:
            return lines
        return lines.repartition(parallelism, "line_id")
