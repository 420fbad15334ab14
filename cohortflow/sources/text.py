"""Read and write plain text files, one row per ``line``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from cohortflow import settings
from cohortflow.operators.ordering import add_presorted_row_numbers, sort_rows
from cohortflow.sources.filesystem import publish_output

_FILE_SPLIT_COLUMNS = ["_split_file", "_split_start"]
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file or directory with its ``file_name`` and full ``file_path``."""
    return _scan(spark, path).drop(*_FILE_SPLIT_COLUMNS)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files arriving in a directory. ``line_id`` is always null."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.BATCH_BYTES.of(spark)
    )
    line_id = lit(None).cast("long").alias("line_id")
    return reader.text(path).select(
        line_id, "_metadata.file_name", col("value").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Like :func:`read_lines`, but add a 1-based ``line_id`` across all files in name order.

    Numbering is independent of Spark's file splits and does not shuffle the lines. Rows are
    materialized once, after ``parse``, which must preserve all rows and their order.
    """
    lines = _scan(spark, path)
    return add_presorted_row_numbers(
        parse(lines) if parse else lines, _FILE_SPLIT_COLUMNS, "line_id", start=1
    )


def write_lines(lines: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write the ``line`` column as text, sorted by ``order_by`` across files in name order."""
    line = col("line")
    # Readers strip a byte order mark at the start of a file, so double it if it is part of the data.
    needs_bom_escape = (monotonically_increasing_id() % 2**33 == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    text = when(needs_bom_escape, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    publish_output(
        lines.sparkSession, path, sort_rows(lines, order_by).select(text).write.text
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    metadata_fields = ["file_path", "file_block_start", "file_path", "file_name"]
    lines = spark.read.text(path).select(
        *[f"_metadata.{name}" for name in metadata_fields], "value"
    )
    return lines.toDF(*_FILE_SPLIT_COLUMNS, "file_path", "file_name", "line")
