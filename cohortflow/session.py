"""Spark session creation and utilities."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BASE_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Lookup partitions are usually small enough for a shuffled hash join, which avoids sorting events.
_TUNING_CONFIG = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Sending large rows to Python in small Arrow batches lets the same small buffers be reused.
SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("cohortflow").config(
        map=_BASE_CONFIG | (config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_config_defaults(spark, _TUNING_CONFIG)
    return spark


@contextmanager
def default_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``wanted`` that are not already set on the session."""
    unset_keys = _apply_config_defaults(spark, wanted)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _apply_config_defaults(spark: SparkSession, wanted: dict[str, str]) -> list[str]:
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    return unset_keys


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions, so executors do not need to import them."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled:
    def __init__(self, content: bytes):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (self._content,)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so stragglers in one do not block the others."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
