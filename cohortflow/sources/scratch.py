"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortflow.session import default_settings
from cohortflow.sources.filesystem import TemporaryFolder

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for results that persist after the application exits."""
    return f"{get_shared_folder(spark)}/cohortflow-output/{name}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the :func:`scratch_scope` or application exits."""
    folders = _application_folders.setdefault(spark.sparkContext, {})
    root = get_shared_folder(spark)
    if root not in folders:
        folders[root] = TemporaryFolder(spark, root).path
    return f"{_scoped_folder.get() or folders[root]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Results must be written elsewhere."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def clears_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``job(spark, ...)`` in a :func:`scratch_scope`. The job must save its own result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``spark`` if provided.

    Unlike caching, this truncates the lineage and the data survives executor loss.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held_in_order(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk, compressed and in order, until the block exits.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    coalesce_config = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(rows.sparkSession, coalesce_config):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partition and row order."""
    folder = get_shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
