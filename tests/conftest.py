import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortflow import settings
from cohortflow.session import build_session
from tests import tables

# Low thresholds force small test tables through the code paths used for very large tables.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.HOT_KEY_ROWS.key: 20,
    settings.SEGMENT_ROWS.key: 70,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            # The suite runs thousands of jobs too short to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical() -> str:
    """Return a directory of realistic test tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    return tables.write(
        tmp_path_factory.mktemp("hostile"), tables.make_adversarial_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables, all empty except the deployed models and their feature list."""
    return tables.write(
        tmp_path_factory.mktemp("empty"), tables.make_deployed_model_rows()
    )


@pytest.fixture(params=["typical", "hostile", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the three dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Apply :data:`LARGE_SCALE_CONF` for the duration of the test."""
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(params=["typical", "hostile", "empty", "as_if_huge"])
def any_scale(request: pytest.FixtureRequest) -> str:
    """Parametrize over the three datasets, plus ``hostile`` with :data:`LARGE_SCALE_CONF`."""
    return request.getfixturevalue(request.param) or request.getfixturevalue("hostile")
