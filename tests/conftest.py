"""Shared test fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample snapshots."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spendlens.session import local_session
from spendlens.sources import Warehouse
from tests.awkward import write_edge_case_snapshot

_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.driver.memory": "3g",
    # Tests run many tiny queries, which do not benefit from large buffers or the optimizing JIT compiler.
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork",
}


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = local_session(4, _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample snapshot sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
