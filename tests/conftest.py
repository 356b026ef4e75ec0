import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from wardlake import Stores, build_session
from wardlake.sources.scratch import ScratchDir

TEST_SETTINGS = {
    # Use a large UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.shuffle.partitions": "3",
    # The tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = build_session(os.cpu_count(), TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample snapshots sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def stores(spark: SparkSession, tmp_path: Path) -> Stores:
    return Stores.under(spark, str(tmp_path / "stores"))


@pytest.fixture
def working_stores(spark: SparkSession, tmp_path: Path) -> Stores:
    """Create stores in a scratch directory owned by this run, the only place the library deletes directories."""
    return Stores.under(spark, ScratchDir(spark, str(tmp_path)).path)


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the plan used when both sides are large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
