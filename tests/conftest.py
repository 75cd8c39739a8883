from __future__ import annotations

import os
import time
import zoneinfo
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logweir import build_session
from logweir.plans.workspace import Workspace
from tests import awkward

# Load time zones from the `tzdata` package, since the system's database can be older than the JVM's.
zoneinfo.reset_tzpath([])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # PySpark converts naive datetimes using the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs that do not benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        # Even with the UI disabled, Spark retains the plans and tasks of the last thousand jobs in memory.
        **{f"spark.ui.retained{kind}": "50" for kind in ("Jobs", "Stages", "Tasks")},
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks, as on a cluster.
    return build_session("local[4,2]", settings)


@pytest.fixture(scope="module", autouse=True)
def released_streams() -> Iterator[None]:
    """Stop each module's streaming queries and close their state stores to release off-heap memory."""
    yield
    if session := SparkSession.getActiveSession():
        for query in session.streams.active:
            query.stop()
        session.streams.resetTerminated()
        session._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def space(spark: SparkSession) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
