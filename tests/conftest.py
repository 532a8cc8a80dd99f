"""Shared fixtures. All tests use one Spark session that writes only to the test run's temporary directory."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tillstar.session import build_session, session_settings
from tillstar.sources.catalog import Namespace

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # The tests are too short to benefit from the JVM's optimising JIT compiler (C2).
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    return Namespace.fresh(spark, "test")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Spread small inputs over many shuffle partitions so that keys span partition boundaries, as they do at scale."""
    settings = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
