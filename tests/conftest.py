from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from playmart.session import build_session
from playmart.tables import Warehouse
from tests import odd_data

# Limit JIT compilation, whose overhead outweighs its benefit for small test jobs.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with task retries and a time zone far from UTC to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "playmart-tests",
        "local[8,2]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The path to a small edge-case dataset with ties, nulls and boundary values."""
    return odd_data.write(tmp_path_factory.mktemp("odd"))
