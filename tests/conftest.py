import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebell.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks once and uses a DST time zone to expose time zone bugs."""
    config = {
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(8, config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so queries are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the sample tables, which cover about 100 stocks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
