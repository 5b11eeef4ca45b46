import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(spark: SparkSession) -> SparkSession:
    """Return a session with few shuffle partitions, since task startup overhead dominates these small jobs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
