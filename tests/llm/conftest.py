"""Spark session fixture that splits even small tables into many partitions and Arrow batches."""

import pytest
from pyspark.sql import SparkSession

from rolemill.operators.skew import HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def fragmented(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set(HOT_ROWS_SETTING, "50")
    return session
