import pytest


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to three rows so that groups span multiple batches."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 3)
    yield
    spark.conf.unset(config_key)
