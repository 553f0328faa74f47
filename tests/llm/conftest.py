from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tapeline.llm.joins import MAX_BROADCAST_BYTES_KEY


@pytest.fixture
def tiny_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast thresholds so that small tables are treated as too large to broadcast."""
    settings = {
        MAX_BROADCAST_BYTES_KEY: "1500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
