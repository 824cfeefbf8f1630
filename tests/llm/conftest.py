"""Spark configuration that speeds up the many small jobs in these tests."""

import pytest

from tests.support import settings_applied


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
