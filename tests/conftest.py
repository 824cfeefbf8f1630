"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests import made_up
from wardbook.session import get_session

# Each example runs a Spark job over a whole list of values, so a few examples are enough.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")

# On tables this small, the optimizing JIT compiler costs far more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={base_dir}/derby.log",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with about 1,000 bills."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with about 10,000 bills."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small dataset plus hundreds of synthetic rows with edge-case values and duplicate ids."""
    base_tables = made_up.read_tables(small_dir)
    edge_case_tables = made_up.make_edge_case_tables()
    tables = {name: base_tables[name] + edge_case_tables[name] for name in base_tables}
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def junk_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory in which the columns imputed with a statistic have no valid values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("junk"), **made_up.make_tables_without_valid_values()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
