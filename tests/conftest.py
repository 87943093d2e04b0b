from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ballast.session import session_builder
from tests.awkward_tables import write_edge_case_tables
from tests.support import non_default_session_settings, lowered_size_checks


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("ballast tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # Disable the JVM's optimizing JIT compiler: it isn't worth the overhead for thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large() -> Iterator[None]:
    with lowered_size_checks():
        yield


@pytest.fixture
def foreign_session(spark: SparkSession) -> Iterator[None]:
    with non_default_session_settings(spark):
        yield
