"""Shared fixtures: a Spark session and folders of generated samples, handwritten edge cases and empty tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from cratewise import schemas
from cratewise.jobs.loads import register_tables
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import Warehouse
from tests.odd_tables import EDGE_CASE_TABLES
from tests.rows import write_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield an untuned session. Its time zone has a half-hour offset and DST, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def warehouse_from(spark, tmp_path_factory) -> Callable[[str], Warehouse]:
    """Return a factory that creates a warehouse whose first version contains all tables in a folder."""

    def create_warehouse(folder: str) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        register_tables(warehouse, Tables.in_folder(spark, folder), *schemas.TABLES)
        return warehouse

    return create_warehouse
