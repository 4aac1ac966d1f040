"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from growthframe.runtime import SHARED_FOLDER_CONF_KEY
from growthframe.schemas import FEED_TABLE_SCHEMAS
from growthframe.session import start_session
from tests.builders import make_report_rows, write_parquet
from tests.messy_feed import write_messy_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_CONF_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    with start_session("tests", settings) as session:
        yield session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to a dataset with enough locales to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("messy")
    write_messy_feed(folder)
    return str(folder)


@pytest.fixture
def feed(spark, tmp_path) -> Callable[..., str]:
    """Return a function that writes ``daily_reports`` from per-location ``counts`` and other tables from rows."""

    def write_tables(counts: dict | None = None, **tables: list[tuple]) -> str:
        for table_name, rows in {
            "daily_reports": make_report_rows(counts or {}),
            **tables,
        }.items():
            write_parquet(
                tmp_path / f"{table_name}.parquet", rows, FEED_TABLE_SCHEMAS[table_name]
            )
        return str(tmp_path)

    return write_tables
