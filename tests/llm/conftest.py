"""Fixtures for checking corpus queries against brute-force results and testing large-input query plans."""

import os
from collections.abc import Iterator

import pytest


@pytest.fixture(scope="session")
def corpus_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so small tables use the same join strategy as large ones."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)
