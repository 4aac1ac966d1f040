"""Intermediate steps of the growth tables as standalone queries, for tracing a published value to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.operators import calendar, growth
from growthframe.operators.cleaning import project_base
from growthframe.operators.rollup import aggregate_growth_table_totals
from growthframe.sources.tables import read_panel


def report_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every day in the history with its row count (0 if missing) and the growth table column it anchors."""
    return growth.anchor_days(spark, calendar.Calendar.of(read_panel(spark, sf_dir)))


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned rows for the latest day, which determine the active entities."""
    return project_base(calendar.latest_snapshot(read_panel(spark, sf_dir)))


def published_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily world, country and US locale totals used to build both growth tables."""
    return aggregate_growth_table_totals(read_panel(spark, sf_dir))


def entity_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the peak increase and its start and end days for the world, each country and each US locale."""
    return growth.entity_peaks(read_panel(spark, sf_dir))
