"""Daily time series queries for totals and chart metrics."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.operators import charts, rollup
from growthframe.sources.tables import read_panel


def entity_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return time series of the five chart metrics for the world, each active country and each active US locale."""
    return charts.entity_series(read_panel(spark, sf_dir))


def chart_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per plotted point, covering the full history for counts and the last 14 days for rates."""
    return charts.chart_points(entity_series(spark, sf_dir))


def scoped_locale_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return chart metrics for all active locales, keyed by country and locale to avoid name collisions."""
    return charts.scoped_locale_series(read_panel(spark, sf_dir))


def hierarchy_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up daily totals at world, country and locale level, with the count not attributed to any child entity."""
    return rollup.hierarchy_rollup(read_panel(spark, sf_dir))
