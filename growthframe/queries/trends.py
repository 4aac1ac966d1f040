"""Ranking and growth trend queries."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.models import doubling
from growthframe.operators import rankings, sketches, trends
from growthframe.schemas import LOCALE_KEYS
from growthframe.sources.tables import read_panel


def fastest_growing_locales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's top five locales by growth over the last week, from a baseline of at least 100 cases."""
    return rankings.fastest_growing_locales(read_panel(spark, sf_dir))


def leaderboard_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily country rankings with the week-over-week rank change and share of the world total."""
    return rankings.leaderboard_movement(read_panel(spark, sf_dir))


def peak_day_contributors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each locale's contribution to its country's largest daily increase."""
    return rankings.peak_day_contributors(read_panel(spark, sf_dir))


def threshold_aligned_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align country series on the day each reached 100 cases, with the cross-country median at each day offset."""
    return rankings.threshold_aligned_series(read_panel(spark, sf_dir))


def calendar_week_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the growth rate and growth factor per locale and calendar week."""
    return trends.calendar_week_growth(read_panel(spark, sf_dir))


def growth_phases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each locale's series at its inflection points into speeding, slowing and steady growth phases."""
    return trends.growth_phases(read_panel(spark, sf_dir))


def doubling_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the observed doubling time in days for each locale and day."""
    return doubling.doubling_times(read_panel(spark, sf_dir), LOCALE_KEYS)


def locale_lead_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each locale's weekly new cases with its country's at five lead/lag offsets."""
    return trends.locale_lead_lag(read_panel(spark, sf_dir))


def approx_reporting_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting places per week, to distinguish wider coverage from real growth."""
    return sketches.approx_reporting_places(read_panel(spark, sf_dir))


def approx_growth_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quantiles of weekly growth rates for each day, as a benchmark for individual places."""
    return sketches.approx_growth_quantiles(read_panel(spark, sf_dir))
