"""Data quality audits of the stored reports, covering omissions and reporting artefacts in the published numbers."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.operators import anomalies, coverage, resends, trends
from growthframe.operators.rollup import aggregate_non_null_key_totals
from growthframe.sources.tables import read_panel


def inactive_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find countries and locales excluded from the growth tables because they have no row on the latest day."""
    return coverage.inactive_entities(read_panel(spark, sf_dir))


def reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps where a place was missing from the daily files and later reappeared."""
    return coverage.reporting_gaps(read_panel(spark, sf_dir))


def stale_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find places in the latest file whose count has not changed for at least two weeks."""
    return coverage.stale_places(read_panel(spark, sf_dir))


def carry_forward_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return country totals for every calendar day, forward-filling gaps where a place or a whole file is missing."""
    return coverage.carry_forward_totals(read_panel(spark, sf_dir))


def increment_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each country's new cases into actual change and the effect of places entering or leaving the files."""
    return coverage.increment_breakdown(read_panel(spark, sf_dir))


def downward_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each decrease in a place's cumulative count and the day the count returned to its previous level."""
    return anomalies.downward_revisions(read_panel(spark, sf_dir))


def backlog_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a locale's new cases far exceed its recent baseline and could be mistaken for a peak."""
    return anomalies.backlog_spikes(read_panel(spark, sf_dir))


def weekday_reporting_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure day-of-week seasonality in each country's new cases, which can distort the daily growth factor."""
    return trends.compute_weekday_seasonality(
        aggregate_non_null_key_totals(read_panel(spark, sf_dir), ["country"]),
        ["country"],
    )


def chart_table_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a US locale's chart and table sum different rows because a non-US locale has the same name."""
    return anomalies.chart_table_mismatch(read_panel(spark, sf_dir))


def repeated_report_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate reports for the same place and day, and measure how much they inflate the totals."""
    return resends.find_duplicate_reports(read_panel(spark, sf_dir))


def first_published_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much late-arriving rows changed each country's daily total after it was first published."""
    return resends.first_published_totals(read_panel(spark, sf_dir))
