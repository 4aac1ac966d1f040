"""Queries that apply restatements to the stored tables and report their impact."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.operators import restatements
from growthframe.plans.restate import MaterializedSeries, apply_reissues
from growthframe.runtime import resolve_output_folder
from growthframe.sinks.day_store import DayPartitionedTable
from growthframe.sinks.parquet import write_table
from growthframe.sources.tables import read_panel, read_tables


def _read_restatements(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "restatements", "restated_reports")


def restate_days(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return the stored base table after each day's latest restatement overwrites, adds or deletes its partition."""
    table = DayPartitionedTable(spark, resolve_output_folder(spark, target))
    table.seed(read_panel(spark, sf_dir))
    apply_reissues(table, *_read_restatements(spark, sf_dir))
    return table.read()


def incremental_series_merge(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the restatements into the stored chart series, and return the rows inserted, updated and deleted."""
    series = MaterializedSeries(spark, resolve_output_folder(spark, target))
    series.seed(read_panel(spark, sf_dir))
    return series.update(*_read_restatements(spark, sf_dir))


def restatement_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the places that the restatements would add, remove or change."""
    return restatements.restatement_diff(
        read_panel(spark, sf_dir), *_read_restatements(spark, sf_dir)
    )


def restatement_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the locales whose all-time peak changes in date or value after the restatements."""
    return restatements.restatement_impact(
        read_panel(spark, sf_dir), *_read_restatements(spark, sf_dir)
    )


def count_version_history(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return each published version of the country totals for restated days, with its validity interval."""
    versions = restatements.version_history(
        read_panel(spark, sf_dir), *_read_restatements(spark, sf_dir)
    )
    return write_table(
        versions, f"{resolve_output_folder(spark, target)}/count_versions"
    )
