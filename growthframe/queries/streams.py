"""Queries that run a streaming job until all available input is processed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.queries.ingest import restored_landing
from growthframe.runtime import resolve_output_folder
from growthframe.sources.tables import read_panel, read_table, stream_table
from growthframe.streaming.days import LandedDays, GrowthTablesJob, PublishedTables
from growthframe.streaming.reports import (
    DailyTotalsJob,
    LatestPerPlaceJob,
    PeakAlertsJob,
    ReportDeduplicationJob,
)


def _run_report_stream(
    spark: SparkSession, sf_dir: str, target: str | None, job_type: type
) -> DataFrame:
    job = job_type(spark, resolve_output_folder(spark, target))
    job.follow(stream_table(spark, sf_dir, "daily_reports")).awaitTermination()
    return job.read()


def stream_daily_totals(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain daily totals for the world, each country and each US locale, including late-arriving rows."""
    return _run_report_stream(spark, sf_dir, target, DailyTotalsJob)


def stream_latest_per_place(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Maintain the latest record per place; a late-arriving row for an earlier day never overwrites a newer one."""
    return _run_report_stream(spark, sf_dir, target, LatestPerPlaceJob)


def stream_record_days(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return each country's current peak alerts, after updates and retractions caused by late-arriving rows."""
    return _run_report_stream(spark, sf_dir, target, PeakAlertsJob)


def stream_drop_resent_rows(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Deduplicate reports that polling delivered more than once."""
    return _run_report_stream(spark, sf_dir, target, ReportDeduplicationJob)


def stream_snapshot_ingest(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update the base table as new, late and corrected files arrive in the landing folder."""
    with restored_landing(spark, sf_dir) as (source, end_day):
        job = LandedDays(spark, resolve_output_folder(spark, target), end_day=end_day)
        job.follow(source).awaitTermination()
    return job.read()


def stream_tables_from_files(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Incrementally update both growth tables from the landing folder without rereading earlier files."""
    root = resolve_output_folder(spark, target)
    publisher = PublishedTables(spark, root)
    with restored_landing(spark, sf_dir) as (source, end_day):
        LandedDays(spark, root, end_day=end_day, tables=publisher).follow(
            source
        ).awaitTermination()
    return publisher.read()


def stream_growth_tables(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update both published growth tables as restated and new days arrive."""
    job = GrowthTablesJob(spark, resolve_output_folder(spark, target))
    job.seed(read_panel(spark, sf_dir))
    restatement_stream = stream_table(spark, sf_dir, "restatements")
    job.follow(
        restatement_stream, lambda: read_table(spark, sf_dir, "restated_reports")
    ).awaitTermination()
    return job.read()
