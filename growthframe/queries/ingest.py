"""Ingestion queries over raw source files: load status, rejection reasons and parsed rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from growthframe.defaults import FIRST_DAY
from growthframe.operators import validation
from growthframe.plans.refresh import ingest
from growthframe.runtime import resolve_output_folder, run_concurrently, scratch_folder
from growthframe.sinks.parquet import write_table
from growthframe.sinks.site import Site
from growthframe.sources.archive import get_last_landing_day, restore_landing
from growthframe.sources.landing import LandingFolder
from growthframe.sources.tables import read_tables


def _read_archive(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "snapshot_files", "snapshot_lines")


@contextmanager
def restored_landing(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, date]]:
    """Restore archived files to a temporary landing folder, and yield its path and the last day to ingest."""
    files, lines = _read_archive(spark, sf_dir)
    with scratch_folder(spark, "restored") as folder:
        source = f"{folder}/landing"
        end_day, _ = run_concurrently(
            spark,
            lambda: get_last_landing_day(files),
            lambda: restore_landing(files, lines, source),
        )
        yield source, end_day or FIRST_DAY - timedelta(days=1)


def snapshot_load_status(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the load status of each day's latest file: loaded, missing or the rejection reason."""
    site = Site(spark, resolve_output_folder(spark, target))
    site.write_status(validation.load_status(*_read_archive(spark, sf_dir)))
    return site.read_status()


def ingest_base_table(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build the base table from landed CSV files, normalizing schemas, dropping rejected days and cleaning names."""
    site = Site(spark, resolve_output_folder(spark, target))
    with restored_landing(spark, sf_dir) as (source, end_day):
        ingest(site, source, FIRST_DAY, end_day)
    return site.read_base()


def stack_snapshot_measures(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the loaded files to one typed table partitioned by day, including deaths, recoveries and update times."""
    with restored_landing(spark, sf_dir) as (source, end_day):
        validation_results = LandingFolder(spark, source).check_days(FIRST_DAY, end_day)
        rows = validation_results.calendar.in_day_order(validation_results.rows())
        return write_table(
            rows, f"{resolve_output_folder(spark, target)}/measures", partition_by="day"
        )


def quarantine_bad_lines(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their line number and rejection reason so the data provider can fix them."""
    return write_table(
        validation.find_invalid_lines(*_read_archive(spark, sf_dir)),
        f"{resolve_output_folder(spark, target)}/quarantine",
    )


def snapshot_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift: each header layout in the feed, with its date range, volume and base column positions."""
    return validation.summarize_header_drift(*_read_archive(spark, sf_dir))
