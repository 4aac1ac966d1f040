"""Queries that run the full refresh or individual stages. Each reads back and returns its published output."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.defaults import FIRST_DAY
from growthframe.operators.calendar import Calendar
from growthframe.operators.growth import published_growth
from growthframe.plans import refresh
from growthframe.queries.ingest import restored_landing
from growthframe.runtime import resolve_output_folder
from growthframe.sinks.site import Site
from growthframe.sources.tables import read_panel


def full_refresh(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild all outputs from the landing files and return the row count and total of each."""
    with restored_landing(spark, sf_dir) as (source, end_day):
        report = refresh.refresh(
            spark, source, resolve_output_folder(spark, target), end_day
        )
    return refresh.compute_output_stats(Site(spark, report.target))


def growth_tables_from_files(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build both growth tables from the landing files, counting anchor offsets over loaded days only."""
    site = Site(spark, resolve_output_folder(spark, target))

    def publish(staging_site: Site, panel: DataFrame, calendar: Calendar) -> None:
        staging_site.write_base(panel, calendar)
        refresh.publish_growth_tables(staging_site, staging_site.read_base(), calendar)

    with restored_landing(spark, sf_dir) as (source, end_day):
        refresh.ingest(site, source, FIRST_DAY, end_day, publish)
    return site.read_tables()


def stage_base_table(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Clean the stored reports and stage them as the CSV base table for downstream stages."""
    panel = read_panel(spark, sf_dir)
    site = Site(spark, resolve_output_folder(spark, target))
    site.write_base(panel, Calendar.of(panel))
    return site.read_base()


def publish_chart_pages(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish a page of five charts for the world, each active country and each active US locale."""
    panel = read_panel(spark, sf_dir)
    site = Site(spark, resolve_output_folder(spark, target))
    calendar = Calendar.of(panel)
    with site.edition() as staging_site:
        staging_site.write_base(panel, calendar)
        refresh.publish_charts(
            staging_site, refresh.read_staged_totals(staging_site), calendar
        )
    return site.read_chart_pages()


def publish_table_page(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish both growth tables as a page with row numbers, formatted values, chart links and captions."""
    panel = read_panel(spark, sf_dir)
    site = Site(spark, resolve_output_folder(spark, target))
    calendar = Calendar.of(panel)
    with site.edition() as staging_site:
        staging_site.write_tables(
            published_growth(panel, calendar=calendar), calendar.latest
        )
        refresh.publish_table(staging_site)
    return site.read_table_page()


def publish_page_index(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish the site, validate the table page's links and return the location of each chart page."""
    panel = read_panel(spark, sf_dir)
    site = Site(spark, resolve_output_folder(spark, target))
    refresh.publish_all(site, panel, Calendar.of(panel))
    return refresh.validate_links(site)
