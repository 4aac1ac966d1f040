"""Queries that join the table page's visitor action log to the growth tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.operators import views
from growthframe.operators.growth import published_growth
from growthframe.runtime import resolve_output_folder, run_concurrently
from growthframe.sinks.site import Site
from growthframe.sources.tables import read_panel, read_table


def _read_viewer_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "viewer_actions")


def search_growth_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the growth table rows for each search, using a case-insensitive match on the full name."""
    return views.get_search_results(
        published_growth(read_panel(spark, sf_dir)), _read_viewer_actions(spark, sf_dir)
    )


def download_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active search filter and exported row count for each download."""
    entities_df = views.get_listed_entities(read_panel(spark, sf_dir))
    return views.with_download_row_counts(
        views.get_downloads_with_filters(_read_viewer_actions(spark, sf_dir)),
        entities_df,
    )


def export_filtered_views(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export each distinct downloaded view as CSV and read the result back."""
    downloads_df, growth_df = run_concurrently(
        spark,
        lambda: views.get_downloads_with_filters(_read_viewer_actions(spark, sf_dir)),
        lambda: published_growth(read_panel(spark, sf_dir)),
    )
    site = Site(spark, resolve_output_folder(spark, target))
    site.write_views(views.get_downloaded_views(downloads_df, growth_df))
    return (
        site.read_views()
        .select(F.col("view_term").isNotNull().alias("filtered"), "*")
        .drop(*views.VIEW_KEYS)
    )


def completion_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the autocomplete terms for both search boxes: each listed name and its lowercase form."""
    return views.completion_terms(views.get_listed_entities(read_panel(spark, sf_dir)))


def autocomplete_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the match count and first ten suggestions for each prefix that visitors typed."""
    return views.suggestions(
        completion_terms(spark, sf_dir), _read_viewer_actions(spark, sf_dir)
    )
