"""Scheduled full refresh of all published outputs from the landed CSV files.

Stages exchange data only through persisted outputs, so each can also run independently. A full refresh is committed
as a single site edition, so readers switch to all of its outputs atomically.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE, FIRST_DAY, Scope
from growthframe.operators.calendar import Calendar
from growthframe.operators.charts import build_chart_documents, entity_series
from growthframe.operators.growth import MIN_DAYS, published_growth
from growthframe.operators.rollup import build_history_arrays, total, pad_empty_days
from growthframe.operators.views import table_page
from growthframe.runtime import materialize, run_concurrently
from growthframe.schemas import ENTITY_KEYS, LOCALE_KEYS, METRICS
from growthframe.sinks.site import PAGE_INDEX_COLUMNS, Site
from growthframe.sources.landing import FileValidationResults, LandingFolder

log = logging.getLogger(__name__)

# Writes a panel and any derived outputs to a site. The panel's calendar may include days with no rows.
Publisher = Callable[[Site, DataFrame, Calendar], None]


class BrokenLinkError(LookupError):
    """Raised when a table page link or page index entry does not resolve to a document."""


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a successful refresh. A failed refresh raises instead of returning a report."""

    target: str
    latest_day: date
    n_loaded: int
    n_missing: int
    rejected: dict[date, str]


def ingest(
    site: Site,
    source: str,
    first_day: date,
    end_day: date,
    publish: Publisher = Site.write_base,
) -> FileValidationResults:
    """Call ``publish`` on the days that loaded, and record each day's load status even if publishing fails."""
    validation_results = LandingFolder(site.spark, source).check_days(
        first_day, end_day
    )
    with site.edition() as staged_site:
        run_concurrently(
            site.spark,
            lambda: site.write_status(validation_results.status(first_day, end_day)),
            lambda: publish(
                staged_site, validation_results.rows(), validation_results.calendar
            ),
        )
    return validation_results


def read_staged_totals(site: Site) -> DataFrame:
    """Read the base table once and aggregate it by locale and day, which is all that downstream stages need."""
    locale_histories = materialize(build_history_arrays(site.read_base(), LOCALE_KEYS))
    return locale_histories.select(
        *LOCALE_KEYS, F.inline(F.arrays_zip("day", "confirmed"))
    )


def publish_growth_tables(
    site: Site, base: DataFrame, calendar: Calendar, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Build and write both growth tables from the persisted base table or its totals."""
    tables = published_growth(pad_empty_days(base, calendar), scope, calendar)
    site.write_tables(tables, as_of=calendar.without_empty_days().latest)


def publish_charts(
    site: Site, totals: DataFrame, calendar: Calendar, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Write one document per chart page, plus the page index, from the persisted base table's totals."""
    site.write_chart_pages(
        build_chart_documents(
            entity_series(totals, scope, calendar.without_empty_days().latest)
        )
    )


def publish_table(site: Site) -> None:
    """Build and write the table page from the persisted growth tables."""
    site.write_table_page(
        table_page(site.read_tables(), site.read_summary().select("as_of").scalar())
    )


def publish_all(
    site: Site, panel: DataFrame, calendar: Calendar, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Publish ``panel`` as the base table, with both growth tables, the chart pages and the table page.

    Raises and leaves the site unchanged if any step fails or the history is too short for the growth tables.
    """
    calendar.require(MIN_DAYS)
    with site.edition() as staged_site:
        staged_site.write_base(panel, calendar)
        totals = read_staged_totals(staged_site)

        def publish_tables() -> None:
            publish_growth_tables(staged_site, totals, calendar, scope)
            publish_table(staged_site)

        run_concurrently(
            site.spark,
            publish_tables,
            lambda: publish_charts(staged_site, totals, calendar, scope),
        )


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    end_day: date,
    first_day: date = FIRST_DAY,
    scope: Scope = DEFAULT_SCOPE,
) -> RefreshReport:
    """Rebuild every output under ``target`` from the landing folder ``source``.

    No state is reused from earlier runs, so rerunning recovers from an interrupted refresh.
    """
    validation_results = ingest(
        Site(spark, target),
        source,
        first_day,
        end_day,
        partial(publish_all, scope=scope),
    )
    calendar = validation_results.calendar
    n_missing = (
        (end_day - first_day).days
        + 1
        - len(calendar.days)
        - len(validation_results.rejected)
    )
    report = RefreshReport(
        target,
        calendar.days[-1],
        len(calendar.days),
        n_missing,
        validation_results.rejected,
    )
    log.info("Refresh succeeded: %s", report)
    return report


def compute_output_stats(site: Site) -> DataFrame:
    """Compute the row count and confirmed total of each published output by reading back its files."""

    def summarize_output(
        output_name: str, df: DataFrame, count_column: Column | str
    ) -> DataFrame:
        stats = df.agg(
            F.count("*").alias("n_rows"), total(count_column).alias("confirmed")
        )
        return stats.select(
            F.lit(output_name).alias("output"), F.lit("").alias("entity"), "*"
        )

    page_stats_columns = [
        F.concat("level", F.lit("_page")).alias("output"),
        "entity",
        sum(F.size(metric) for metric in METRICS).cast("bigint").alias("n_rows"),
        F.element_at("confirmed", -1)["value"].alias("confirmed"),
    ]
    displayed_count = F.replace("current_day", F.lit(",")).cast("bigint")
    with site.edition() as snapshot:
        return (
            summarize_output("base", snapshot.read_base(), "confirmed")
            .unionByName(
                summarize_output(
                    "country_table", snapshot.read_country_table(), "current_day"
                )
            )
            .unionByName(
                summarize_output(
                    "locale_table", snapshot.read_locale_table(), "current_day"
                )
            )
            .unionByName(
                summarize_output(
                    "table_page", snapshot.read_table_page(), displayed_count
                )
            )
            .unionByName(snapshot.read_chart_pages().select(*page_stats_columns))
        )


def validate_links(site: Site) -> DataFrame:
    """Return each page index entry with its document's title, latest data point and number of inbound table links.

    Raises ``BrokenLinkError`` if a table row's link is not in the index, or an entry's file lacks its document.
    """
    with site.edition() as snapshot:
        index = snapshot.read_page_index()
        pages = snapshot.read_located_pages()
        table_rows = snapshot.read_table_page()
    last_point = F.element_at("confirmed", -1)
    page_summaries = pages.select(
        *PAGE_INDEX_COLUMNS,
        "title",
        last_point["day"].alias("last_day"),
        last_point["value"].alias("last_total"),
    )
    link_counts = table_rows.groupBy(
        F.regexp_replace("charts_page", r"\A\./", "").alias("page_key")
    ).count()
    # The only possible page key collision is between the world total and a country named World.
    is_link_target = (
        F.row_number().over(
            Window.partitionBy("page_key").orderBy(F.col("level") != "world")
        )
        == 1
    )
    n_links = F.zeroifnull(F.when(is_link_target, F.col("count"))).alias("n_links")
    entries = index.join(page_summaries, list(PAGE_INDEX_COLUMNS), "left").join(
        link_counts, "page_key", "full"
    )
    link_report = materialize(
        entries.select(
            *ENTITY_KEYS,
            "page_key",
            "location",
            "title",
            "last_day",
            "last_total",
            n_links,
        )
    )
    if broken_link := link_report.filter(F.col("title").isNull()).first():
        raise BrokenLinkError(f"{broken_link.page_key} leads to no document.")
    return link_report
