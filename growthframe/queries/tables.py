"""Growth and acceleration tables for each level. A query fails if its lookback exceeds the available history."""

from pyspark.sql import DataFrame, SparkSession

from growthframe.defaults import DEFAULT_SCOPE
from growthframe.operators import acceleration, facts, growth, resends
from growthframe.operators.calendar import Calendar
from growthframe.operators.cleaning import clean_names
from growthframe.runtime import materialize, resolve_output_folder
from growthframe.sinks.parquet import write_table
from growthframe.sinks.site import Site
from growthframe.sources.tables import read_country, read_panel, read_table, read_tables


def country_growth_table(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish and return totals, new cases, growth metrics and peaks for each active country and the world."""
    growth_df = materialize(growth.country_growth(read_panel(spark, sf_dir)))
    Site(spark, resolve_output_folder(spark, target)).write_countries(growth_df)
    return growth.as_country_table(growth_df)


def locale_growth_table(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish and return the US locale growth table, rolling up districts and excluding non-US names."""
    site = Site(spark, resolve_output_folder(spark, target))
    calendar = Calendar.of(read_panel(spark, sf_dir))
    site.write_locales(
        growth.locale_growth(
            read_country(spark, sf_dir, DEFAULT_SCOPE.country), calendar=calendar
        )
    )
    return site.read_locale_table()


def locale_tables_with_exclusions(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish and return the locale tables for all countries, applying the manually maintained exclusion list."""
    excluded_df = read_table(spark, sf_dir, "excluded_locales")
    site = Site(spark, resolve_output_folder(spark, target))
    site.write_locale_tables(
        growth.all_locale_growth(read_panel(spark, sf_dir), excluded_df)
    )
    return site.read_locale_tables()


def admin2_growth_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the growth table for all active districts."""
    return growth.district_growth(read_panel(spark, sf_dir))


def multi_measure_growth_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the country growth table for confirmed cases, deaths and recoveries."""
    return growth.as_country_table(
        growth.multi_measure_growth(read_panel(spark, sf_dir))
    )


def growth_table_without_resends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the country growth table after deduplicating to the last count received per place and day."""
    return growth.as_country_table(
        growth.country_growth(
            resends.offset_duplicate_reports(read_panel(spark, sf_dir))
        )
    )


def growth_table_backfill(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Backfill the country and locale growth tables as of each past day, partitioned by ``as_of``."""
    panel_df = read_panel(spark, sf_dir)
    calendar = Calendar.of(panel_df)
    history_df = calendar.in_day_order(
        growth.growth_history(panel_df, calendar), "as_of"
    )
    return write_table(
        history_df,
        f"{resolve_output_folder(spark, target)}/growth_history",
        partition_by="as_of",
    )


def country_acceleration_table(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish and return the growth in new cases for the world and every country that has ever reported."""
    acceleration_df = materialize(
        acceleration.country_acceleration(read_panel(spark, sf_dir))
    )
    Site(spark, resolve_output_folder(spark, target)).write_countries(
        acceleration_df, "country_acceleration", by="new"
    )
    return growth.as_country_table(acceleration_df)


def locale_acceleration_table(
    spark: SparkSession, sf_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish and return the growth in new cases for every locale name in the history."""
    acceleration_df = materialize(
        acceleration.locale_acceleration(read_panel(spark, sf_dir))
    )
    Site(spark, resolve_output_folder(spark, target)).write_locales(
        acceleration_df, "locale_acceleration", by="new"
    )
    return acceleration_df


def orders_cumulative_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cumulative order counts by region, nation and priority, as a panel that any growth job accepts."""
    orders_df = facts.order_facts(
        *read_tables(spark, sf_dir, "orders", "customer", "nation", "region")
    )
    return facts.build_cumulative_panel(orders_df)


def events_growth_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the country growth table for an event log, using each user's nation as the country."""
    events_df = facts.event_facts(
        *read_tables(spark, sf_dir, "events", "customer", "nation")
    )
    panel_df = materialize(clean_names(facts.build_cumulative_panel(events_df)))
    return growth.as_country_table(growth.country_growth(panel_df))
