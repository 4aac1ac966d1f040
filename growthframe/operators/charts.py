"""Chart page data: time series of five metrics for every published entity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE, Scope
from growthframe.functions.display import page_key, page_title
from growthframe.operators.calendar import latest_day
from growthframe.operators.joins import key_hash, prefilter
from growthframe.operators.rollup import (
    explode_levels,
    build_histories,
    build_non_null_key_histories,
)
from growthframe.operators.series import is_in_trailing_window, with_metrics
from growthframe.schemas import ENTITY_KEYS, LOCALE_KEYS, METRICS

# Chart title for each metric.
TITLES = {
    "confirmed": "Confirmed Cases",
    "new": "Daily New Cases",
    "growth_rate": "Daily Growth Rate",
    "new_weekly": "New Cases Last 7 Days",
    "growth_rate_weekly": "Weekly Growth Rate",
}

# Early rates over tiny totals would dwarf the recent ones, so these charts show only the last two weeks.
RATES = ("growth_rate", "growth_rate_weekly")
RATE_DAYS = 14


def earns_page(scope: Scope) -> Column:
    """Return a predicate for whether a latest-day row from ``explode_levels`` qualifies its entity for a page."""
    return (F.col("level") != "locale") | scope.contains()


def entity_series(
    panel: DataFrame, scope: Scope = DEFAULT_SCOPE, latest: Column | None = None
) -> DataFrame:
    """Compute metric time series for the world, active countries and active locales in ``scope``.

    Unlike its growth table row, a locale's chart sums all rows with that name across countries, and no names are
    excluded. Use ``scoped_locale_series`` to keep same-named locales separate. The ``latest`` day is scanned first so
    that the many unpublished locales are filtered out before the shuffle.
    """
    is_published = (
        F.col("day") == (latest_day(panel) if latest is None else latest)
    ) & earns_page(scope)
    levels = explode_levels(panel, F.col("locale")).withColumn(
        "locale", F.when(F.col("level") == "locale", F.col("entity"))
    )
    published_hashes = (
        levels.filter(is_published).select(key_hash(["locale"])).distinct()
    )
    return with_metrics(
        build_histories(
            prefilter(levels, ["locale"], published_hashes),
            ENTITY_KEYS,
            having=is_published,
        ),
        ENTITY_KEYS,
    )


def scoped_locale_series(panel: DataFrame) -> DataFrame:
    """Compute metric time series for every active (country, locale) pair, keeping growth from zero as infinity."""
    active_histories = build_non_null_key_histories(
        panel, LOCALE_KEYS, having=F.col("day") == latest_day(panel)
    )
    return with_metrics(active_histories, LOCALE_KEYS, keep_infinite=True)


def chart_points(series: DataFrame, rate_days: int = RATE_DAYS) -> DataFrame:
    """Unpivot to one row per plotted point. Rates are trimmed to the last ``rate_days`` only after being computed."""
    is_recent = is_in_trailing_window(
        F.col("day"), F.max("day").over(Window.partitionBy(*ENTITY_KEYS)), rate_days
    )
    titles = F.create_map(*(F.lit(text) for pair in TITLES.items() for text in pair))
    return (
        series.select(
            *ENTITY_KEYS,
            "day",
            is_recent.alias("recent"),
            *(F.col(name).cast("double") for name in METRICS),
        )
        .unpivot([*ENTITY_KEYS, "day", "recent"], list(METRICS), "metric", "value")
        .filter(F.col("recent") | ~F.col("metric").isin(*RATES))
        .select(
            *ENTITY_KEYS,
            "metric",
            titles[F.col("metric")].alias("title"),
            "day",
            "value",
        )
    )


def build_chart_documents(series: DataFrame, rate_days: int = RATE_DAYS) -> DataFrame:
    """Return one row per entity with its page key, title and five (day, value) arrays with at most one entry per day."""
    history = F.col("history")
    recent_history = F.filter(
        history,
        lambda row: is_in_trailing_window(row["day"], F.col("last_day"), rate_days),
    )

    def build_points(metric: str) -> Column:
        metric_history = recent_history if metric in RATES else history
        return F.transform(
            metric_history,
            lambda row: F.struct(row["day"].alias("day"), row[metric].alias("value")),
        )

    return (
        series.groupBy(*ENTITY_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("day", *METRICS))).alias("history"),
            F.max("day").alias("last_day"),
        )
        .select(
            *ENTITY_KEYS,
            page_key(F.col("level"), F.col("entity")).alias("page_key"),
            page_title(F.col("entity")).alias("title"),
            *(build_points(metric).alias(metric) for metric in METRICS),
        )
    )
