"""Growth tables: each entity's latest total, growth metrics and peak daily increase."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE, FIRST_DAY, Scope
from growthframe.functions.ratios import (
    growth_factor,
    growth_rate,
    null_if_negative,
    round_ratio,
)
from growthframe.operators.calendar import Calendar, date_spine
from growthframe.operators.joins import anti_join
from growthframe.operators.rollup import (
    explode_levels,
    aggregate_daily_totals,
    drop_null_keys,
    build_histories,
    build_history_arrays,
    total,
)
from growthframe.operators.series import total_on_day, with_peak
from growthframe.runtime import create_small_df
from growthframe.schemas import ENTITY_KEYS, GROWTH_COLUMNS, LOCALE_KEYS, PLACE_KEYS

# Maps each anchor total column to its lookback offset, in calendar positions before the latest day.
ANCHORS = {
    "current_day": 0,
    "previous_day": 1,
    "two_days_ago": 2,
    "one_week_ago": 7,
    "two_weeks_ago": 14,
}
MIN_DAYS = max(ANCHORS.values()) + 1

MEASURES = ("confirmed", "deaths", "recovered")


def anchor_days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return a date spine over the calendar's range, with each day's ``n_rows`` and ``anchor`` name, if any."""
    anchor_names = {offset: name for name, offset in ANCHORS.items()}
    calendar_rows = [
        (day, calendar.n_rows[day], anchor_names.get(offset))
        for offset, day in enumerate(reversed(calendar.days))
    ]
    spine = date_spine(spark, min(calendar.days, default=FIRST_DAY), calendar.latest)
    return spine.join(
        create_small_df(spark, calendar_rows, "day DATE, n_rows BIGINT, anchor STRING"),
        "day",
        "left",
    ).fillna(0)


def entity_peaks(panel: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the peak increase for the world, each country and each locale in ``scope``, including inactive ones."""
    peaks = with_peak(
        build_history_arrays(explode_levels(panel, scope.listed_locale()), ENTITY_KEYS)
    )
    return peaks.select(*ENTITY_KEYS, "peak_new", "day_before_peak", "peak_day")


def summarize_entities(
    panel: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    anchors: Mapping[str, int],
) -> DataFrame:
    """Return one row per entity with its peak, its total on each anchor day (0 if missing) and an ``active`` flag.

    Raises ``ShortHistoryError`` if an anchor precedes the start of the calendar, rather than reporting it as 0.
    """
    calendar.require(max(anchors.values()) + 1)
    return with_peak(build_history_arrays(panel, keys)).select(
        *keys,
        "peak_new",
        F.datediff(calendar.latest, "peak_day").alias("since_peak_new"),
        *(
            F.zeroifnull(total_on_day(calendar.back(offset))).alias(name)
            for name, offset in anchors.items()
        ),
        (F.element_at("day", -1) == calendar.latest).alias("active"),
    )


def _with_growth(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive the increases and ratios. Negative factors are nulled after rounding, so -1/1000 is kept as 0.0."""
    current_day, previous_day, two_days_ago, one_week_ago, two_weeks_ago = map(
        F.col, ANCHORS
    )
    new_cases = current_day - previous_day
    new_prev = previous_day - two_days_ago
    new_week = current_day - one_week_ago
    new_week_prev = one_week_ago - two_weeks_ago
    derived_cols = {
        "new_cases": new_cases,
        "new_prev": new_prev,
        "new_week": new_week,
        "new_week_prev": new_week_prev,
        "growth_rate": round_ratio(growth_rate(current_day, previous_day)),
        "growth_factor": null_if_negative(
            round_ratio(growth_factor(new_cases, new_prev))
        ),
        "growth_rate_week": round_ratio(growth_rate(current_day, one_week_ago)),
        "growth_factor_week": null_if_negative(
            round_ratio(growth_factor(new_week, new_week_prev))
        ),
    }
    return summary.withColumns(derived_cols).select(*keys, *GROWTH_COLUMNS)


def growth_table(
    panel: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Build a growth table grouped by ``keys``, with one row per entity that reported on the calendar's latest day."""
    return _with_growth(
        summarize_entities(panel, keys, calendar, ANCHORS).filter("active"), keys
    )


def country_growth(panel: DataFrame) -> DataFrame:
    """Build the growth table for countries and the world, keyed by ``level`` and ``entity``."""
    return growth_table(explode_levels(panel), ENTITY_KEYS, Calendar.of(panel))


def locale_growth(
    panel: DataFrame, scope: Scope = DEFAULT_SCOPE, calendar: Calendar | None = None
) -> DataFrame:
    """Build the growth table for the locales in ``scope``.

    Anchors count the reporting days of all countries, so pass the full ``calendar`` with a filtered panel.
    """
    return growth_table(
        panel.filter(scope.lists()), ["locale"], calendar or Calendar.of(panel)
    )


def published_growth(
    panel: DataFrame, scope: Scope = DEFAULT_SCOPE, calendar: Calendar | None = None
) -> DataFrame:
    """Build the country and locale growth tables in one pass over the panel, keyed by ``level`` and ``entity``."""
    return growth_table(
        explode_levels(panel, scope.listed_locale()),
        ENTITY_KEYS,
        calendar or Calendar.of(panel),
    )


def all_locale_growth(panel: DataFrame, excluded: DataFrame) -> DataFrame:
    """Build the growth table for the locales of every country, except the (country, locale) pairs in ``excluded``."""
    return anti_join(
        growth_table(
            drop_null_keys(panel, LOCALE_KEYS), LOCALE_KEYS, Calendar.of(panel)
        ),
        excluded,
        LOCALE_KEYS,
    )


def district_growth(panel: DataFrame) -> DataFrame:
    """Build the growth table for places with a non-null ``admin2``."""
    return growth_table(
        drop_null_keys(panel, ["admin2"]), PLACE_KEYS, Calendar.of(panel)
    )


def multi_measure_growth(
    panel: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Build the country growth table for several cumulative measures, aggregating before unpivoting."""
    wide_df = aggregate_daily_totals(
        explode_levels(panel), ENTITY_KEYS, **{name: total(name) for name in measures}
    )
    long_df = wide_df.unpivot(
        [*ENTITY_KEYS, "day"], list(measures), "measure", "value"
    ).withColumnRenamed("value", "confirmed")
    return growth_table(long_df, ["measure", *ENTITY_KEYS], Calendar.of(panel))


def growth_history(
    panel: DataFrame, calendar: Calendar, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build point-in-time country and locale growth tables for every day (``as_of``) with enough history.

    One sorted pass covers all days: anchors are range frames over calendar positions and the peak is a running maximum.
    """
    entity_window = Window.partitionBy(*ENTITY_KEYS).orderBy("position")
    anchor_cols = {
        name: F.coalesce(
            F.max("confirmed").over(entity_window.rangeBetween(-offset, -offset)),
            F.lit(0),
        )
        for name, offset in ANCHORS.items()
    }
    new_cases = F.col("new")
    earliest_peak = F.max(
        F.when(new_cases.isNotNull(), F.struct(new_cases, -F.col("position"), "day"))
    ).over(entity_window)
    summary = (
        calendar.with_position(
            build_histories(explode_levels(panel, scope.listed_locale()), ENTITY_KEYS)
        )
        .withColumn("new", F.col("confirmed") - F.lag("confirmed").over(entity_window))
        .withColumns({"peak": earliest_peak, **anchor_cols})
        .filter(F.col("position") >= MIN_DAYS - 1)
        .withColumns(
            {
                "peak_new": F.col("peak.new"),
                "since_peak_new": F.datediff("day", "peak.day"),
            }
        )
        .withColumnRenamed("day", "as_of")
    )
    return _with_growth(summary, ["as_of", *ENTITY_KEYS])


def leaderboard_order(sort_col: str = "current_day") -> list[Column]:
    """Return sort keys: ``sort_col`` descending, then name, with the world total before a country of the same name."""
    return [F.desc(sort_col), F.asc("entity"), F.desc("level")]


def as_country_table(table: DataFrame) -> DataFrame:
    """Replace ``level`` and ``entity`` with ``country_region`` and ``is_world``."""
    replacements = {
        "level": F.col("entity").alias("country_region"),
        "entity": (F.col("level") == "world").alias("is_world"),
    }
    return table.select(*(replacements.get(name, name) for name in table.columns))
