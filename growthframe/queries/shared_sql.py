"""Subqueries shared by the reference SQL modules. Each is parenthesized for use in a FROM clause."""

from growthframe.schemas import GROWTH_COLUMNS

GROWTH_COLUMNS_SQL = ", ".join(GROWTH_COLUMNS)

CLEAN_NAMES = """
    CASE WHEN country = 'Mainland China' THEN 'China' ELSE replace(country, ', ', ' - ') END AS country,
    replace(locale, ', ', ' - ') AS locale
"""

PANEL = f"""(
    SELECT {CLEAN_NAMES}, admin2, report_day AS day, confirmed, deaths, recovered, last_update, received_at
    FROM daily_reports
)"""

LATEST_DAY = "(SELECT max(report_day) FROM daily_reports)"

TOTAL = "coalesce(sum(confirmed), 0)::BIGINT"

IS_LISTED_LOCALE = "country = 'US' AND locale NOT IN ('France', 'Netherlands', 'United Kingdom', 'Denmark')"


def totals(keys: str, predicate: str = "true", panel: str = PANEL) -> str:
    return f"(SELECT {keys}, day, {TOTAL} AS confirmed FROM {panel} WHERE {predicate} GROUP BY ALL)"


COUNTRY_TOTALS = totals("country", "country IS NOT NULL")
LOCALE_TOTALS = totals("country, locale", "country IS NOT NULL AND locale IS NOT NULL")
PLACE_TOTALS = totals("country, locale, admin2")


def same(left: str, right: str, keys: str = "country, locale, admin2") -> str:
    """Build a null-safe equality join condition on ``keys``."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys.split(", ")
    )


def calendar(panel: str = PANEL) -> str:
    """Build SQL for the distinct report days, with ``back`` numbering them from 0 on the latest day."""
    return f"(SELECT day, row_number() OVER (ORDER BY day DESC) - 1 AS back FROM (SELECT DISTINCT day FROM {panel}))"


def world_and_country_totals_sql(panel: str = PANEL) -> str:
    return f"""(
        FROM {totals("'world' AS level, 'World' AS entity", "true", panel)}
        UNION ALL FROM {totals("'country' AS level, country AS entity", "country IS NOT NULL", panel)}
    )"""


def growth_table_totals_sql(panel: str = PANEL) -> str:
    locale_totals = totals(
        "'locale' AS level, locale AS entity", IS_LISTED_LOCALE, panel
    )
    return (
        f"(FROM {world_and_country_totals_sql(panel)} UNION ALL FROM {locale_totals})"
    )


def increments_sql(source: str, keys: str) -> str:
    """Build SQL that extends the totals with each entity's previous report day and the change since that day."""
    return f"""(
        SELECT *, lag(day) OVER w AS day_before, confirmed - lag(confirmed) OVER w AS new
        FROM {source} WINDOW w AS (PARTITION BY {keys} ORDER BY day)
    )"""


PEAK_DAY = "first(day ORDER BY new DESC, day) FILTER (new IS NOT NULL)"


def summary(source: str, keys: str, anchors: dict[str, int], panel: str = PANEL) -> str:
    """Build SQL for each entity's peak increase, anchor-day totals and active flag."""
    columns = ", ".join(
        f"coalesce(max(confirmed) FILTER (back = {n}), 0) AS {name}"
        for name, n in anchors.items()
    )
    return f"""(
        SELECT {keys}, max(new) AS peak_new, ((SELECT max(day) FROM {panel}) - {PEAK_DAY})::INT AS since_peak_new,
            {columns}, min(back) = 0 AS active
        FROM {increments_sql(source, keys)} JOIN {calendar(panel)} USING (day) GROUP BY {keys}
    )"""


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    return f"(round_even({numerator} / nullif({denominator}, 0) * 100, 0) / 100 + 0.0)"


def growth_metrics_sql(source: str, keys: str) -> str:
    """Build SQL that computes the growth table from a summary subquery."""
    factor = _rounded_ratio_sql("new_cases", "new_prev")
    factor_week = _rounded_ratio_sql("new_week", "new_week_prev")
    return f"""(
        SELECT {keys}, peak_new, since_peak_new, current_day, previous_day, two_days_ago, one_week_ago, two_weeks_ago,
            current_day - previous_day AS new_cases,
            previous_day - two_days_ago AS new_prev,
            current_day - one_week_ago AS new_week,
            one_week_ago - two_weeks_ago AS new_week_prev,
            {_rounded_ratio_sql("new_cases", "previous_day")} AS growth_rate,
            CASE WHEN {factor} >= 0 THEN {factor} END AS growth_factor,
            {_rounded_ratio_sql("new_week", "one_week_ago")} AS growth_rate_week,
            CASE WHEN {factor_week} >= 0 THEN {factor_week} END AS growth_factor_week
        FROM {source}
    )"""


ANCHOR_OFFSETS = {
    "current_day": 0,
    "previous_day": 1,
    "two_days_ago": 2,
    "one_week_ago": 7,
    "two_weeks_ago": 14,
}


def growth(source: str, keys: str, panel: str = PANEL) -> str:
    return growth_metrics_sql(
        f"(FROM {summary(source, keys, ANCHOR_OFFSETS, panel)} WHERE active)", keys
    )


def growth_tables_sql(panel: str = PANEL) -> str:
    return growth(growth_table_totals_sql(panel), "level, entity", panel)


def chart_series_sql(panel: str = PANEL) -> str:
    is_latest_day = f"day = (SELECT max(day) FROM {panel})"
    is_active_country = (
        f"country IN (SELECT country FROM {panel} WHERE {is_latest_day})"
    )
    matches_active_us_locale = f"locale IN (SELECT locale FROM {panel} WHERE {is_latest_day} AND country = 'US')"
    return f"""(
        SELECT level, entity, day, confirmed,
            confirmed - lag(confirmed) OVER w AS new,
            new / nullif(lag(confirmed) OVER w, 0) AS growth_rate,
            confirmed - lag(confirmed, 7) OVER w AS new_weekly,
            new_weekly / nullif(lag(confirmed, 7) OVER w, 0) AS growth_rate_weekly
        FROM (
            FROM {totals("'world' AS level, 'World' AS entity", "true", panel)}
            UNION ALL FROM {totals("'country' AS level, country AS entity", is_active_country, panel)}
            UNION ALL FROM {totals("'locale' AS level, locale AS entity", matches_active_us_locale, panel)}
        )
        WINDOW w AS (PARTITION BY level, entity ORDER BY day)
    )"""
