"""DuckDB reference SQL for the series queries."""

from growthframe.queries.shared_sql import (
    LATEST_DAY,
    LOCALE_TOTALS,
    PANEL,
    TOTAL,
    chart_series_sql,
)

ENTITY_SERIES = f"SELECT * FROM {chart_series_sql()}"

CHART_POINTS = f"""
    WITH s AS (SELECT *, day > max(day) OVER (PARTITION BY level, entity) - 14 AS recent FROM {chart_series_sql()})
    SELECT level, entity, 'confirmed' AS metric, 'Confirmed Cases' AS title, day, confirmed::DOUBLE AS value FROM s
    UNION ALL SELECT level, entity, 'new', 'Daily New Cases', day, new FROM s
    UNION ALL SELECT level, entity, 'new_weekly', 'New Cases Last 7 Days', day, new_weekly FROM s
    UNION ALL SELECT level, entity, 'growth_rate', 'Daily Growth Rate', day, growth_rate FROM s WHERE recent
    UNION ALL
    SELECT level, entity, 'growth_rate_weekly', 'Weekly Growth Rate', day, growth_rate_weekly FROM s WHERE recent
"""


def _growth_rate_sql(delta: str) -> str:
    previous_total = f"(confirmed - {delta})"
    return f"if({previous_total} = 0, nullif(sign({delta}), 0) * 'inf'::DOUBLE, {delta} / nullif({previous_total}, 0))"


SCOPED_LOCALE_SERIES = f"""
    SELECT country, locale, day, confirmed, new, {_growth_rate_sql("new")} AS growth_rate,
        new_weekly, {_growth_rate_sql("new_weekly")} AS growth_rate_weekly
    FROM (
        SELECT *, confirmed - lag(confirmed) OVER w AS new, confirmed - lag(confirmed, 7) OVER w AS new_weekly
        FROM {LOCALE_TOTALS} WINDOW w AS (PARTITION BY country, locale ORDER BY day)
    ) SEMI JOIN (FROM {PANEL} WHERE day = {LATEST_DAY}) USING (country, locale)
"""


def _sums(child_column: str) -> str:
    return f"""
        day, {TOTAL} AS confirmed, count(*) AS n_rows,
        coalesce(sum(confirmed) FILTER (p.{child_column} IS NULL), 0)::BIGINT AS unattributed
        FROM {PANEL} p
    """


HIERARCHY_ROLLUP = f"""
    SELECT 'locale' AS level, country, locale, {_sums("admin2")}
    WHERE country IS NOT NULL AND locale IS NOT NULL GROUP BY country, locale, day
    UNION ALL SELECT 'country', country, NULL, {_sums("locale")} WHERE country IS NOT NULL GROUP BY country, day
    UNION ALL SELECT 'world', NULL, NULL, {_sums("country")} GROUP BY day
"""
