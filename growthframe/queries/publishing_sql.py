"""DuckDB reference SQL for the publishing queries."""

from growthframe.queries.ingest_sql import INGEST_CTES
from growthframe.queries.shared_sql import (
    LATEST_DAY,
    PANEL,
    TOTAL,
    growth_tables_sql,
    chart_series_sql,
)

_TABLES_FROM_FILES_CTES = f"""
    {INGEST_CTES},
    padded AS (FROM loaded UNION ALL BY NAME SELECT day FROM status s WHERE s.status = 'loaded'),
    growth AS {growth_tables_sql("padded")}
"""

GROWTH_TABLES_FROM_FILES = f"WITH {_TABLES_FROM_FILES_CTES} SELECT * FROM growth"


def output_stats_sql(base: str, tables: str) -> str:
    """Build SQL for the row count and total of each output published from ``base`` and its growth ``tables``."""
    return f"""(
        WITH listed AS MATERIALIZED (SELECT level, current_day AS confirmed FROM {tables})
        SELECT 'base' AS output, '' AS entity, count(*) AS n_rows, {TOTAL} AS confirmed FROM {base}
        UNION ALL SELECT 'country_table', '', count(*), {TOTAL} FROM listed WHERE level <> 'locale'
        UNION ALL SELECT 'locale_table', '', count(*), {TOTAL} FROM listed WHERE level = 'locale'
        UNION ALL SELECT 'table_page', '', count(*), {TOTAL} FROM listed
        UNION ALL
        SELECT level || '_page', entity, 3 * count(*) + 2 * count(*) FILTER (day > (SELECT max(day) FROM {base}) - 14),
            arg_max(confirmed, day)
        FROM {chart_series_sql(base)} GROUP BY level, entity
    )"""


FULL_REFRESH = f"WITH {_TABLES_FROM_FILES_CTES} SELECT * FROM {output_stats_sql('loaded', 'growth')}"

STAGE_BASE_TABLE = f"SELECT country, locale, admin2, day, confirmed FROM {PANEL}"

PAGE_KEY = "'chart_pages/' || if(level = 'locale', 'locale', 'country') || '_' || entity || '.html'"


def _chart_points_sql(metric: str, predicate: str = "true") -> str:
    return f"list({{'day': day, 'value': {metric}}} ORDER BY day) FILTER ({predicate}) AS {metric}"


PUBLISH_CHART_PAGES = f"""
    SELECT level, entity, {PAGE_KEY} AS page_key, entity || ' Charts' AS title,
        {_chart_points_sql("confirmed")}, {_chart_points_sql("new")}, {_chart_points_sql("growth_rate", "recent")},
        {_chart_points_sql("new_weekly")}, {_chart_points_sql("growth_rate_weekly", "recent")}
    FROM (SELECT *, day > max(day) OVER (PARTITION BY level, entity) - 14 AS recent FROM {chart_series_sql()})
    GROUP BY level, entity
"""


def _format_columns(pattern: str, *columns: str) -> str:
    return ", ".join(
        f"format('{pattern}', t.{column}) AS {column}" for column in columns
    )


_FORMATTED_COUNTS = _format_columns(
    "{:,}", "current_day", "new_cases", "peak_new", "since_peak_new"
)
_FORMATTED_RATIOS = _format_columns(
    "{:,.2f}", "growth_rate", "growth_factor", "growth_rate_week", "growth_factor_week"
)

PUBLISH_TABLE_PAGE = f"""
    SELECT level, entity,
        row_number() OVER (PARTITION BY level = 'locale' ORDER BY t.current_day DESC, entity, level <> 'world')::INT
            AS row_no,
        {_FORMATTED_COUNTS}, {_FORMATTED_RATIOS},
        './' || {PAGE_KEY} AS charts_page, entity || ' Charts' AS link_text,
        'Confirmed Cases To ' || {LATEST_DAY} AS caption
    FROM {growth_tables_sql()} t
"""
