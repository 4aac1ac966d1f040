"""DuckDB reference SQL for the overview queries."""

from growthframe.queries.shared_sql import (
    ANCHOR_OFFSETS,
    LATEST_DAY,
    PANEL,
    PEAK_DAY,
    calendar,
    increments_sql,
    growth_table_totals_sql,
)

REPORT_CALENDAR = f"""
    SELECT day, (SELECT count(*) FROM daily_reports WHERE report_day = day) AS n_rows,
        CASE back {" ".join(f"WHEN {offset} THEN '{name}'" for name, offset in ANCHOR_OFFSETS.items())} END AS anchor
    FROM (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM {PANEL}
    ) LEFT JOIN {calendar()} USING (day)
"""

LATEST_SNAPSHOT = f"SELECT country, locale, admin2, day, confirmed FROM {PANEL} WHERE day = {LATEST_DAY}"

PUBLISHED_TOTALS = f"SELECT * FROM {growth_table_totals_sql()}"

ENTITY_PEAKS = f"""
    SELECT level, entity, max(new) AS peak_new,
        first(day_before ORDER BY new DESC, day) FILTER (new IS NOT NULL) AS day_before_peak, {PEAK_DAY} AS peak_day
    FROM {increments_sql(growth_table_totals_sql(), "level, entity")} GROUP BY level, entity
"""
