"""DuckDB reference SQL for the restatement queries."""

from growthframe.queries.shared_sql import (
    CLEAN_NAMES,
    COUNTRY_TOTALS,
    PANEL,
    PEAK_DAY,
    PLACE_TOTALS,
    TOTAL,
    chart_series_sql,
    same,
    increments_sql,
    totals,
)

RESTATE_DAYS = f"""
    SELECT country, locale, admin2, day, confirmed FROM {PANEL} WHERE day NOT IN (SELECT report_day FROM restatements)
    UNION ALL
    SELECT {CLEAN_NAMES}, admin2, report_day, confirmed FROM restated_reports JOIN (
        FROM restatements
        QUALIFY row_number() OVER (PARTITION BY report_day ORDER BY issued_at DESC, restatement_id DESC) = 1
    ) USING (restatement_id)
"""

INCREMENTAL_SERIES_MERGE = f"""
    WITH corrected AS ({RESTATE_DAYS})
    SELECT level, entity, day,
        CASE WHEN s.confirmed IS NULL THEN 'insert' WHEN t.confirmed IS NULL THEN 'delete' ELSE 'update' END AS change,
        t.confirmed, t.new, t.growth_rate, t.new_weekly, t.growth_rate_weekly
    FROM {chart_series_sql()} s FULL JOIN {chart_series_sql("corrected")} t USING (level, entity, day)
    WHERE NOT ({same("s", "t", "confirmed, new, new_weekly")})
"""

RESTATEMENT_DIFF = f"""
    WITH corrected AS ({RESTATE_DAYS})
    SELECT coalesce(o.country, n.country) AS country, coalesce(o.locale, n.locale) AS locale,
        coalesce(o.admin2, n.admin2) AS admin2, coalesce(o.day, n.day) AS day,
        CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
        o.confirmed AS old_total, n.confirmed AS new_total
    FROM {PLACE_TOTALS} o
    FULL JOIN {totals("country, locale, admin2", panel="corrected")} n ON {same("o", "n")} AND o.day = n.day
    WHERE o.confirmed IS DISTINCT FROM n.confirmed
"""


def _peaks_sql(panel: str, prefix: str) -> str:
    locale_totals = totals(
        "country, locale", "country IS NOT NULL AND locale IS NOT NULL", panel
    )
    return f"""(
        SELECT country, locale, max(new) AS {prefix}_peak, {PEAK_DAY} AS {prefix}_peak_day
        FROM {increments_sql(locale_totals, "country, locale")} GROUP BY country, locale
    )"""


RESTATEMENT_IMPACT = f"""
    WITH corrected AS ({RESTATE_DAYS})
    SELECT * FROM {_peaks_sql(PANEL, "old")} FULL JOIN {_peaks_sql("corrected", "new")} USING (country, locale)
    WHERE old_peak IS DISTINCT FROM new_peak OR old_peak_day IS DISTINCT FROM new_peak_day
"""

COUNT_VERSION_HISTORY = f"""
    WITH reissues AS (
        SELECT restatement_id, report_day AS day, issued_at,
            row_number() OVER (PARTITION BY report_day ORDER BY issued_at, restatement_id) AS edition
        FROM restatements
    ),
    published AS (
        SELECT country, day, 0 AS edition, confirmed FROM {COUNTRY_TOTALS} WHERE day IN (SELECT day FROM reissues)
        UNION ALL
        SELECT country, day, edition, {TOTAL}
        FROM (SELECT restatement_id, {CLEAN_NAMES}, confirmed FROM restated_reports)
        JOIN reissues USING (restatement_id) WHERE country IS NOT NULL GROUP BY ALL
    ),
    runs AS (
        SELECT country, day, confirmed, min(edition) AS opened, max(edition) + 1 AS closed
        FROM (
            SELECT *, edition - row_number() OVER (PARTITION BY country, day, confirmed ORDER BY edition) AS run
            FROM published
        )
        GROUP BY country, day, confirmed, run
    )
    SELECT country, r.day, row_number() OVER (PARTITION BY country, r.day ORDER BY opened)::INT AS version, confirmed,
        a.issued_at AS valid_from, b.issued_at AS valid_to
    FROM runs r
    LEFT JOIN reissues a ON a.day = r.day AND a.edition = opened
    LEFT JOIN reissues b ON b.day = r.day AND b.edition = closed
"""
