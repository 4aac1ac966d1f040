"""DuckDB reference SQL for the data quality audits."""

from growthframe.queries.shared_sql import (
    COUNTRY_TOTALS,
    LATEST_DAY,
    LOCALE_TOTALS,
    PANEL,
    PLACE_TOTALS,
    TOTAL,
    calendar,
    same,
    increments_sql,
    totals,
)

INACTIVE_ENTITIES = f"""
    SELECT level, country, locale, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
        arg_max(confirmed, day) AS last_total, ({LATEST_DAY} - max(day))::INT AS days_silent
    FROM (
        SELECT 'locale' AS level, * FROM {LOCALE_TOTALS}
        UNION ALL BY NAME SELECT 'country' AS level, * FROM {COUNTRY_TOTALS}
    )
    GROUP BY level, country, locale HAVING max(day) < {LATEST_DAY}
"""

REPORTING_GAPS = f"""
    SELECT country, locale, admin2, day_before AS last_seen, s.day AS next_seen, count(*)::INT AS n_missed, new AS jump
    FROM {increments_sql(PLACE_TOTALS, "country, locale, admin2")} s JOIN {calendar()} c ON c.day > day_before AND c.day < s.day
    GROUP BY country, locale, admin2, day_before, s.day, new
"""

STALE_PLACES = f"""
    WITH today AS (
        SELECT country, locale, admin2, day, {TOTAL} AS confirmed, max(last_update)::DATE AS updated_day
        FROM {PANEL} WHERE day = {LATEST_DAY} GROUP BY ALL
    ),
    flat AS (
        SELECT t.*, h.day AS flat_day FROM today t JOIN {PLACE_TOTALS} h ON {same("t", "h")}
        QUALIFY bool_and(h.confirmed = t.confirmed)
            OVER (PARTITION BY t.country, t.locale, t.admin2 ORDER BY h.day DESC)
    )
    SELECT country, locale, admin2, confirmed, min(flat_day) AS flat_since, (day - min(flat_day))::INT AS flat_days,
        updated_day
    FROM flat GROUP BY country, locale, admin2, confirmed, day, updated_day HAVING flat_days >= 14
"""

CARRY_FORWARD_TOTALS = f"""
    WITH places AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY country, locale, admin2) AS place
        FROM {PLACE_TOTALS} WHERE country IS NOT NULL
    ),
    days AS (
        SELECT place, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM places GROUP BY place
    )
    SELECT country, d.day, sum(if(p.day = d.day, confirmed, 0))::BIGINT AS reported, sum(confirmed)::BIGINT AS filled,
        count(*) AS n_places, count(*) FILTER (p.day < d.day) AS n_carried
    FROM days d ASOF JOIN places p ON d.place = p.place AND d.day >= p.day GROUP BY country, d.day
"""

INCREMENT_BREAKDOWN = f"""
    WITH places AS (FROM {PLACE_TOTALS} JOIN {calendar()} USING (day) WHERE country IS NOT NULL),
    compared AS (
        SELECT coalesce(a.country, b.country) AS country, coalesce(b.back, a.back - 1) AS back,
            a.confirmed AS earlier, b.confirmed AS later
        FROM places a FULL JOIN places b ON {same("a", "b")} AND b.back = a.back - 1
    )
    SELECT country, day, (coalesce(sum(later), 0) - coalesce(sum(earlier), 0))::BIGINT AS new_cases,
        coalesce(sum(later - earlier), 0)::BIGINT AS continuing,
        coalesce(sum(later) FILTER (earlier IS NULL), 0)::BIGINT AS entered,
        coalesce(sum(earlier) FILTER (later IS NULL), 0)::BIGINT AS departed,
        count(*) FILTER (earlier IS NULL) AS n_entered, count(*) FILTER (later IS NULL) AS n_departed
    FROM compared JOIN {calendar()} USING (back)
    WHERE day > (SELECT min(report_day) FROM daily_reports) GROUP BY country, day
"""

DOWNWARD_REVISIONS = f"""
    WITH counted AS {totals("country, locale, admin2", "confirmed IS NOT NULL")}
    SELECT f.country, f.locale, f.admin2, f.day, f.confirmed, f.confirmed - new AS previous, -new AS fall,
        min(l.day) AS regained_day
    FROM (FROM {increments_sql("counted", "country, locale, admin2")} WHERE new < 0) f
    LEFT JOIN counted l ON {same("f", "l")} AND l.day > f.day AND l.confirmed >= f.confirmed - new
    GROUP BY ALL
"""

BACKLOG_SPIKES = f"""
    WITH increases AS (FROM {increments_sql(LOCALE_TOTALS, "country, locale")} WHERE new IS NOT NULL),
    spikes AS (
        SELECT country, locale, day, new, quantile_disc(new, 0.5) OVER w AS baseline FROM increases
        WINDOW w AS (PARTITION BY country, locale ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER w = 7 AND new >= 50 AND new > 5 * baseline
    ),
    preceding AS (
        SELECT s.*, bool_and(e.new = 0) OVER (PARTITION BY s.country, s.locale, s.day ORDER BY e.day DESC) AS flat
        FROM spikes s JOIN increases e ON e.country = s.country AND e.locale = s.locale AND e.day < s.day
    )
    SELECT country, locale, day, new, baseline, (count(*) FILTER (flat))::INT AS flat_days FROM preceding GROUP BY ALL
"""

WEEKDAY_REPORTING_PATTERN = f"""
    WITH increases AS (FROM {increments_sql(COUNTRY_TOTALS, "country")} WHERE day_before = day - 1),
    centred AS (
        SELECT d.country, d.day, d.new AS own, sum(w.new) AS around
        FROM increases d JOIN increases w ON w.country = d.country AND w.day BETWEEN d.day - 3 AND d.day + 3
        GROUP BY ALL HAVING count(*) = 7
    )
    SELECT country, isodow(day)::INT AS weekday, count(*)::INT AS n_days, sum(own)::BIGINT AS new,
        7 * sum(own) / nullif(sum(around), 0) AS weekday_factor
    FROM centred GROUP BY ALL
"""

CHART_TABLE_MISMATCH = f"""
    SELECT locale, day, {TOTAL} AS chart_total,
        coalesce(sum(confirmed) FILTER (country = 'US'), 0)::BIGINT AS table_total,
        chart_total - table_total AS difference,
        coalesce(list_sort(list(DISTINCT country) FILTER (country <> 'US')), []) AS other_countries
    FROM {PANEL} WHERE locale IN (SELECT locale FROM {PANEL} WHERE country = 'US' AND day = {LATEST_DAY})
    GROUP BY locale, day HAVING bool_or(country IS DISTINCT FROM 'US')
"""

REPEATED_REPORT_AUDIT = f"""
    SELECT country, locale, admin2, day, count(*) AS n_rows, count(DISTINCT confirmed) AS n_values, {TOTAL} AS summed,
        last(confirmed ORDER BY received_at, confirmed) FILTER (confirmed IS NOT NULL) AS newest,
        coalesce(summed - newest, 0) AS excess
    FROM {PANEL} GROUP BY country, locale, admin2, day HAVING count(*) > 1
"""

FIRST_PUBLISHED_TOTALS = f"""
    SELECT country, day, coalesce(sum(confirmed) FILTER (received_at::DATE < day + 2), 0)::BIGINT AS first_total,
        {TOTAL} AS final_total, count(*) FILTER (received_at::DATE >= day + 2) AS n_late,
        first_total / nullif(final_total, 0) AS completeness, (max(received_at)::DATE - day)::INT AS settled_days
    FROM {PANEL} WHERE country IS NOT NULL GROUP BY country, day
"""
