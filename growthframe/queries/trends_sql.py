"""DuckDB SQL for the expected results of the exact (non-approximate) trend queries."""

from growthframe.queries.shared_sql import (
    COUNTRY_TOTALS,
    LOCALE_TOTALS,
    PANEL,
    TOTAL,
    calendar,
    increments_sql,
    totals,
)

FASTEST_GROWING_LOCALES = f"""
    SELECT country,
        row_number() OVER (PARTITION BY country ORDER BY rate DESC, current_day DESC, locale)::INT AS rank,
        locale, current_day, one_week_ago, rate AS growth_rate_week
    FROM (
        SELECT country, locale,
            max(confirmed) FILTER (back = 0) AS current_day, max(confirmed) FILTER (back = 7) AS one_week_ago,
            (current_day - one_week_ago) / nullif(one_week_ago, 0) AS rate
        FROM {LOCALE_TOTALS} JOIN {calendar()} USING (day) GROUP BY country, locale
    )
    WHERE current_day IS NOT NULL AND one_week_ago >= 100 QUALIFY rank <= 5
"""

LEADERBOARD_MOVEMENT = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY day ORDER BY confirmed DESC)::INT AS rank
        FROM {COUNTRY_TOTALS} JOIN {calendar()} USING (day)
    )
    SELECT r.country, r.day, r.confirmed, r.rank, p.rank AS rank_week_ago, p.rank - r.rank AS climbed,
        r.confirmed / nullif(world, 0) AS world_share
    FROM ranked r JOIN (SELECT day, {TOTAL} AS world FROM {PANEL} GROUP BY day) w ON w.day = r.day
    LEFT JOIN ranked p ON p.country = r.country AND p.back = r.back + 7
"""

PEAK_DAY_CONTRIBUTORS = f"""
    WITH peaks AS (
        SELECT country, day AS peak_day, day_before, new AS peak_new FROM {increments_sql(COUNTRY_TOTALS, "country")}
        WHERE new IS NOT NULL QUALIFY row_number() OVER (PARTITION BY country ORDER BY new DESC, day) = 1
    )
    SELECT country, locale, peak_day, peak_new, sum(if(day = peak_day, confirmed, -confirmed))::BIGINT AS contribution,
        contribution / nullif(peak_new, 0) AS share
    FROM {totals("country, locale")} JOIN peaks USING (country) WHERE day IN (peak_day, day_before)
    GROUP BY country, locale, peak_day, peak_new
"""

THRESHOLD_ALIGNED_SERIES = f"""
    SELECT country, (day - start)::INT AS age_days, day, confirmed, confirmed / start_total AS multiple,
        median(confirmed::DOUBLE) OVER (PARTITION BY day - start) AS peer_median
    FROM {COUNTRY_TOTALS} JOIN (
        SELECT country, min(day) AS start, arg_min(confirmed, day) AS start_total
        FROM {COUNTRY_TOTALS} WHERE confirmed >= 100 GROUP BY country
    ) USING (country)
    WHERE day >= start
"""

CALENDAR_WEEK_GROWTH = f"""
    WITH weeks AS (
        SELECT country, locale, date_trunc('week', day)::DATE AS week_start, count(*)::INT AS n_days,
            arg_max(confirmed, day) AS confirmed
        FROM {LOCALE_TOTALS} GROUP BY ALL
    )
    SELECT * REPLACE (CASE WHEN growth_factor_week >= 0 THEN growth_factor_week END AS growth_factor_week) FROM (
        SELECT w.*, w.confirmed - p.confirmed AS new_week,
            new_week / nullif(p.confirmed, 0) + 0.0 AS growth_rate_week,
            new_week / nullif(p.confirmed - q.confirmed, 0) + 0.0 AS growth_factor_week
        FROM weeks w
        LEFT JOIN weeks p ON p.country = w.country AND p.locale = w.locale AND p.week_start = w.week_start - 7
        LEFT JOIN weeks q ON q.country = w.country AND q.locale = w.locale AND q.week_start = w.week_start - 14
    )
"""

GROWTH_PHASES = f"""
    WITH phased AS (
        SELECT country, locale, day, row_number() OVER w AS n, confirmed - lag(confirmed, 7) OVER w AS new_week,
            CASE sign(new_week - (lag(confirmed, 7) OVER w - lag(confirmed, 14) OVER w))
                WHEN 1 THEN 'speeding' WHEN -1 THEN 'slowing' ELSE 'steady' END AS phase
        FROM {LOCALE_TOTALS} WINDOW w AS (PARTITION BY country, locale ORDER BY day) QUALIFY n >= 15
    )
    SELECT country, locale, min(day) AS first_day, max(day) AS last_day, phase, count(*)::INT AS n_days,
        max(new_week) AS max_new_week
    FROM (SELECT *, n - row_number() OVER (PARTITION BY country, locale, phase ORDER BY day) AS run FROM phased)
    GROUP BY country, locale, phase, run
"""

DOUBLING_TIMES = f"""
    SELECT t.country, t.locale, t.day, t.confirmed, max(e.day) AS half_day, (t.day - max(e.day))::INT AS doubling_days
    FROM {LOCALE_TOTALS} t LEFT JOIN {LOCALE_TOTALS} e
        ON e.country = t.country AND e.locale = t.locale AND e.day < t.day AND 2 * e.confirmed <= t.confirmed
    WHERE t.confirmed > 0 GROUP BY t.country, t.locale, t.day, t.confirmed
"""

LOCALE_LEAD_LAG = f"""
    WITH locales AS (
        SELECT t.country, t.locale, t.day, t.confirmed - e.confirmed AS x, unnest([-14, -7, 0, 7, 14]) AS lead_days
        FROM {LOCALE_TOTALS} t
        JOIN {LOCALE_TOTALS} e ON e.country = t.country AND e.locale = t.locale AND e.day = t.day - 7
    ),
    countries AS (
        SELECT t.country, t.day, t.confirmed - e.confirmed AS y
        FROM {COUNTRY_TOTALS} t JOIN {COUNTRY_TOTALS} e ON e.country = t.country AND e.day = t.day - 7
    )
    SELECT l.country, locale, lead_days, count(*)::INT AS n_days,
        CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL WHEN abs(corr(x, y)) < 1e-9 THEN 0 ELSE corr(x, y) END
            AS correlation
    FROM locales l JOIN countries c ON c.country = l.country AND c.day = l.day + lead_days
    GROUP BY l.country, locale, lead_days HAVING count(*) >= 28
"""
