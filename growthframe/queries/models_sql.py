"""DuckDB reference SQL for the models that have a closed-form solution."""

from growthframe.queries.series_sql import HIERARCHY_ROLLUP
from growthframe.queries.shared_sql import LATEST_DAY, LOCALE_TOTALS, increments_sql

EXPONENTIAL_GROWTH_FIT = f"""
    WITH fits AS (
        SELECT country, locale, count(*)::INT AS n_days, regr_intercept(y, t) AS a,
            if(abs(regr_slope(y, t)) < 1e-9, 0, regr_slope(y, t)) AS b
        FROM (SELECT *, ln(confirmed) AS y, day - {LATEST_DAY} AS t FROM {LOCALE_TOTALS} WHERE confirmed > 0)
        WHERE t > -14 GROUP BY country, locale HAVING count(*) >= 5
    )
    SELECT country, locale, n_days, exp(b) - 1 AS daily_rate, CASE WHEN b > 0 THEN ln(2) / b END AS doubling_days,
        exp(a) AS fitted_now, exp(a + 7 * b) AS projected_week
    FROM fits
"""

# Max-min formula for isotonic regression: max over start <= day of min over end >= day of mean(start..end).
MONOTONE_SERIES_REPAIR = f"""
    WITH means AS (
        SELECT e.*, s.day AS start,
            avg(e.confirmed) OVER (PARTITION BY s.country, s.locale, s.day ORDER BY e.day) AS mean
        FROM {LOCALE_TOTALS} s
        JOIN {LOCALE_TOTALS} e ON s.country = e.country AND s.locale = e.locale AND s.day <= e.day
    )
    SELECT country, locale, day, confirmed, max(least_mean) AS repaired
    FROM (SELECT *, min(mean) OVER (PARTITION BY country, locale, start ORDER BY day DESC) AS least_mean FROM means)
    GROUP BY ALL
"""

_SERIAL_WEIGHTS = [f"{lag * lag} * exp(-0.6 * {lag})" for lag in range(1, 15)]
_EXPOSURE = " + ".join(
    f"lag(incidence, {lag}) OVER w * {weight}"
    for lag, weight in enumerate(_SERIAL_WEIGHTS, 1)
)

REPRODUCTION_NUMBERS = f"""
    WITH spread AS (
        SELECT level, country, locale, day_before + unnest(generate_series(1, s.day - day_before))::INT AS day,
            greatest(new, 0) / (s.day - day_before) AS incidence
        FROM {increments_sql(f"({HIERARCHY_ROLLUP})", "level, country, locale")} s
    ),
    exposed AS (
        SELECT *, ({_EXPOSURE}) / ({" + ".join(_SERIAL_WEIGHTS)}) AS exposure, row_number() OVER w AS age
        FROM spread WINDOW w AS (PARTITION BY level, country, locale ORDER BY day)
    )
    SELECT level, country, locale, day,
        list_sum(list(incidence) OVER w) AS cases, list_sum(list(exposure) OVER w) AS pressure,
        (1 + cases) / (0.2 + nullif(pressure, 0)) AS r_mean, sqrt(1 + cases) / (0.2 + nullif(pressure, 0)) AS r_sd
    FROM exposed WINDOW w AS (PARTITION BY level, country, locale ORDER BY day ROWS 6 PRECEDING) QUALIFY age >= 21
"""
