"""DuckDB SQL for the expected results of the table queries."""

from growthframe.queries.shared_sql import (
    ANCHOR_OFFSETS,
    CLEAN_NAMES,
    LOCALE_TOTALS,
    GROWTH_COLUMNS_SQL,
    PANEL,
    PEAK_DAY,
    growth_tables_sql,
    calendar,
    growth,
    increments_sql,
    summary,
    growth_table_totals_sql,
    totals,
    growth_metrics_sql,
    world_and_country_totals_sql,
)

_COUNTRY_KEY = "entity AS country_region, level = 'world' AS is_world"


def _country_table_sql(panel: str) -> str:
    return f"SELECT {_COUNTRY_KEY}, {GROWTH_COLUMNS_SQL} FROM {growth(world_and_country_totals_sql(panel), 'level, entity', panel)}"


COUNTRY_GROWTH_TABLE = _country_table_sql(PANEL)

GROWTH_TABLE_WITHOUT_RESENDS = f"""
    WITH newest AS (
        FROM {PANEL} QUALIFY 1 = row_number() OVER (
            PARTITION BY country, locale, admin2, day ORDER BY confirmed IS NULL, received_at DESC, confirmed DESC
        )
    )
    {_country_table_sql("newest")}
"""

LOCALE_GROWTH_TABLE = f"SELECT entity AS locale, {GROWTH_COLUMNS_SQL} FROM {growth_tables_sql()} WHERE level = 'locale'"

LOCALE_TABLES_WITH_EXCLUSIONS = f"""
    SELECT * FROM {growth(LOCALE_TOTALS, "country, locale")} ANTI JOIN excluded_locales USING (country, locale)
"""

ADMIN2_GROWTH_TABLE = f"""
    SELECT * FROM {growth(totals("country, locale, admin2", "admin2 IS NOT NULL"), "country, locale, admin2")}
"""


def _measure_table_sql(measure: str) -> str:
    table_sql = _country_table_sql(
        f"(SELECT country, day, {measure} AS confirmed FROM {PANEL})"
    )
    return f"SELECT '{measure}' AS measure, * FROM ({table_sql})"


MULTI_MEASURE_GROWTH_TABLE = " UNION ALL ".join(
    map(_measure_table_sql, ("confirmed", "deaths", "recovered"))
)

_PAST_ANCHORS = ", ".join(
    f"coalesce(max(confirmed) FILTER (ago = {offset}), 0) AS {name}"
    for name, offset in ANCHOR_OFFSETS.items()
)

GROWTH_TABLE_BACKFILL = f"""
    WITH days AS (FROM {increments_sql(growth_table_totals_sql(), "level, entity")} JOIN {calendar()} USING (day)),
    known AS (
        SELECT now.day AS as_of, past.*, past.back - now.back AS ago
        FROM days now JOIN days past ON now.level = past.level AND now.entity = past.entity AND past.day <= now.day
        WHERE now.back + 14 <= (SELECT max(back) FROM days)
    ),
    summaries AS (
        SELECT as_of, level, entity, max(new) AS peak_new, (as_of - {PEAK_DAY})::INT AS since_peak_new, {_PAST_ANCHORS}
        FROM known GROUP BY as_of, level, entity
    )
    SELECT * FROM {growth_metrics_sql("summaries", "as_of, level, entity")}
"""


def _acceleration_table_sql(source: str, keys: str, output_keys: str) -> str:
    anchor_offsets = {
        "current_day": 0,
        "previous_day": 1,
        "two_days_ago": 2,
        "three_days_ago": 3,
        "five_days_ago": 5,
        "ten_days_ago": 10,
        "fifteen_days_ago": 15,
    }

    def divide_sql(numerator: str, denominator: str) -> str:
        return f"if({denominator} = 0, {numerator} * pow({denominator}, -1), {numerator} / nullif({denominator}, 0))"

    def growth_ratios_sql(suffix: str) -> str:
        rate = divide_sql(f"(new{suffix} - new{suffix}_prev)", f"new{suffix}_prev")
        prev_rate = divide_sql(
            f"(new{suffix}_prev - new{suffix}_prev_prev)", f"new{suffix}_prev_prev"
        )
        return f"""
            nullif({rate}, 'NaN') AS growth_rate{suffix}, nullif({prev_rate}, 'NaN') AS growth_rate{suffix}_prev,
            nullif({divide_sql(rate, prev_rate)}, 'NaN') AS growth_factor{suffix}
        """

    return f"""
        SELECT {output_keys}, peak_new, since_peak_new, {", ".join(anchor_offsets)},
            current_day - previous_day AS new,
            previous_day - two_days_ago AS new_prev,
            two_days_ago - three_days_ago AS new_prev_prev,
            current_day - five_days_ago AS new_5,
            five_days_ago - ten_days_ago AS new_5_prev,
            ten_days_ago - fifteen_days_ago AS new_5_prev_prev,
            {growth_ratios_sql("")}, {growth_ratios_sql("_5")}
        FROM {summary(source, keys, anchor_offsets)}
    """


COUNTRY_ACCELERATION_TABLE = _acceleration_table_sql(
    world_and_country_totals_sql(), "level, entity", _COUNTRY_KEY
)

LOCALE_ACCELERATION_TABLE = _acceleration_table_sql(
    totals("locale", "locale IS NOT NULL"), "locale", "locale"
)


def _cumulative_panel_sql(facts_sql: str) -> str:
    return f"""
        SELECT DISTINCT country, locale, admin2, day,
            count(*) OVER (PARTITION BY country, locale, admin2 ORDER BY day) AS confirmed
        FROM ({facts_sql}) WHERE day IS NOT NULL
    """


ORDERS_CUMULATIVE_PANEL = _cumulative_panel_sql("""
    SELECT r_name AS country, n_name AS locale, o_orderpriority AS admin2, o_orderdate::DATE AS day
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
""")

_EVENT_PANEL = _cumulative_panel_sql("""
    SELECT n_name AS country, event_type AS locale, NULL AS admin2, ts::DATE AS day
    FROM events JOIN customer ON user_id = c_custkey JOIN nation ON c_nationkey = n_nationkey
""")

EVENTS_GROWTH_TABLE = f"""
    WITH counted AS (SELECT {CLEAN_NAMES}, day, confirmed FROM ({_EVENT_PANEL})) {_country_table_sql("counted")}
"""
