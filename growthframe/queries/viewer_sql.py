"""DuckDB SQL for the expected results of the viewer queries."""

from growthframe.queries.publishing_sql import PAGE_KEY
from growthframe.queries.shared_sql import (
    LATEST_DAY,
    GROWTH_COLUMNS_SQL,
    growth_tables_sql,
    growth_table_totals_sql,
)

_TABLE_KIND = "if(level = 'locale', 'locale', 'country') AS table_kind"
_GROWTH_TABLES = f"(SELECT *, {_TABLE_KIND} FROM {growth_tables_sql()})"
_LISTED_ENTITIES = f"(SELECT entity, {_TABLE_KIND} FROM {growth_table_totals_sql()} WHERE day = {LATEST_DAY})"
_ACTIONS = "(SELECT DISTINCT * FROM viewer_actions)"

SEARCH_GROWTH_TABLES = f"""
    SELECT action_id, level, entity, current_day, new_cases, peak_new, since_peak_new,
        growth_rate, growth_factor, growth_rate_week, growth_factor_week
    FROM {_ACTIONS} a JOIN {_GROWTH_TABLES} t ON a.table_kind = t.table_kind AND lower(term) = lower(entity)
    WHERE action_kind = 'search'
"""

_DOWNLOADS = f"""(
    SELECT d.action_id, d.visit_id, d.table_kind,
        last(if(s.action_kind = 'search', s.term, NULL) ORDER BY s.acted_at, s.action_id) AS filter_term
    FROM (FROM {_ACTIONS} WHERE action_kind = 'download' AND table_kind IN ('country', 'locale')) d
    LEFT JOIN (FROM {_ACTIONS} WHERE action_kind IN ('search', 'reset')) s
        ON s.visit_id = d.visit_id AND s.table_kind = d.table_kind
        AND (s.acted_at, s.action_id) < (d.acted_at, d.action_id)
    GROUP BY ALL
)"""

_MATCHES_FILTER = "d.table_kind = t.table_kind AND (filter_term IS NULL OR lower(filter_term) = lower(entity))"

DOWNLOAD_FILTERS = f"SELECT *, (SELECT count(*) FROM {_LISTED_ENTITIES} t WHERE {_MATCHES_FILTER}) AS n_rows FROM {_DOWNLOADS} d"

EXPORT_FILTERED_VIEWS = f"""
    SELECT filter_term IS NOT NULL AS filtered, level, entity, {GROWTH_COLUMNS_SQL}, './' || {PAGE_KEY} AS charts_page
    FROM (SELECT DISTINCT table_kind, lower(filter_term) AS filter_term FROM {_DOWNLOADS}) d
    JOIN {_GROWTH_TABLES} t ON {_MATCHES_FILTER}
"""

COMPLETION_TERMS = f"SELECT table_kind, unnest([entity, lower(entity)]) AS term FROM (SELECT DISTINCT * FROM {_LISTED_ENTITIES})"

AUTOCOMPLETE_SUGGESTIONS = f"""
    SELECT a.table_kind, a.term, n_typed, count(v.term) AS n_matches,
        coalesce(list(v.term ORDER BY v.term) FILTER (v.term IS NOT NULL), [])[:10] AS suggestions
    FROM (
        SELECT table_kind, term, count(DISTINCT action_id) AS n_typed
        FROM viewer_actions WHERE action_kind = 'type' AND length(term) >= 2 GROUP BY ALL
    ) a
    LEFT JOIN (SELECT DISTINCT * FROM ({COMPLETION_TERMS})) v
        ON a.table_kind = v.table_kind AND starts_with(v.term, a.term)
    GROUP BY a.table_kind, a.term, n_typed
"""
