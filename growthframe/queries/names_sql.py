"""DuckDB reference SQL for the entity resolution queries that have exact results."""

from growthframe.queries.shared_sql import (
    COUNTRY_TOTALS,
    LOCALE_TOTALS,
    PANEL,
    TOTAL,
    calendar,
)

_EFFECTIVE_ALIASES = """(
    FROM name_aliases WHERE old_name IS NOT NULL AND new_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name_kind, old_name ORDER BY alias_id DESC) = 1
)"""

APPLY_ALIAS_TABLE = f"""
    SELECT coalesce(c.new_name, p.country) AS country, coalesce(l.new_name, p.locale) AS locale, day,
        {TOTAL} AS confirmed, count(*) AS n_rows,
        count(*) FILTER (c.new_name <> p.country OR l.new_name <> p.locale) AS n_renamed
    FROM {PANEL} p
    LEFT JOIN {_EFFECTIVE_ALIASES} c ON c.name_kind = 'country' AND c.old_name = p.country
    LEFT JOIN {_EFFECTIVE_ALIASES} l ON l.name_kind = 'locale' AND l.old_name = p.locale
    GROUP BY 1, 2, 3
"""

RESOLVE_ALIAS_CHAINS = f"""
    WITH RECURSIVE walks AS (
        SELECT name_kind, old_name, old_name AS reached, [old_name] AS seen, false AS looped FROM {_EFFECTIVE_ALIASES}
        UNION ALL
        SELECT w.name_kind, w.old_name, a.new_name, list_append(seen, a.new_name), list_contains(seen, a.new_name)
        FROM walks w JOIN {_EFFECTIVE_ALIASES} a ON a.name_kind = w.name_kind AND a.old_name = reached
        WHERE a.new_name <> reached AND NOT looped
    )
    SELECT name_kind, old_name, if(looped, NULL, reached) AS final_name, if(looped, NULL, len(seen) - 1)::INT AS hops,
        looped AS in_cycle
    FROM walks QUALIFY row_number() OVER (PARTITION BY name_kind, old_name ORDER BY len(seen) DESC) = 1
"""

_SIBLING_TOTALS = f"""(
    SELECT 'country' AS name_kind, '' AS parent, country AS name, day, confirmed FROM {COUNTRY_TOTALS}
    UNION ALL SELECT 'locale', country, locale, day, confirmed FROM {LOCALE_TOTALS}
)"""

RENAME_CANDIDATES = f"""
    WITH spans AS (
        SELECT name_kind, parent, name, min(day) AS first_day, max(back) AS first_back, min(back) AS last_back,
            arg_min(confirmed, day) AS first_total, arg_max(confirmed, day) AS last_total
        FROM {_SIBLING_TOTALS} JOIN {calendar()} USING (day) GROUP BY ALL
    )
    SELECT o.name_kind, o.parent, o.name AS old_name, n.name AS new_name, n.first_day AS switch_day,
        o.last_total AS old_total, n.first_total AS new_total,
        EXISTS (FROM name_aliases a WHERE a.name_kind = o.name_kind AND a.old_name = o.name AND a.new_name = n.name)
            AS listed
    FROM spans o JOIN spans n ON o.name_kind = n.name_kind AND o.parent = n.parent AND n.first_back = o.last_back - 1
    WHERE o.last_total >= 10 AND n.first_total >= o.last_total AND 4 * n.first_total <= 5 * o.last_total
"""

# DuckDB measures edit distance in bytes, so check explicitly for edits of a single code point.
SIMILAR_NAME_PAIRS = f"""
    WITH names AS (SELECT DISTINCT name_kind, parent, name, lower(trim(name, ' ')) AS f FROM {_SIBLING_TOTALS})
    SELECT a.name_kind, a.parent, a.name AS name_a, b.name AS name_b, (a.f <> b.f)::INT AS distance
    FROM names a JOIN names b ON a.name_kind = b.name_kind AND a.parent = b.parent AND a.name < b.name
    WHERE abs(length(a.f) - length(b.f)) <= 1 AND list_bool_or(list_transform(
        range(length(a.f) + 1),
        lambda i: left(a.f, i) = left(b.f, i)
            AND (a.f[i + 2:] = b.f[i + 2:] OR a.f[i + 1:] = b.f[i + 2:] OR a.f[i + 2:] = b.f[i + 1:])
    ))
"""
