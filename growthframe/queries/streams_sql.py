"""DuckDB SQL for the expected streaming output once all input has been processed."""

from growthframe.queries.ingest_sql import INGEST_BASE_TABLE
from growthframe.queries.publishing_sql import GROWTH_TABLES_FROM_FILES
from growthframe.queries.restatements_sql import RESTATE_DAYS
from growthframe.queries.shared_sql import (
    COUNTRY_TOTALS,
    PANEL,
    TOTAL,
    growth_tables_sql,
    increments_sql,
)

STREAM_SNAPSHOT_INGEST = INGEST_BASE_TABLE

STREAM_TABLES_FROM_FILES = GROWTH_TABLES_FROM_FILES

STREAM_GROWTH_TABLES = (
    f"WITH corrected AS ({RESTATE_DAYS}) SELECT * FROM {growth_tables_sql('corrected')}"
)

STREAM_DAILY_TOTALS = f"""
    SELECT level, entity, day, {TOTAL} AS confirmed, count(*) AS n_rows, max(received_at) AS last_received
    FROM (
        SELECT 'world' AS level, 'World' AS entity, * FROM {PANEL}
        UNION ALL SELECT 'country', country, * FROM {PANEL}
        UNION ALL SELECT 'locale', locale, * FROM {PANEL} WHERE country = 'US'
    )
    WHERE entity IS NOT NULL GROUP BY level, entity, day
"""

STREAM_LATEST_PER_PLACE = f"""
    SELECT country, locale, admin2, day, confirmed, deaths, recovered, received_at
    FROM {PANEL} WHERE confirmed IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, locale, admin2
        ORDER BY day DESC, received_at DESC, confirmed DESC, deaths DESC NULLS LAST, recovered DESC NULLS LAST
    )
"""

STREAM_RECORD_DAYS = f"""
    WITH increases AS {increments_sql(COUNTRY_TOTALS, "country")}
    SELECT t.country, t.day, t.new, max(e.new) AS previous_peak
    FROM increases t JOIN increases e ON e.country = t.country AND e.day < t.day
    WHERE t.new > 0 GROUP BY t.country, t.day, t.new HAVING t.new > coalesce(max(e.new), 0)
"""

STREAM_DROP_RESENT_ROWS = "SELECT DISTINCT * EXCLUDE (received_at) FROM daily_reports"
