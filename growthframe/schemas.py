"""Key columns and explicit schemas for all input and output tables."""

PLACE_KEYS = ("country", "locale", "admin2")
LOCALE_KEYS = ("country", "locale")
ENTITY_KEYS = ("level", "entity")

BASE_COLUMNS = (*PLACE_KEYS, "day", "confirmed")
BASE_SCHEMA = "country STRING, locale STRING, admin2 STRING, day DATE, confirmed BIGINT"

GROWTH_TYPES = {
    "peak_new": "BIGINT",
    "since_peak_new": "INT",
    "current_day": "BIGINT",
    "previous_day": "BIGINT",
    "two_days_ago": "BIGINT",
    "one_week_ago": "BIGINT",
    "two_weeks_ago": "BIGINT",
    "new_cases": "BIGINT",
    "new_prev": "BIGINT",
    "new_week": "BIGINT",
    "new_week_prev": "BIGINT",
    "growth_rate": "DOUBLE",
    "growth_factor": "DOUBLE",
    "growth_rate_week": "DOUBLE",
    "growth_factor_week": "DOUBLE",
}
GROWTH_COLUMNS = tuple(GROWTH_TYPES)
GROWTH_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in GROWTH_TYPES.items())

METRIC_TYPES = {
    "confirmed": "BIGINT",
    "new": "BIGINT",
    "growth_rate": "DOUBLE",
    "new_weekly": "BIGINT",
    "growth_rate_weekly": "DOUBLE",
}
METRICS = tuple(METRIC_TYPES)
SERIES_SCHEMA = "level STRING, entity STRING, day DATE, " + ", ".join(
    f"{name} {dtype}" for name, dtype in METRIC_TYPES.items()
)
CHART_PAGE_SCHEMA = (
    "level STRING, entity STRING, page_key STRING, title STRING, "
    + ", ".join(
        f"{name} ARRAY<STRUCT<day: DATE, value: {dtype}>>"
        for name, dtype in METRIC_TYPES.items()
    )
)

LOAD_STATUS_SCHEMA = (
    "day DATE, file_name STRING, file_id BIGINT, status STRING, n_rows BIGINT"
)

REPORT_SCHEMA = (
    "report_day DATE, country STRING, locale STRING, admin2 STRING, confirmed BIGINT, deaths BIGINT, recovered BIGINT, "
    "last_update TIMESTAMP_NTZ"
)

FEED_TABLE_SCHEMAS = {
    "daily_reports": f"{REPORT_SCHEMA}, received_at TIMESTAMP_NTZ",
    "restatements": "restatement_id BIGINT, report_day DATE, issued_at TIMESTAMP_NTZ",
    "restated_reports": "restatement_id BIGINT, country STRING, locale STRING, admin2 STRING, confirmed BIGINT",
    "snapshot_files": "file_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, header_line STRING",
    "snapshot_lines": "line_id BIGINT, file_id BIGINT, line_text STRING",
    "name_aliases": "alias_id BIGINT, name_kind STRING, old_name STRING, new_name STRING",
    "excluded_locales": "country STRING, locale STRING",
    "viewer_actions": (
        "action_id BIGINT, visit_id BIGINT, acted_at TIMESTAMP_NTZ, table_kind STRING, action_kind STRING, term STRING"
    ),
}
