"""DuckDB reference SQL for the ingest queries, run against the archive tables."""

from growthframe.queries.shared_sql import CLEAN_NAMES

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_COUNT_PATTERN = r"-?[0-9]{1,15}(\.0)?"
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null', 'NULL')"


def _is_valid_csv_record(line: str) -> str:
    return f"regexp_full_match({line}, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')"


def _split_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    )"""


def _get_field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _name(name: str) -> str:
    return f"CASE WHEN {_get_field(name)} NOT IN {_NULL_TOKENS} THEN {_get_field(name)} END"


def _parse_count(name: str) -> str:
    return f"CASE WHEN regexp_full_match({_get_field(name)}, '{_COUNT_PATTERN}') THEN {_get_field(name)}::DECIMAL(18, 1)::BIGINT END"


def _occurs_once(name: str) -> str:
    return f"len(list_filter(names, lambda n: n = '{name}')) = 1"


# Defines the CTEs "status" (one row per requested day) and "loaded" (cleaned rows from successfully loaded days).
INGEST_CTES = f"""
    headers AS MATERIALIZED (
        SELECT *, CASE
            WHEN header = '' THEN 'no_header'
            WHEN NOT ({_is_valid_csv_record("header")} AND {_occurs_once("Country/Region")}
                AND {_occurs_once("Province/State")} AND {_occurs_once("Confirmed")}) THEN 'bad_header'
        END AS fault
        FROM (
            SELECT *, list_transform({_split_fields("header")}, lambda n: CASE n
                WHEN 'Country_Region' THEN 'Country/Region' WHEN 'Province_State' THEN 'Province/State'
                WHEN 'Last_Update' THEN 'Last Update' ELSE n END) AS names
            FROM (
                SELECT *, regexp_replace(coalesce(header_line, ''), '^' || chr(65279), '') AS header FROM snapshot_files
            )
        )
    ),
    checked AS MATERIALIZED (
        SELECT *, CASE
            WHEN NOT {_is_valid_csv_record("line_text")} OR len(fields) <> len(names) THEN 'bad_row'
            WHEN {_get_field("Confirmed")} NOT IN {_NULL_TOKENS} AND {_parse_count("Confirmed")} IS NULL THEN 'bad_count'
        END AS reason
        FROM (
            SELECT *, {_split_fields("line_text")} AS fields,
                1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no
            FROM snapshot_lines
        ) JOIN headers USING (file_id)
        WHERE fault IS NULL AND line_text <> ''
    ),
    requested AS (
        SELECT d::DATE AS day, strftime(d, '%m-%d-%Y.csv') AS file_name
        FROM (SELECT unnest(generate_series(DATE '2020-01-22', max(landed_at)::DATE, INTERVAL 1 DAY)) AS d FROM headers)
    ),
    status AS MATERIALIZED (
        SELECT day, file_name, file_id,
            CASE WHEN file_id IS NULL THEN 'missing' ELSE coalesce(fault, worst, 'loaded') END AS status,
            CASE WHEN status = 'loaded' THEN coalesce(n_lines, 0) END AS n_rows
        FROM requested LEFT JOIN headers USING (file_name)
        LEFT JOIN (SELECT file_id, max(reason) AS worst, count(*) AS n_lines FROM checked GROUP BY ALL) USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY landed_at DESC, file_id DESC) = 1
    ),
    loaded AS MATERIALIZED (
        SELECT {CLEAN_NAMES}, admin2, day, confirmed, deaths, recovered, CASE
            WHEN regexp_full_match(updated, '\\d{{4}}-\\d\\d-\\d\\d[T ]\\d\\d:\\d\\d:\\d\\d')
                THEN try_strptime(replace(updated, 'T', ' '), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(updated, '\\d\\d?/\\d\\d?/\\d\\d \\d\\d:\\d\\d')
                THEN try_strptime(regexp_replace(updated, '/(\\d\\d) ', '/20\\1 '), '%m/%d/%Y %H:%M')
        END AS last_update
        FROM (
            SELECT {_name("Country/Region")} AS country, {_name("Province/State")} AS locale,
                {_name("Admin2")} AS admin2, day, {_parse_count("Confirmed")} AS confirmed, {_parse_count("Deaths")} AS deaths,
                {_parse_count("Recovered")} AS recovered, {_get_field("Last Update")} AS updated
            FROM checked JOIN status USING (file_id) WHERE status.status = 'loaded'
        )
    )
"""

SNAPSHOT_LOAD_STATUS = f"WITH {INGEST_CTES} SELECT * FROM status"

INGEST_BASE_TABLE = (
    f"WITH {INGEST_CTES} SELECT country, locale, admin2, day, confirmed FROM loaded"
)

STACK_SNAPSHOT_MEASURES = f"WITH {INGEST_CTES} SELECT * FROM loaded"

QUARANTINE_BAD_LINES = f"""
    WITH {INGEST_CTES}
    SELECT line_id, file_id, file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
"""

SNAPSHOT_HEADER_DRIFT = f"""
    WITH {INGEST_CTES},
    dated AS (
        SELECT *, try_strptime(file_name, '%m-%d-%Y.csv')::DATE AS day,
            (SELECT count(*) FROM snapshot_lines l WHERE l.file_id = h.file_id AND line_text <> '') AS size
        FROM headers h
    )
    SELECT header, count(*) AS n_files, sum(size)::BIGINT AS n_lines, min(day) AS first_day, max(day) AS last_day,
        len(names)::INT AS n_fields,
        list_position(names, 'Country/Region') AS country_at, list_position(names, 'Province/State') AS locale_at,
        list_position(names, 'Admin2') AS admin2_at, list_position(names, 'Confirmed') AS confirmed_at
    FROM dated WHERE header <> '' AND strftime(day, '%m-%d-%Y.csv') = file_name GROUP BY header, names
"""
