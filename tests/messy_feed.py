"""Generate a small, complete set of synthetic input tables covering the feed's possible data quality issues."""

import csv
import io
from datetime import timedelta
from pathlib import Path
from random import Random

from growthframe.schemas import FEED_TABLE_SCHEMAS
from tests.builders import EDGE_CASE_NAMES, HEADER, day, make_timestamp, write_parquet

REPORT_DAYS = [
    day_number for day_number in range(1, 58) if day_number not in (9, 30, 31, 52)
]
COUNTRIES = [
    "US",
    "US",
    "US",
    "us",
    "China",
    "Mainland China",
    "Korea, South",
    "Korea - South",
    "World",
    "",
    None,
]
LOCALES = [
    *EDGE_CASE_NAMES,
    "Isle",
    "France",
    "Mainland China",
    "Bay, Upper",
    "",
    "NA",
    None,
]

# Names last seen just before a missing day or first seen just after it, with totals at the rename match thresholds.
LOCALE_TRANSITIONS = [
    *(("Old", f"step {step}", 8, count) for step, count in enumerate([1000, 10, 9])),
    *(("Old", f"new {count}", 10, count) for count in (999, 1000, 1250, 1251, 10)),
    ("Former", None, 29, 400),
    ("Latter", None, 32, 410),
    ("Too late", None, 33, 410),
]

FACT_TABLES = {
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_nationkey INT",
    "orders": "o_custkey BIGINT, o_orderpriority STRING, o_orderdate TIMESTAMP_NTZ",
    "events": "user_id BIGINT, event_type STRING, ts TIMESTAMP_NTZ",
}

HEADER_VARIANTS = [
    HEADER,
    "\ufeffCountry_Region,Last_Update,Admin2,Province_State,Deaths,Confirmed,Admin2",
    '"Confirmed",Recovered,"Notes, free",Province/State,Last Update,Country_Region,confirmed',
    f"_metadata,file_name,,{HEADER}",
]
BAD_HEADERS = [
    None,
    "",
    "\ufeff",
    "Province/State;Country/Region;Confirmed",
    f"{HEADER},Country_Region",
]
BAD_ROWS = ["A,B", "A,B,1,2", 'A"x,B,1', '"A,B,1', '"A"x,B,1', " "]
BAD_LINES = [*BAD_ROWS, "A,B,1.5", "A,B, 1", "A,B,+1", "A,B,\uff11", HEADER]
TIMESTAMP_STRINGS = [
    "2020-03-01T14:05:09",
    "2020-03-08 02:30:00",
    "3/1/20 14:05",
    "12/31/99 23:59",
    "2/30/20 10:00",
    "soon",
    "",
]
COUNTS = [
    "7",
    "12.0",
    "-3",
    "007",
    "999999999999999",
    "",
    "NA",
    "N/A",
    "NaN",
    "null",
    "NULL",
]


def _generate_reports(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(70):
        location = [
            rng.choice(names)
            for names in (COUNTRIES, [*LOCALES, "two\nlines"], [None, "A, B", "", "C"])
        ]
        first_day, last_day = rng.choice(
            [(1, 57), (1, 57), (1, 57), (57, 57), (1, 20), (21, 57), (25, 56)]
        )
        count = rng.choice([0, 100, 110])
        max_increment = rng.choice([0, 0, 3, 40])
        for day_number in (
            day_number
            for day_number in REPORT_DAYS
            if first_day <= day_number <= last_day and rng.random() > 0.07
        ):
            count += rng.randint(0, max_increment)
            reported_count = rng.choices(
                [count, None, count * 10, -count, 0], [60, 1, 1, 1, 1]
            )[0]
            other_fields = (
                count // 20,
                rng.choice([None, count // 2]),
                rng.choice([None, make_timestamp(day_number, 20)]),
            )
            for copy_index in range(rng.choices([1, 2, 4], [40, 2, 1])[0]):
                received_at = make_timestamp(
                    day_number + rng.choice([1, 1, 1, 2, 20]), rng.choice([0, 23])
                )
                rows.append(
                    (
                        day(day_number),
                        *location,
                        reported_count if copy_index < 2 else count + copy_index,
                        *other_fields,
                        received_at,
                    )
                )
    for country, locale, day_number, count in LOCALE_TRANSITIONS:
        rows.append(
            (
                day(day_number),
                country,
                locale,
                None,
                count,
                None,
                None,
                None,
                make_timestamp(day_number + 1),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_reissues(rng: Random, reports: list[tuple]) -> dict[str, list[tuple]]:
    """Generate repeated, simultaneous, empty, backfill and new-day restatements, plus rows with an unknown ID."""
    restatement_specs = [
        (5, 20, 1),
        (2, 20, 2),
        (3, 40, 1),
        (4, 40, 1),
        (6, 56, 1),
        (7, 30, 1),
        (8, 58, 1),
        (9, 20, 3),
    ]
    source_day_by_id = {5: 20, 2: 21, 3: 40, 4: 40, 7: 29, 8: 57, 9: 20, 77: 10}
    restated_rows = [
        (restatement_id, *row[1:4], rng.choices([row[4], 5], [9, 1])[0])
        for restatement_id, day_number in source_day_by_id.items()
        for row in reports
        if row[0] == day(day_number) and rng.random() > 0.2
    ]
    restatements = [
        (restatement_id, day(day_number), make_timestamp(90, hour))
        for restatement_id, day_number, hour in restatement_specs
    ]
    return {"restatements": restatements, "restated_reports": restated_rows}


def _generate_csv_line(rng: Random, header: str) -> str:
    values_by_prefix = {
        "Co": COUNTS,
        "De": [*COUNTS, "1.5"],
        "Re": [*COUNTS, "many"],
        "La": TIMESTAMP_STRINGS,
    }
    column_names = next(csv.reader([header.lstrip("\ufeff")]))
    fields = [
        rng.choice(
            COUNTRIES if "Country" in name else values_by_prefix.get(name[:2], LOCALES)
        )
        for name in column_names
    ]
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerow(fields)
    return buffer.getvalue()


def _deliveries(rng: Random) -> dict[str, list[tuple]]:
    def generate_valid_file() -> list[str]:
        header = rng.choice(HEADER_VARIANTS)
        return [header, "", *(_generate_csv_line(rng, header) for _ in range(14))]

    def make_file_name(day_number: int) -> str:
        return f"{day(day_number):%m-%d-%Y}.csv"

    malformed_files = [[header, "A,B,1"] for header in BAD_HEADERS] + [
        [HEADER, "A,B,1", "", line] for line in BAD_LINES
    ]
    unexpected_names = [
        "02-30-2020.csv",
        "3-1-2020.csv",
        "03-01-2020.CSV",
        "01-01-2020.csv",
        "01-01-2031.csv",
        "",
        "é/" * 200,
    ]
    files = [
        *(
            (
                make_file_name(day_number),
                make_timestamp(day_number + 1),
                generate_valid_file(),
            )
            for day_number in range(1, 37)
            if day_number != 22
        ),
        *(
            (make_file_name(day_number), make_timestamp(39), content)
            for day_number, content in enumerate(malformed_files, 2)
        ),
        *(
            (name, make_timestamp(38), generate_valid_file())
            for name in unexpected_names
        ),
        (make_file_name(3), make_timestamp(39), generate_valid_file()),
        (make_file_name(30), make_timestamp(39), [HEADER]),
    ]
    file_ids = rng.sample(range(1, 999), len(files))
    lines = [
        (file_id, line)
        for file_id, (*_, content) in zip(file_ids, files)
        if content[0] is not None
        for line in content[1:]
    ]
    return {
        "snapshot_files": [
            (file_id, name, landed_at, content[0])
            for file_id, (name, landed_at, content) in zip(file_ids, files)
        ],
        "snapshot_lines": rng.sample(
            [(3 * index, *line) for index, line in enumerate(lines)], len(lines)
        ),
    }


def _generate_lookup_tables(rng: Random) -> dict[str, list[tuple]]:
    aliases = [
        *(("country", *rng.choices(COUNTRIES, k=2)) for _ in range(8)),
        *(("locale", *rng.choices(LOCALES, k=2)) for _ in range(25)),
        *(("locale", f"step {step}", f"step {step + 1}") for step in range(20)),
        *(("locale", f"ring {step}", f"ring {(step + 1) % 4}") for step in range(6)),
        ("country", "Former", "Latter"),
        ("country", "step 20", "step 20"),
        ("locale", "step 20", "step 20"),
    ]
    excluded_locales = [(rng.choice(COUNTRIES), rng.choice(LOCALES)) for _ in range(40)]
    return {
        "name_aliases": [(index, *alias) for index, alias in enumerate(aliases)],
        "excluded_locales": excluded_locales * 2,
    }


def _generate_actions(rng: Random) -> list[tuple]:
    rows = []
    for action_id in rng.sample(range(5000), 600):
        action_type = rng.choice(
            ["type", "search", "search", "reset", "download", "download", "scroll"]
        )
        term = rng.choice([*COUNTRIES, *LOCALES, "%", ".*"])
        term = (
            term
            and rng.choice([term, term.lower(), term.upper()])[
                : 3 if action_type == "type" else None
            ]
        )
        acted_at = make_timestamp(60) + timedelta(seconds=rng.randrange(200))
        table = rng.choices(["country", "locale", "other"], [5, 5, 1])[0]
        rows += [
            (
                action_id,
                rng.choice([1, 1, 1, 2, 3, 4]),
                acted_at,
                table,
                action_type,
                term,
            )
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_fact_tables(rng: Random) -> dict[str, list[tuple]]:
    timestamps = [
        None,
        *(
            make_timestamp(day_number, hour)
            for day_number in REPORT_DAYS[:20]
            for hour in (0, 23)
        ),
    ]
    fact_rows = [
        tuple(map(rng.choice, ([*range(8), None], ["a", "b", None], timestamps)))
        for _ in range(500)
    ]
    return {
        "region": [(0, "North"), (1, "South")],
        "nation": [(0, "Upland", 0), (1, "Lowland", 1), (2, "World", 1)],
        "customer": [(0, 0), (1, 0), (2, 1), (3, 2), (4, None), (5, 9)],
        "orders": fact_rows,
        "events": fact_rows,
    }


def write_messy_feed(folder: Path, seed: int = 0) -> None:
    rng = Random(seed)
    reports = _generate_reports(rng)
    tables = {"daily_reports": reports, "viewer_actions": _generate_actions(rng)}
    tables |= (
        _generate_reissues(rng, reports)
        | _deliveries(rng)
        | _generate_lookup_tables(rng)
        | _generate_fact_tables(rng)
    )
    for name, rows in tables.items():
        write_parquet(
            folder / f"{name}.parquet", rows, (FEED_TABLE_SCHEMAS | FACT_TABLES)[name]
        )
