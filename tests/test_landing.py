"""Reading a landing folder. The files are made up, and several are broken on purpose."""

import csv

import pytest

from growthframe.operators.cleaning import project_base
from growthframe.runtime import create_small_df
from growthframe.schemas import FEED_TABLE_SCHEMAS
from growthframe.sources.archive import restore_landing
from growthframe.sources.landing import LandingFolder
from tests.builders import (
    HEADER,
    generate_all_strings,
    day,
    write_landing_file,
    make_timestamp,
)
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def folder(tmp_path):
    """Create a folder whose name needs both URI and glob escaping."""
    path = tmp_path / "feed [50%] {a,b}.csv"
    path.mkdir()
    return path


def check(spark, folder, last_day):
    checked = LandingFolder(spark, str(folder)).check_days(day(1), day(last_day))
    statuses = sorted(
        collect_rows(
            checked.status(day(1), day(last_day)).select("day", "status", "n_rows")
        )
    )
    return checked, [row[1:] for row in statuses]


def test_reconciles_schemas_and_rejects_entire_malformed_files(spark, folder):
    write_landing_file(
        folder,
        1,
        f"\ufeff{HEADER}",
        "Hubei,Mainland China,100",
        "",
        ',"Korea, South",12.0',
    )
    write_landing_file(
        folder,
        2,
        "Extra,Admin2,Country_Region,Province_State,Confirmed",
        "x,King,US,a\\,2",
        "x,NA,US,None,",
    )
    write_landing_file(folder, 4, "Province/State,Country/Region", "A,B")
    write_landing_file(folder, 5)
    write_landing_file(folder, 6, HEADER, "A,B,1", "A,B,many", "A,B,1,2,3")
    write_landing_file(folder, 7, HEADER, "A,B,1", "A,B,1.5")
    write_landing_file(folder, 8, HEADER)
    write_landing_file(folder, 9, HEADER, '#1," B ""b""",1', "", line_end="\r\n")
    write_landing_file(folder, 10, HEADER, "Too,Late,1")
    (folder / "notes.txt").write_text("Daily files land here")

    checked, statuses = check(spark, folder, 9)

    reasons = ["missing", "bad_header", "no_header", "bad_row", "bad_count"]
    assert statuses == [("loaded", 2)] * 2 + [(reason, None) for reason in reasons] + [
        ("loaded", 0),
        ("loaded", 1),
    ]
    assert checked.calendar.days == (day(1), day(2), day(8), day(9))
    expected = [
        ("China", "Hubei", None, day(1), 100),
        ("Korea - South", None, None, day(1), 12),
        ("US", "a\\", "King", day(2), 2),
        ("US", "None", None, day(2), None),
        (' B "b"', "#1", None, day(9), 1),
    ]
    assert_rows_equal(project_base(checked.rows()), expected)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_short_names_with_special_characters_round_trip(spark, folder, quoting):
    names = generate_all_strings('a", \\#\t', 4)
    with (folder / "03-01-2020.csv").open("w", newline="") as file:
        header = ["Province/State", "Unused", "Country/Region", "Confirmed", "Admin2"]
        csv.writer(file, quoting=quoting).writerows(
            [header, *([name, name, name, 1, name] for name in names)]
        )

    checked, _ = check(spark, folder, 1)

    expected = [(name.replace(", ", " - "),) * 2 + (name, 1) for name in names]
    assert_rows_equal(
        checked.rows().select("country", "locale", "admin2", "confirmed"), expected
    )


def test_uses_only_latest_delivery_per_day(spark, folder):
    write_landing_file(folder / "z", 1, HEADER, "broken")
    write_landing_file(folder / "a", 1, HEADER, "A,Mended,1", at=5)
    write_landing_file(folder, 2, HEADER, "A,Replaced,1")
    write_landing_file(folder / "a" / "b", 2, HEADER, "broken", at=5)

    checked, statuses = check(spark, folder, 2)

    assert statuses == [("loaded", 1), ("bad_row", None)]
    assert_rows_equal(checked.rows().select("country"), [("Mended",)])


def test_delivery_requires_same_header_in_all_part_files(spark, folder):
    second_parts = {
        1: f"{HEADER}\nA,B,2",
        2: "A,B,2",
        3: "Country/Region,Province/State,Confirmed\nB,A,2",
    }
    for day_number, text in second_parts.items():
        delivery_dir = folder / f"03-0{day_number}-2020.csv"
        delivery_dir.mkdir()
        (delivery_dir / "part-0.csv").write_text(f"{HEADER}\nA,B,1")
        (delivery_dir / "part-1.csv").write_text(text)
        (delivery_dir / "_SUCCESS").touch()
    write_landing_file(folder, 4, HEADER, "A,B,3")

    checked, statuses = check(spark, folder, 4)

    assert statuses == [
        ("loaded", 2),
        ("bad_header", None),
        ("bad_header", None),
        ("loaded", 1),
    ]
    assert_rows_equal(
        checked.rows().select("day", "confirmed"),
        [(day(1), 1), (day(1), 2), (day(4), 3)],
    )


def test_empty_folder_returns_missing_days_and_no_rows(spark, folder):
    checked, statuses = check(spark, folder, 2)
    assert statuses == [("missing", None)] * 2
    assert checked.rows().isEmpty()


def test_restores_large_archived_delivery_as_part_files(spark, tmp_path):
    files_df = create_small_df(
        spark,
        [(7, "03-01-2020.csv", make_timestamp(2), HEADER)],
        FEED_TABLE_SCHEMAS["snapshot_files"],
    )
    lines_df = create_small_df(
        spark,
        [(count, 7, f"A,B,{count}") for count in range(100)],
        FEED_TABLE_SCHEMAS["snapshot_lines"],
    )
    restore_landing(files_df, lines_df, str(tmp_path / "restored"), lines_per_part=25)

    checked, statuses = check(spark, tmp_path / "restored", 1)

    assert len(list(tmp_path.rglob("part-*"))) == 4
    assert statuses == [("loaded", 100)]
    assert_rows_equal(
        checked.rows().select("confirmed"), [(count,) for count in range(100)]
    )
