"""End-to-end tests for the scheduled refresh and CLI, from synthetic input files to published outputs."""

import csv
import json
from pathlib import Path

import pytest

from growthframe import cli
from growthframe.operators.calendar import Calendar, ShortHistoryError
from growthframe.plans.refresh import (
    BrokenLinkError,
    validate_links,
    compute_output_stats,
    publish_all,
    refresh,
)
from growthframe.schemas import GROWTH_COLUMNS
from growthframe.sinks.site import Site
from tests.builders import (
    EDGE_CASE_NAMES,
    HEADER,
    day,
    write_landing_file,
    make_panel_df,
)
from tests.compare import assert_rows_equal, query_duckdb, collect_rows


@pytest.fixture
def source(tmp_path) -> Path:
    for day_num in range(1, 17):
        lines = [
            f"Bay,US,{day_num}",
            f"Alp,US,{day_num}",
            "France,US,1",
            f",World,{10 * day_num}",
        ]
        write_landing_file(tmp_path / "landing", day_num, HEADER, *lines)
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "site"


def read_published_csv(folder: Path) -> list[dict]:
    """Read a CSV output like an external consumer: resolve its path from the latest manifest, then read each part."""
    manifest = json.loads(max(folder.parent.glob("manifest/[0-9]*.json")).read_text())
    part_files = sorted((folder.parent / manifest[folder.name]).glob("part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]


def test_refresh_command_publishes_sorted_tables_and_prints_summary(
    spark, source, target, capsys
):
    write_landing_file(source, 17, "Try again later")

    cli.main(
        [
            "refresh",
            str(source),
            str(target),
            "--first-day",
            "2020-03-01",
            "--end-day",
            "2020-03-18",
        ]
    )

    assert (
        "16 loaded, 1 missing, 1 rejected.\n  2020-03-17: bad_header"
        in capsys.readouterr().out
    )
    countries = read_published_csv(target / "country_table")
    assert list(countries[0]) == ["country_region", *GROWTH_COLUMNS]
    assert [row["current_day"] for row in countries] == ["193", "160", "33"]
    assert [row["locale"] for row in read_published_csv(target / "locale_table")] == [
        "Alp",
        "Bay",
    ]
    assert [row["day"] for row in read_published_csv(target / "base")] == [
        str(day(1 + row // 4)) for row in range(64)
    ]
    assert [row["status"] for row in read_published_csv(target / "load_status")][
        -3:
    ] == ["loaded", "bad_header", "missing"]
    assert {row["caption"] for row in read_published_csv(target / "table_page")} == {
        "Confirmed Cases To 2020-03-16"
    }
    assert (
        Site(spark, str(target))
        .read_chart_page("country", "World")
        .first()
        .confirmed[-1]
        .value
        == 160
    )

    cli.main(["show", str(target), "locale", "--search", "BAY"])

    header, row = (
        line.split("|")[1:3]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    )
    assert header == ["Province/State", "Confirmed Cases To 2020-03-16"]
    assert [cell.strip() for cell in row] == ["Bay", "16"]


def test_readers_see_previous_version_until_refresh_succeeds(
    spark, source, target, monkeypatch
):
    def read_output_stats() -> list[tuple]:
        return sorted(collect_rows(compute_output_stats(Site(spark, str(target)))))

    def capture_stats_and_fail(*_):
        observed_stats.append(read_output_stats())
        raise InterruptedError

    refresh(spark, str(source), str(target), day(17))
    observed_stats = [read_output_stats()]
    write_landing_file(source, 17, HEADER, "Bay,US,20")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Site, "write_table_page", capture_stats_and_fail)
        refresh(spark, str(source), str(target), day(17))
    with pytest.raises(ShortHistoryError):
        refresh(spark, str(source), str(target), day(14))
    assert observed_stats == [read_output_stats()] * 2 and observed_stats[0][0] == (
        "base",
        "",
        64,
        12 * 136 + 16,
    )

    refresh(spark, str(source), str(target), day(17))

    n_points = 3 * 17 + 2 * 14
    expected = [
        ("base", "", 65, 12 * 136 + 16 + 20),
        ("country_table", "", 2, 40),
        ("locale_table", "", 1, 20),
        ("table_page", "", 3, 60),
        ("world_page", "World", n_points, 20),
        ("country_page", "US", n_points, 20),
        ("locale_page", "Bay", n_points, 20),
    ]
    assert_rows_equal(compute_output_stats(Site(spark, str(target))), expected)


def test_header_only_latest_file_publishes_only_world_row(spark, source, target):
    write_landing_file(source, 17, HEADER)
    refresh(spark, str(source), str(target), day(17))
    tables_df = Site(spark, str(target)).read_tables()
    assert_rows_equal(
        tables_df.select("level", "current_day", "previous_day"), [("world", 0, 193)]
    )


def test_short_history_writes_only_load_status(spark, source, target):
    with pytest.raises(
        SystemExit, match="At least 15 days of history are needed, but there are 14"
    ):
        cli.main(["refresh", str(source), str(target), "--end-day", "2020-03-14"])
    assert list(Site(spark, str(target)).folders()) == ["load_status"]


def test_links_resolve_to_correct_pages_via_index(spark, target):
    counts = {name: [count] * 15 for count, name in enumerate(EDGE_CASE_NAMES)}
    counts |= {("US", "a/b"): [1] * 15, ("US", "France"): [2] * 15}
    panel_df = make_panel_df(spark, counts)
    site = Site(spark, str(target))
    publish_all(site, panel_df, Calendar.of(panel_df))

    entries_df = validate_links(site)

    world_total = sum(range(len(EDGE_CASE_NAMES))) + 3
    expected = [
        ("country", name, count, int(name != "World"))
        for count, name in enumerate(EDGE_CASE_NAMES)
    ]
    expected += [
        ("world", "World", world_total, 2),
        ("country", "US", 3, 1),
        ("locale", "a/b", 1, 1),
        ("locale", "France", 2, 0),
    ]
    assert_rows_equal(
        entries_df.select("level", "entity", "last_total", "n_links"), expected
    )
    for page_key, location in collect_rows(entries_df.select("page_key", "location")):
        assert page_key in [
            json.loads(line)["page_key"]
            for line in (target / location).read_bytes().splitlines()
        ]
    assert_rows_equal(
        site.open_link("./chart_pages/country_World.html").select("level"), [("world",)]
    )
    assert_rows_equal(
        site.open_link("./chart_pages/country_isle*.html").select("title"),
        [("isle* Charts",)],
    )

    site.write_chart_pages(site.read_chart_pages().filter("entity != 'US'"))

    assert site.read_page_index().count() == len(expected) - 1
    with pytest.raises(BrokenLinkError, match="country_US"):
        validate_links(site)


def test_query_command_prints_or_writes_result(spark, sample_tables, target, capsys):
    cli.main(["query", "completion_terms", sample_tables, "--rows", "1000"])
    assert "world|" in capsys.readouterr().out
    cli.main(["query", "completion_terms", sample_tables, "--output", str(target)])
    assert spark.read.parquet(str(target)).columns == ["table_kind", "term"]


def test_restore_command_writes_one_partition_per_delivery(
    spark, sample_tables, target
):
    cli.main(["restore", sample_tables, str(target)])
    assert [(len(list(target.glob("delivery=*"))),)] == query_duckdb(
        "SELECT count(*) FROM snapshot_files", sample_tables
    )


def test_list_command_describes_all_queries(capsys):
    cli.main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(cli.get_builtin_queries())
