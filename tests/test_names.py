"""Tests for fuzzy name matching, alias chains and entity resolution of places, using synthetic names."""

from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from growthframe.operators import linking
from growthframe.operators.aliases import resolve_rename_chains
from growthframe.operators.calendar import Calendar
from growthframe.operators.growth import growth_table
from growthframe.operators.matching import find_similar_spellings
from growthframe.queries.names import link_place_histories, linked_growth_table
from growthframe.runtime import create_small_df
from growthframe.schemas import BASE_SCHEMA, FEED_TABLE_SCHEMAS, PLACE_KEYS
from tests.builders import (
    GAP,
    day,
    make_timestamp,
    make_panel_df,
    make_panel_rows,
    write_parquet,
)
from tests.compare import assert_rows_equal

ALIASES = [
    (1, "locale", "Old", "Between"),
    (2, "locale", "Between", "New"),
    (3, "locale", "New", "Planned"),
    (4, "locale", "Twin", "twin"),
    (5, "country", "Oldland", "Newrealm"),
    (6, "locale", "Oldshire", "Freshcounty"),
    (7, "locale", "Retired", "Current"),
    (8, "locale", "Hither", "Yonder"),
    (9, "locale", "Yonder", "Hither"),
]
NAME_VARIANT_SERIES = {
    ("Listed", "Old"): [1, 2, 3],
    ("Listed", "New"): [*GAP * 9, 500],
    ("Oldland", "Oldshire", "Forge"): [1, 2, 3, 4],
    ("Newrealm", "Freshcounty", "Forge"): [*GAP * 4, *range(5, 11)],
    ("Fresh", "Retired", "Weir"): range(8),
    ("Fresh", "Current", "Weir"): [*GAP * 8, 8, 9],
    ("Relapse", "Current", "Ford"): range(9),
    ("Relapse", "Retired", "Ford"): [*GAP * 9, 9],
    ("Circle", "Hither", "Well"): [1, 1],
    ("Circle", "Yonder", "Well"): [GAP, GAP, *[90] * 8],
    ("Silent", "Heath", "Quarry"): [100, 110],
    ("Silent", "Moorland", "Quarry"): [*GAP * 7, 150, 160, 170],
    ("Fallen", "Marsh", "Sluice"): [100, 110],
    ("Fallen", "Fenland", "Sluice"): [*GAP * 7, 70, 80, 90],
    ("Typo", "Harbour"): [1, 2, GAP, 4, 5, GAP, 7, 8, 9, GAP],
    ("Typo", "Harbur"): [GAP, GAP, 3],
    ("Typo", " HARBOUR"): [*GAP * 5, None],
    ("Typo", "Harbours"): [*GAP * 9, 10],
    ("Before", "Vale", "Mill"): [0, 1, 2],
    ("After", "Vale", "Mill"): [*GAP * 3, 3, 4, 5],
    ("After", "Dale", "Mill"): [*GAP * 7, 6, 7, 8],
    ("Counts", "Former"): [900, 950, 1000],
    ("Counts", "Stops"): [900, 900, 900],
    ("Counts", "Latter"): [*GAP * 3, *range(1010, 1080, 10)],
    ("Both", "Twin"): [1, 2, 3, 4],
    ("Both", "twin"): [*GAP * 3, *range(4, 11)],
    ("Small", "Ends"): [2, 2, 2],
    ("Small", "Begins"): [*GAP * 3, *[2] * 7],
    ("Unclear", "Parent"): [500, 500, 500],
    ("Unclear", "Left"): [*GAP * 3, *[505] * 7],
    ("Unclear", "Right"): [*GAP * 3, *[505] * 7],
    (None, None, None): [70] * 10,
}


def write_feed(folder, rows, aliases) -> str:
    reports = [
        (report_day, *place, count, None, None, None, make_timestamp(99))
        for *place, report_day, count in rows
    ]
    write_parquet(
        folder / "daily_reports.parquet", reports, FEED_TABLE_SCHEMAS["daily_reports"]
    )
    write_parquet(
        folder / "name_aliases.parquet", aliases, FEED_TABLE_SCHEMAS["name_aliases"]
    )
    return str(folder)


def test_similar_spellings_are_all_pairs_within_edit_distance_one(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        offsets = ((1, 1), (1, 0), (0, 1))
        return any(
            a[:pos] == b[:pos] and a[pos + i :] == b[pos + j :]
            for pos in range(5)
            for i, j in offsets
        )

    names = sorted(
        "".join(letters)
        for length in range(5)
        for letters in product("aA \U0001f30d", repeat=length)
    )
    normalised = {name: name.strip(" ").lower() for name in names}
    pairs = [
        (a, b)
        for a, b in combinations(names, 2)
        if is_within_one_edit(normalised[a], normalised[b])
    ]
    expected = [(a, b, int(normalised[a] != normalised[b])) for a, b in pairs]
    names_df = create_small_df(
        spark, [(2, "a"), *((1, name) for name in names)], "parent INT, name STRING"
    )
    assert_rows_equal(
        find_similar_spellings(names_df, ["parent"]).drop("parent"), expected
    )


def test_resolves_long_rename_chains_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cyclic_chain = [(node, node + 1) for node in range(1000, 1040)] + [(1040, 1033)]
    renames_df = create_small_df(
        spark, [*chain, *cyclic_chain, (-1, -1), (-2, -1)], "old_name INT, new_name INT"
    )
    resolved = [
        (-1, -1, 0, False),
        (-2, -1, 1, False),
        *((node, 300, 300 - node, False) for node, _ in chain),
    ]
    assert_rows_equal(
        resolve_rename_chains(renames_df, []),
        resolved + [(node, None, None, True) for node, _ in cyclic_chain],
    )


@pytest.fixture(scope="module")
def identities(spark, tmp_path_factory):
    tables_dir = write_feed(
        tmp_path_factory.mktemp("spellings"),
        make_panel_rows(NAME_VARIANT_SERIES),
        ALIASES,
    )
    rows = link_place_histories(spark, tables_dir).collect()
    assert len(rows) == len(NAME_VARIANT_SERIES)
    return {(row.country, row.locale): row for row in rows}


def test_links_places_only_when_a_matching_rule_applies(identities):
    links = {
        names: (row.linked_by, row.current_locale)
        for names, row in identities.items()
        if row.linked_by
    }
    assert links == {
        ("Listed", "Old"): ("alias", "New"),
        ("Oldland", "Oldshire"): ("alias", "Freshcounty"),
        ("Fresh", "Retired"): ("alias", "Current"),
        ("Relapse", "Current"): ("alias", "Current"),
        ("Circle", "Hither"): ("alias", "Yonder"),
        ("Silent", "Heath"): ("lower_names", "Moorland"),
        ("Typo", "Harbur"): ("spelling", "Harbour"),
        ("Typo", " HARBOUR"): ("spelling", "Harbour"),
        ("Typo", "Harbour"): ("spelling", "Harbour"),
        ("Before", "Vale"): ("lower_names", "Dale"),
        ("After", "Vale"): ("spelling", "Dale"),
        ("Counts", "Former"): ("counts", "Latter"),
    }
    assert len({row.place_id for row in identities.values()}) == len(
        NAME_VARIANT_SERIES
    ) - len(links)


def test_peak_is_computed_over_full_linked_history(identities):
    renamed = identities["Counts", "Latter"]
    assert (renamed.n_days, renamed.place_days, renamed.peak_new, renamed.peak_day) == (
        7,
        10,
        50,
        day(2),
    )


def test_place_id_is_stable_across_renames(spark, identities):
    early_panel = make_panel_df(spark, NAME_VARIANT_SERIES).filter(
        F.col("day") <= day(2)
    )
    for row in linking.link_places(
        early_panel, create_small_df(spark, [], FEED_TABLE_SCHEMAS["name_aliases"])
    ).collect():
        assert row.place_id == identities[row.country, row.locale].place_id


def test_linked_growth_matches_growth_with_canonical_names(spark, tmp_path):
    rng = Random(0)
    canonical_rows = []
    variant_rows = []
    for index in range(60):
        old_name, new_name = (
            "".join(rng.choices("abcdefghijkl", k=9)) for _ in range(2)
        )
        rename_day = rng.randrange(8, 14)
        typo_day = rng.choice([3, 4, 5, 22, 23])
        count = 0
        for day_number in range(1, 27):
            count += rng.randrange(9)
            locale = (old_name if day_number < rename_day else new_name) + "x" * (
                day_number == typo_day
            )
            canonical_rows.append(
                ("Republic", new_name, f"District {index}", day(day_number), count)
            )
            variant_rows.append(
                (
                    "Kingdom" if day_number < 18 else "Republic",
                    locale,
                    *canonical_rows[-1][2:],
                )
            )
    canonical_df = create_small_df(spark, canonical_rows, BASE_SCHEMA)

    linked_df = linked_growth_table(spark, write_feed(tmp_path, variant_rows, []))

    assert_rows_equal(
        linked_df.drop("place_id"),
        growth_table(canonical_df, PLACE_KEYS, Calendar.of(canonical_df)),
    )
