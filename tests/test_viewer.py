"""Tests for search, downloads and autocomplete, using synthetic sessions and hand-computed expected rows."""

from growthframe.queries import viewer
from tests.builders import make_timestamp
from tests.compare import assert_rows_equal

COUNTS = {
    ("US", "Bay"): range(15),
    ("US", "BAY"): [1] * 15,
    ("US", "France"): [0] * 15,
    "World": [2] * 15,
}


def test_search_matches_only_full_names_case_insensitively(spark, feed):
    searches = [
        ("locale", "bAy"),
        ("country", "WORLD"),
        ("locale", "Bay "),
        ("locale", "B%"),
        ("locale", "France"),
    ]
    searches += [("country", "Bay"), ("locale", None), ("other", "US")]
    actions = [
        (action_id, 1, make_timestamp(20), kind, "search", term)
        for action_id, (kind, term) in enumerate(searches)
    ]
    actions += [actions[0], (99, 1, make_timestamp(20), "country", "type", "US")]
    matches_df = viewer.search_growth_tables(
        spark, feed(COUNTS, viewer_actions=actions)
    )
    expected = [
        (0, "locale", "Bay", 14),
        (0, "locale", "BAY", 1),
        (1, "world", "World", 17),
        (1, "country", "World", 2),
    ]
    assert_rows_equal(
        matches_df.select("action_id", "level", "entity", "current_day"), expected
    )


def test_download_uses_latest_search_from_same_session_and_table(spark, feed):
    actions = [
        (9, 1, make_timestamp(20, 1), "locale", "search", "bay"),
        (1, 1, make_timestamp(20, 2), "locale", "type", "other"),
        (2, 1, make_timestamp(20, 2), "locale", "download", None),
        (2, 1, make_timestamp(20, 2), "locale", "download", None),
        (3, 1, make_timestamp(20, 2), "country", "download", None),
        (4, 2, make_timestamp(20, 2), "locale", "download", None),
        (5, 1, make_timestamp(20, 2), "locale", "reset", None),
        (6, 1, make_timestamp(20, 2), "locale", "download", None),
        (7, 1, make_timestamp(20, 3), "locale", "search", ""),
        (8, 1, make_timestamp(20, 3), "locale", "download", None),
    ]
    expected = [
        (2, 1, "locale", "bay", 2),
        (3, 1, "country", None, 3),
        (4, 2, "locale", None, 2),
    ]
    expected += [(6, 1, "locale", None, 2), (8, 1, "locale", "", 0)]
    assert_rows_equal(
        viewer.download_filters(spark, feed(COUNTS, viewer_actions=actions)), expected
    )


def test_autocomplete_matches_exact_prefix_and_returns_at_most_ten_suggestions(
    spark, feed
):
    zone_names = [f"Zone {letter}" for letter in "ABCDEFGHIJK"]
    actions = [
        (action_id, 1, make_timestamp(20), "locale", "type", term)
        for action_id, term in enumerate("ba ba Ba Zo B B%".split())
    ]
    counts = COUNTS | {("US", name): [1] * 15 for name in zone_names}
    expected = [
        ("ba", 2, 1, ["bay"]),
        ("Ba", 1, 1, ["Bay"]),
        ("Zo", 1, 11, zone_names[:10]),
        ("B%", 1, 0, []),
    ]
    suggestions_df = viewer.autocomplete_suggestions(
        spark, feed(counts, viewer_actions=[*actions, actions[0]])
    )
    assert_rows_equal(suggestions_df, [("locale", *row) for row in expected])
