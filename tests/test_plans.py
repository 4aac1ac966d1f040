"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date
from functools import partial
from itertools import groupby, product
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe import runtime
from growthframe.cli import get_builtin_queries
from growthframe.defaults import DEFAULT_SCOPE
from growthframe.operators import (
    anomalies,
    calendar,
    charts,
    joins,
    rankings,
    resends,
    revisions,
)
from growthframe.operators.calendar import Calendar
from growthframe.operators.growth import country_growth
from growthframe.operators.resends import find_duplicate_reports
from growthframe.plans import restate
from growthframe.sinks import keyed_table
from growthframe.sources.tables import read_country, read_panel, read_table
from tests.builders import GAP, day, make_timestamp, make_panel_df
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query: str | DataFrame) -> str:
        df = (
            get_builtin_queries()[query](spark, sample_tables)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@contextmanager
def without_automatic_broadcasts(spark):
    """Disable automatic broadcasts so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def assert_plan_shape(plan: str, scans: list[str], n_shuffles: int) -> None:
    operators = extract_plan_operators(plan)
    assert re.findall(r"^\(\d+\) Scan (\w+)", plan, re.MULTILINE) == scans
    assert operators.count("Exchange") == n_shuffles
    assert operators[operators.index("Exchange") - 1].endswith(
        "Aggregate"
    ), "rows must be summed before they are shuffled"
    assert not [
        op
        for op in operators
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", op)
    ]


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        ("hierarchy_rollup", 1),
        ("first_published_totals", 1),
        ("admin2_growth_table", 2),
        ("scoped_locale_series", 2),
        ("calendar_week_growth", 2),
        ("growth_phases", 2),
        ("reporting_gaps", 2),
        ("downward_revisions", 2),
        ("backlog_spikes", 2),
        ("doubling_times", 2),
        ("repeated_report_audit", 2),
        ("reproduction_numbers", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, query, n_shuffles
):
    assert_plan_shape(plan_of(query), ["parquet"], n_shuffles)


def test_duplicate_detection_uses_one_shuffle(spark, sample_tables, plan_of):
    assert_plan_shape(
        plan_of(
            find_duplicate_reports(read_panel(spark, sample_tables)).drop("n_values")
        ),
        ["parquet"],
        1,
    )


def test_duplicate_reports_are_clustered_by_key_prefix(spark, feed):
    panel = read_panel(
        spark, feed(dict.fromkeys(product("ABC", "abc", "xyz"), [1, 2, 3]))
    )

    rows = collect_rows(find_duplicate_reports(panel.union(panel).coalesce(1)))

    assert [
        len(list(groupby(row[:n_keys] for row in rows))) for n_keys in (1, 2, 3, 4)
    ] == [3, 9, 27, 81]


def test_deduplication_uses_one_shuffle_with_bounded_partition_size(
    spark, feed, plan_of, monkeypatch
):
    monkeypatch.setattr(resends, "REPORTS_PER_TASK", 100)
    tables_dir = feed({("A", None, str(i)): [i, None] for i in range(500)})
    reports_df = read_table(spark, tables_dir, "daily_reports")
    resent_df = reports_df.withColumn(
        "received_at", F.expr("received_at + INTERVAL 90 DAYS")
    )

    deduplicated_df = resends.deduplicate_reports(
        reports_df.union(resent_df), known=reports_df.where("admin2 < '2'")
    )

    operators = [
        op
        for op in extract_plan_operators(plan_of(deduplicated_df))
        if re.fullmatch("Exchange|Sort|.*Aggregate", op)
    ]
    assert operators == ["Exchange", "HashAggregate", "HashAggregate"]
    assert (
        max(
            Counter(
                collect_rows(deduplicated_df.select(F.spark_partition_id()))
            ).values()
        )
        < 100
    )
    assert_rows_equal(
        deduplicated_df, reports_df.where("admin2 >= '2'").drop("received_at")
    )


@pytest.mark.parametrize(
    "limit, join", [(None, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_latest_per_place_sorts_only_last_day_rows(
    spark, feed, plan_of, monkeypatch, limit, join
):
    if limit is not None:
        monkeypatch.setattr(
            resends, "shortlist", partial(resends.shortlist, limit=limit)
        )
    tables_dir = feed(
        {
            ("A", "x"): [9, 8, 7],
            ("A", None, "x"): [1, 2, None],
            (None,): [5, GAP, GAP],
            "B": [None],
        }
    )

    latest_df = resends.latest_per_place(read_panel(spark, tables_dir))

    operators = extract_plan_operators(plan_of(latest_df))
    assert join in operators[: operators.index("Sort")]
    expected = [
        ("A", "x", None, 3, 7),
        ("A", None, "x", 2, 2),
        (None, None, None, 1, 5),
    ]
    assert_rows_equal(
        latest_df,
        [
            (*place, day(day_number), count, None, None, make_timestamp(day_number + 1))
            for *place, day_number, count in expected
        ],
    )


def test_shortlist_applies_bloom_filter_before_shuffle_join(spark, plan_of):
    df = spark.range(2_000)
    lookup_df = df.where("id % 100 = 0")

    matched_df = joins.shortlist(df, lookup_df, ["id"], limit=0)

    assert [
        op for op in extract_plan_operators(plan_of(matched_df)) if op.endswith("Join")
    ] == ["BroadcastHashJoin", "ShuffledHashJoin"]
    assert_rows_equal(matched_df, lookup_df)


def test_small_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(10_000).select(F.nullifzero("id").alias("key"))
    df = keys_df.union(keys_df)
    is_member = F.zeroifnull("key") % 100 == 0

    filtered_df = joins.bloom_prefilter(
        df, ["key"], df.where(is_member).select(joins.key_hash(["key"])), n_words=25
    )

    assert_rows_equal(filtered_df.where(is_member), df.where(is_member))
    assert filtered_df.count() < df.count() / 10


@pytest.mark.parametrize(
    "module, query",
    [
        (charts, "entity_series"),
        (anomalies, "chart_table_mismatch"),
        (rankings, "peak_day_contributors"),
    ],
)
def test_results_are_unchanged_when_prefilter_exceeds_broadcast_limit(
    spark, messy_tables, monkeypatch, module, query
):
    expected = collect_rows(get_builtin_queries()[query](spark, messy_tables))
    monkeypatch.setattr(module, "prefilter", partial(module.prefilter, limit=0))
    assert_rows_equal(get_builtin_queries()[query](spark, messy_tables), expected)


@pytest.mark.parametrize("limit, n_shuffles", [(None, 0), (0, 2)])
def test_totals_are_shuffled_only_when_published_entities_exceed_broadcast_limit(
    spark, plan_of, monkeypatch, limit, n_shuffles
):
    if limit is not None:
        monkeypatch.setattr(
            revisions,
            "broadcast_if_few",
            partial(revisions.broadcast_if_few, limit=limit),
        )
    panel = make_panel_df(
        spark,
        {
            ("US", "a"): [1, 2],
            ("US", "gone"): [1],
            (None, "a"): [None, 4],
            ("B", "b"): [3, 3],
        },
    )
    linked_df = runtime.materialize(
        revisions.link(revisions.entity_totals(panel.union(panel), DEFAULT_SCOPE))
    )

    with without_automatic_broadcasts(spark):
        series_df = revisions.published_series(
            linked_df, revisions.get_published_entities(linked_df, F.lit(day(2)))
        )
        assert (
            extract_plan_operators(plan_of(series_df)).count("Exchange") == n_shuffles
        )

    assert_rows_equal(series_df, charts.entity_series(panel.union(panel)))


def test_revised_totals_are_written_without_except_all_or_joins(
    spark, feed, plan_of, monkeypatch
):
    plans = []

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(plan_of(df))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(restate, "materialize", capture_plan(restate.materialize))
    monkeypatch.setattr(
        keyed_table, "write_table", capture_plan(keyed_table.write_table)
    )
    restatement_tables = {
        "restatements": [(1, day(2), make_timestamp(9))],
        "restated_reports": [(1, "A", None, None, 5)],
    }

    get_builtin_queries()["incremental_series_merge"](
        spark, feed({"A": [1, 2, 3]}, **restatement_tables)
    )

    assert not [
        plan for plan in plans if "replicaterows" in plan
    ], "the excerpts must not be subtracted"
    assert "week_before" in plans[-1], "the totals are written last"
    assert [
        op for op in extract_plan_operators(plans[-1]) if re.search("Join|Exchange", op)
    ] == ["Exchange"]


def test_sorted_write_partition_count_scales_with_row_count(spark, sample_tables):
    large_calendar = Calendar({date(2020, 3, 1): 1_000 * calendar.ROWS_PER_TASK})
    assert (
        large_calendar.in_day_order(
            read_panel(spark, sample_tables)
        ).rdd.getNumPartitions()
        == 1_000
    )


def test_sorted_write_shuffles_and_sorts_batches_instead_of_rows(spark, feed, plan_of):
    panel = read_panel(spark, feed({"A": [1, 2, 3]}))
    plan = plan_of(Calendar.of(panel).in_day_order(panel))
    inputs = re.findall(
        r"^\(\d+\) (?:Exchange|Sort)\b.*\nInput .*?: (.*)", plan, re.MULTILINE
    )
    assert len(inputs) == 2
    assert {name for columns in inputs for name in re.findall(r"(\w+)#", columns)} == {
        "day",
        "bundle",
        "_task",
    }


@pytest.mark.parametrize("query", ["entity_series", "chart_points"])
def test_unpublished_locales_are_dropped_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert_plan_shape(plan, ["parquet", "ExistingRDD"], 2)
    assert extract_plan_operators(plan).index(
        "BroadcastHashJoin"
    ) < extract_plan_operators(plan).index("Exchange")


def test_country_growth_prunes_scan_to_three_columns(spark, sample_tables, plan_of):
    plan = plan_of(country_growth(read_panel(spark, sample_tables)))
    assert "ReadSchema: struct<report_day:date,country:string,confirmed:bigint>" in plan


@pytest.mark.parametrize(
    "query, pushed",
    [
        ("fastest_growing_locales", "In"),
        ("restatement_diff", "In"),
        ("exponential_growth_fit", "GreaterThan"),
        ("completion_terms", "EqualTo"),
    ],
)
def test_date_filters_are_pushed_down(plan_of, query, pushed):
    assert re.search(rf"PushedFilters: .*{pushed}\(report_day", plan_of(query))


@pytest.mark.parametrize("country", ["US", "China", "Korea - South"])
def test_country_filter_is_pushed_down_and_matches_all_spellings(
    spark, messy_tables, plan_of, country
):
    country_df = read_country(spark, messy_tables, country)
    assert re.search(r"PushedFilters: .*StringStartsWith\(country", plan_of(country_df))
    assert_rows_equal(
        country_df, read_panel(spark, messy_tables).where(F.col("country") == country)
    )
    assert not country_df.isEmpty()


@pytest.mark.parametrize(
    "query", ["fastest_growing_locales", "autocomplete_suggestions"]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_intermediate_results_are_written_to_shared_folder(spark):
    runtime.materialize(spark.range(3))
    shared_folder = spark.conf.get(runtime.SHARED_FOLDER_CONF_KEY)
    assert shared_folder in spark.sparkContext.getCheckpointDir()
    assert runtime.new_work_folder(spark, "job").startswith(shared_folder)


def test_cluster_without_shared_folder_raises_error():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_CONF_KEY):
        runtime.get_shared_root(mock_spark)
