"""Validate each built-in query against its reference SQL."""

from importlib import import_module

import pytest

from growthframe.cli import publishes, get_builtin_queries
from growthframe.queries.restatements import incremental_series_merge
from tests.compare import assert_matches_sql

SQL_SPEC_CASES = [
    pytest.param(query, sql, id=name)
    for name, query in get_builtin_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]
READ_ONLY_CASES = [case for case in SQL_SPEC_CASES if not publishes(case.values[0])]
PUBLISHING_CASES = [case for case in SQL_SPEC_CASES if publishes(case.values[0])]


@pytest.mark.parametrize("query, sql", READ_ONLY_CASES)
def test_read_only_query_matches_sql(spark, messy_tables, query, sql):
    assert assert_matches_sql(query(spark, messy_tables), sql, messy_tables) > 0


@pytest.mark.parametrize("query, sql", PUBLISHING_CASES)
def test_publishing_query_matches_sql_and_is_idempotent(
    spark, messy_tables, tmp_path, query, sql
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    assert (
        assert_matches_sql(
            query(spark, messy_tables, target=str(tmp_path)), sql, messy_tables
        )
        > 0
    )
    assert list(tmp_path.rglob("part-*"))

    rerun_df = query(spark, messy_tables, target=str(tmp_path))

    if query is incremental_series_merge:
        assert rerun_df.isEmpty(), "there is nothing left to change"
    else:
        assert_matches_sql(rerun_df, sql, messy_tables)
    assert unrelated_file.exists()
