"""Test curriculum token targets, sampling and training order."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from growthframe.llm import queries
from growthframe.llm.curriculum import (
    plan_curriculum,
    round_robin_scheduler,
    build_training_stream,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_table_rows,
    with_conflicting_columns,
    tokenize,
)


def test_training_stream_follows_schedules_and_is_sorted_across_files(spark, tmp_path):
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, "w " * (5 + doc_id % 11), "en", "abc"[doc_id % 3])
            for doc_id in range(3_000)
        ],
    )
    schedules = {"a": [4, 0, 0], "b": [1, 1, 1], "c": [0, 3, 2]}
    plan_df = plan_curriculum(docs_df, round_robin_scheduler(list(schedules.values())))
    build_training_stream(docs_df, plan_df).write.parquet(str(tmp_path / "mix"))
    stream_rows = [
        row
        for part_file in sorted((tmp_path / "mix").glob("part-*"))
        for row in pq.read_table(part_file).to_pylist()
    ]

    token_counts, positions = (
        np.array([row[column] for row in stream_rows])
        for column in ("taken", "position")
    )
    assert (np.diff(positions) >= 0).all() and np.abs(
        positions - (token_counts.cumsum() - token_counts / 2)
    ).max() <= 25
    time_grid = np.linspace(0, 2, 100_001)
    cumulative_weights = {
        source: np.interp(time_grid, [0, 1, 2], weights).cumsum()
        for source, weights in schedules.items()
    }
    scale = token_counts.sum() / sum(cumulative_weights.values())[-1]
    for source, cumulative_weight in cumulative_weights.items():
        expected_tokens = np.interp(
            token_counts.cumsum(),
            scale * sum(cumulative_weights.values()),
            scale * cumulative_weight,
        )
        assert (
            np.abs(
                np.cumsum(
                    token_counts * [row["source"] == source for row in stream_rows]
                )
                - expected_tokens
            ).max()
            <= 25
        )
    doc_counts = Counter(row["doc_id"] for row in stream_rows if row["source"] == "c")
    assert len(doc_counts) == 1_000 and set(doc_counts.values()) == {
        1,
        2,
    }, "no document comes twice before all came once"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    source_sizes = {"B": 10, "a": 100, "b": 0, "é": 400, None: 490}
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, "w " * size, "en", source)
            for doc_id, (source, size) in enumerate(source_sizes.items())
        ],
    )
    plan_df = plan_curriculum(
        docs_df, round_robin_scheduler([[3, 3], [3, 3], [9, 9], [0, 2], [3, 3]])
    )
    expected = [
        ("B", 30.0, [10] * 3),
        ("a", 300.0, [100] * 3),
        ("b", 0.0, []),
        ("é", 167.5, [168]),
        (None, 502.5, [490, 13]),
    ]
    assert_rows_equal(plan_df.select("source", "target", "draws.taken"), expected)


def test_caps_oversized_budget_and_skips_zero_weight_sources(spark):
    docs_df = make_docs_df(spark, [(1, "a b", "en", "on"), (2, "a b c", "en", "zero")])
    plan_df = plan_curriculum(
        docs_df, round_robin_scheduler([[1, 1], [0, 0]]), share=10, max_epochs=2.5
    )
    assert_rows_equal(
        plan_df.select("source", "target", "draws.taken"),
        [("on", 5.0, [2, 2, 1]), ("zero", 0.0, [])],
    )


@pytest.mark.parametrize("schedules", [[[1]], [[1, -1]], [[1, 1], [1, 1, 1]]])
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="schedule"):
        plan_curriculum(
            make_docs_df(spark, [(1, "a", "en", "x"), (2, "b", "en", "y")]),
            round_robin_scheduler(schedules),
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (20, "same id"),
        (21, "w " * 500_000),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    plan_df = plan_curriculum(docs_df, round_robin_scheduler([[0, 1]]))
    assert_rows_equal(
        plan_df.select("key.id", "size"),
        [(doc_id, len(tokenize(text))) for doc_id, text in rows],
    )
    expected = [
        (doc_id, text, 0, len(tokenize(text)))
        for doc_id, text in rows
        if tokenize(text)
    ]
    assert_rows_equal(
        build_training_stream(docs_df, plan_df).select(
            "doc_id", "text", "epoch", "taken"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    plan_df = plan_curriculum(
        make_docs_df(spark, rows), round_robin_scheduler([[1, 1]])
    )
    assert_rows_equal(
        plan_df.select("size", "target", "draws"), [(0, 0.0, [])] * len(rows)
    )


def test_source_mix_meets_targets_and_is_independent_of_file_layout(
    spark, corpus_tables, tmp_path
):
    docs = read_table_rows(corpus_tables, "documents", "doc_id", "text", "source")
    source_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(tokenize(text))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))}
    targets = {}
    for source in sorted(
        source_sizes, key=lambda source: source_sizes[source] / weights[source]
    ):
        share = weights[source] / sum(
            weight
            for other_source, weight in weights.items()
            if other_source not in targets
        )
        targets[source] = min(
            3.0 * source_sizes[source],
            share * (source_sizes.total() - sum(targets.values())),
        )

    mix_df = queries.source_mix(spark, corpus_tables)

    expected = [
        (doc_id, len(tokenize(text)), source_sizes[source], targets[source])
        for doc_id, text, source in docs
    ]
    assert_rows_equal(
        mix_df.select("doc_id", "size", "source_size", "target"), expected
    )
    tokens_by_source = defaultdict(int)
    for source, size, sampled_tokens in collect_rows(
        mix_df.select("source", "size", "taken")
    ):
        assert 0 <= sampled_tokens <= 3 * size
        tokens_by_source[source] += sampled_tokens
    assert tokens_by_source == pytest.approx(targets, abs=0.5)
    spark.read.parquet(f"{corpus_tables}/documents.parquet").repartition(
        5
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(queries.source_mix(spark, str(tmp_path)), mix_df)
