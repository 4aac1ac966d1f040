"""Tests for positive-unlabelled learning, using synthetic mixtures and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthframe.llm import queries
from growthframe.llm.quality import (
    N_FEATURES,
    QualityModel,
    Unlabelled,
    extract_text_features,
    fit_quality_model,
    score_quality,
)
from growthframe.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)


def make_in_memory_unlabelled(
    features: np.ndarray, n_sampled: int | None = None
) -> Unlabelled:
    return Unlabelled(
        features[:n_sampled],
        len(features),
        lambda compute_means: compute_means(features),
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_prior_and_detects_negatives_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    positive, unlabelled = rng.normal(size=(2, 4_000, N_FEATURES))
    is_positive = rng.random(4_000) < prior
    unlabelled[~is_positive, :3] += 7 * rng.choice(
        [-1, 1], (np.count_nonzero(~is_positive), 1)
    )
    model = QualityModel.fit(positive, make_in_memory_unlabelled(unlabelled))
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert ((model.score(unlabelled) >= 0.5) == is_positive).mean() > 0.97


def test_negative_class_risk_stays_non_negative_when_prior_is_too_high():
    positive, unlabelled = np.random.default_rng(0).normal(size=(2, 60, N_FEATURES))
    unlabelled[:30] += 4
    model = QualityModel.fit(positive, make_in_memory_unlabelled(unlabelled), prior=0.8)
    unlabelled_loss, positive_loss = (
        -np.log1p(-model.score(features)).mean() for features in (unlabelled, positive)
    )
    assert unlabelled_loss - 0.8 * positive_loss > -0.02


def test_learns_negative_cluster_missing_from_sample():
    positive, unlabelled = np.random.default_rng(0).normal(size=(2, 6_000, N_FEATURES))
    unlabelled[:500, :3] += 7
    unlabelled[-1_000:, 3:6] -= 7
    model = QualityModel.fit(
        positive, make_in_memory_unlabelled(unlabelled, n_sampled=4_000)
    )
    predicted_positive = model.score(unlabelled) >= 0.5
    assert model.prior == pytest.approx(
        2_750 / 4_000, abs=0.04
    ), "the share among the rows that fitted no score"
    assert (
        predicted_positive[500:-1_000].mean() > 0.95
        and predicted_positive[-1_000:].mean() < 0.05
    )


def test_edge_case_rows(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 30 + doc_id % 200)) for doc_id in range(100, 500)
    ]
    noisy_rows = [
        (doc_id, generate_text(doc_id, 80).replace(" ", "$$$ "))
        for doc_id in range(500, 600)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_rows[0][1]),
        clean_rows[0],
        (20, generate_text(0, 700_000)),
    ]
    docs_df = extract_text_features(
        with_conflicting_columns(
            make_docs_df(spark, clean_rows + noisy_rows + edge_case_rows)
        )
    )
    trusted_df = make_docs_df(
        spark, [*clean_rows[::2], clean_rows[0], (None,), (9_999,)]
    )
    scored_rows = collect_rows(
        score_quality(
            docs_df, fit_quality_model(docs_df, trusted_df, sample_size=400)
        ).select("doc_id", "score")
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(clean_rows + noisy_rows + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        max(scores[doc_id] for doc_id, _ in noisy_rows)
        < 0.3
        < min(scores[doc_id] for doc_id, _ in clean_rows)
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[None] == pytest.approx(
        scores[100]
    )


def test_empty_input_or_no_trusted_docs(spark):
    empty_df = extract_text_features(make_docs_df(spark, []))
    docs_df = extract_text_features(make_docs_df(spark, [(1, "text")]))
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )
    assert_rows_equal(
        score_quality(docs_df, fit_quality_model(docs_df, empty_df)).select("score"),
        [(0.5,)],
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, large_tables):
    scored_df = queries.quality_scores(spark, large_tables).join(
        read_table(spark, large_tables, "labels"), "doc_id"
    )
    quality, predicted, score = np.array(
        collect_rows(
            scored_df.filter("held_out").select("quality", "predicted", "score")
        )
    ).T
    assert len(quality) > 500 and (predicted == (score >= 0.3)).all()
    assert (
        predicted[quality == 1].mean() > 0.99 and predicted[quality == 0].mean() < 0.08
    )


def test_quality_scores_ignore_held_out_and_negative_labels(
    spark, corpus_tables, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_tables}/documents.parquet")
    is_training_positive = (F.crc32(F.col("doc_id").cast("string")) % 5 != 0) & (
        F.col("quality") == 1
    )
    read_table(spark, corpus_tables, "labels").filter(
        is_training_positive
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, corpus_tables),
    )
