"""Test language identification on synthetic languages and held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthframe.llm import queries
from growthframe.llm.language import fit_language_model, identify_language
from growthframe.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import make_docs_df, generate_text, with_conflicting_columns

# Syllables for synthetic languages. HARD and CYRILLIC are one language in two scripts; the last two are unseen in training.
SOFT = "la li mo ne sa vi".split()
HARD = "krz pft sch tung brak ek".split()
CYRILLIC = "жа ро ли ня ще ку".split()
GREEK = "λα μο νι σε κυ".split()
STRANGE = "qx wy jz uq xh".split()


@pytest.fixture(scope="module")
def model(spark):
    variants = [("soft", SOFT), ("hard", HARD), ("hard", CYRILLIC)]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40, variants[doc_id % 3][1]),
            variants[doc_id % 3][0],
        )
        for doc_id in range(300)
    ]
    rows += [
        *rows[:5],
        (None, "no id", "soft"),
        (400, None, "soft"),
        (401, generate_text(0, 40, GREEK), None),
        (402, "42", "digits"),
    ]
    return fit_language_model(
        with_conflicting_columns(make_docs_df(spark, rows)), texts_per_language=60
    )


def collect_predictions(spark, model, texts: list) -> list[tuple]:
    predictions_df = identify_language(
        with_conflicting_columns(make_docs_df(spark, enumerate(texts))), model
    )
    return collect_rows(
        predictions_df.orderBy("doc_id").select("lang_pred", "rejected", "score")
    )


def test_fits_separate_centroids_for_each_script(spark, model):
    assert set(model.languages) == {"hard", "soft"}
    assert np.linalg.norm(model.centroids, axis=1) == pytest.approx(1, abs=1e-4)
    predictions = collect_predictions(
        spark,
        model,
        [generate_text(999, 300, syllables) for syllables in (SOFT, HARD, CYRILLIC)],
    )
    assert [row[:2] for row in predictions] == [
        ("soft", False),
        ("hard", False),
        ("hard", False),
    ]
    assert (
        min(score for *_, score in predictions) > 0.9
    ), "one centroid for both scripts would give 0.71"


def test_rejects_only_unknown_languages_regardless_of_text_length(spark, model):
    lengths = (2, 30, 100_000)
    unknown_predictions = collect_predictions(
        spark,
        model,
        [
            generate_text(0, length, syllables)
            for syllables in (GREEK, STRANGE)
            for length in lengths
        ],
    )
    assert all(
        rejected and language != "und" for language, rejected, _ in unknown_predictions
    )
    known_predictions = collect_predictions(
        spark,
        model,
        [f"{generate_text(0, length, SOFT).upper()}!!! 123" for length in lengths],
    )
    assert [row[:2] for row in known_predictions] == [("soft", False)] * 3


def test_rejection_threshold_is_relaxed_for_single_word(model):
    language, _, distance, rejected = (
        column[0] for column in model.predict([b"lamody"])
    )
    assert language == "soft" and distance > model.radii.max() and not rejected


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(
            spark, model, [None, "", " ", "12 ?!", "\u0301", "\U0001f30d", None]
        )
        == [("und", True, 0.0)] * 7
    )


def test_handles_empty_input(spark, model):
    assert identify_language(make_docs_df(spark, []), model).collect() == []
    assert collect_predictions(
        spark, fit_language_model(make_docs_df(spark, [])), ["anything"]
    ) == [("und", True, 0.0)]


def test_document_languages_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, large_tables
):
    predictions_df = queries.document_languages(spark, large_tables).join(
        read_table(spark, large_tables, "documents"), "doc_id"
    )
    held_out_df = predictions_df.filter("held_out").selectExpr(
        "lang = lang_pred", "rejected", "score"
    )
    correct, rejected, scores = np.array(collect_rows(held_out_df)).T
    assert len(correct) > 2_000 and correct.mean() > 0.995 and rejected.mean() < 0.002
    assert 0 <= scores.min() and scores.max() <= 1


def test_document_languages_does_not_leak_held_out_labels(
    spark, sample_tables, tmp_path
):
    docs_df = read_table(spark, sample_tables, "documents")
    corrupted_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "spoiled"
    ).otherwise(F.col("lang"))
    docs_df.withColumns({"lang": corrupted_label, "source": F.lit("")}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        queries.document_languages(spark, str(tmp_path)),
        queries.document_languages(spark, sample_tables),
    )
