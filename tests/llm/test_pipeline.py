"""End-to-end tests of the five pipeline stages on a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from tests.builders import write_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_docs_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(1_000, 60)
QUOTE = generate_text(1_001, 30)
CLEAN_DOCS = {
    doc_id: f"{generate_text(doc_id, 70)}\n\n{generate_text(doc_id + 1_000, 70)}"
    for doc_id in range(2_000, 2_060)
}
CLEAN_DOCS |= {
    1: generate_text(1, 200),
    2: f"{generate_text(2, 90)} {PASSAGE}",
    3: generate_text(3, 80_000),
    None: generate_text(4, 90),
}
UNKNOWN_LANGUAGE_DOCS = {
    10: None,
    11: "",
    12: "123 !!!",
    13: generate_text(13, 90, "λα μο νι σε κυ".split()),
}
DUPLICATE_DOCS = {20: CLEAN_DOCS[1], 21: apply_random_edits(CLEAN_DOCS[1], 0, 3)}
REPEATED_PASSAGE_DOCS = {
    30: f"{generate_text(30, 40)}\n{PASSAGE} {generate_text(31, 40)}",
    31: PASSAGE,
}
CONTAMINATED_DOCS = {40: f"{generate_text(40, 90)} {QUOTE.upper()}"}


def write_tables(docs_df, folder) -> str:
    docs_df.write.parquet(str(folder / "documents.parquet"))
    write_parquet(
        folder / "benchmark.parquet", [(1, QUOTE)], "item_id BIGINT, text STRING"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list]:
    folder = tmp_path_factory.mktemp("pipeline")
    texts = (
        CLEAN_DOCS
        | UNKNOWN_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    rows = [
        (
            doc_id,
            text,
            None if doc_id in UNKNOWN_LANGUAGE_DOCS else "xx",
            ["a", "b", None][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts.items()
    ]
    tables_dir = write_tables(
        with_conflicting_columns(make_docs_df(spark, rows + rows[:2])), folder
    )
    corpus_pipeline.run(spark, tables_dir, str(folder / "out"))
    stage_outputs = {
        name: spark.read.parquet(str(folder / "out" / name)).collect()
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "documents": spark.read.parquet(f"{tables_dir}/documents.parquet").collect(),
        **stage_outputs,
    }


def test_each_filter_affects_only_its_target_rows(outputs):
    stage_rows = list(outputs.values())
    for before, after, target_docs in zip(
        stage_rows,
        stage_rows[1:],
        (
            UNKNOWN_LANGUAGE_DOCS,
            DUPLICATE_DOCS,
            REPEATED_PASSAGE_DOCS,
            CONTAMINATED_DOCS,
        ),
    ):
        assert {row.doc_id for row in set(before) - set(after)} == set(target_docs)
        assert after[0].asDict().keys() == before[0].asDict().keys()
    assert len(outputs["decontamination"]) == len(CLEAN_DOCS) + 1


def test_substring_dedup_removes_repeated_passage_and_updates_n_chars(outputs):
    (row,) = set(outputs["substring_dedup"]) - set(outputs["near_dedup"])
    expected_text = f"{generate_text(30, 40)}\n{generate_text(31, 40)}"
    assert (row.doc_id, row.text, row.n_chars) == (
        30,
        expected_text,
        len(expected_text),
    )


def test_source_mixing_samples_only_retained_docs_and_preserves_word_count(outputs):
    retained_texts = {row.doc_id: row.text for row in outputs["decontamination"]}
    mixed_rows = outputs["source_mixing"]
    assert (
        all(row.text == retained_texts[row.doc_id] for row in mixed_rows)
        and max(row.epoch for row in mixed_rows) == 2
    )
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        sum(len(text.split()) for text in retained_texts.values()), abs=2
    )


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(make_docs_df(spark, []), tmp_path)
    )
    assert result_df.collect() == [] and result_df.columns[:5] == [
        field.split()[0] for field in DOCUMENTS_SCHEMA.split(",")
    ]


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = make_docs_df(spark, [(1, "é"), (2, "42"), (3, None)])
    assert [
        row.doc_id for row in corpus_pipeline.language_id(spark, docs_df, "").collect()
    ] == [1]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("near_dedup", [None, 1, 2, 3, 3, 4]),
        ("substring_dedup", [None, 1, 2, 3, 3, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 3, 4]),
        ("source_mixing", [None, 3, 3, 3, 4]),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, kept
):
    rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (3, "same id"),
        (None, "no id"),
        (4, generate_text(4, 80_000)),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_tables(docs_df, tmp_path)
    )
    assert result_df.columns == docs_df.columns
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == kept
