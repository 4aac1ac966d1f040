"""Queries that run each corpus operator with production settings on a directory of ``NAME.parquet`` tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.llm.curriculum import plan_curriculum, round_robin_scheduler
from growthframe.llm.decontamination import find_contamination
from growthframe.llm.html_text import extract_main_text
from growthframe.llm.language import fit_language_model, identify_language
from growthframe.llm.lattice import LatticeHash, near_duplicate_vectors
from growthframe.llm.near_duplicates import MinHash, near_duplicates
from growthframe.llm.quality import (
    extract_text_features,
    fit_quality_model,
    score_quality,
)
from growthframe.llm.repeats import remove_repeats
from growthframe.llm.token_counts import count_tokens
from growthframe.llm.warc_reader import read_archives
from growthframe.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from growthframe.runtime import resolve_output_folder
from growthframe.sources.tables import read_table, read_tables

CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.3
# All sources start with equal weight. A third decay to zero and a third double, giving mean weights of 1, 2 and 3.
SCHEDULES = ((2, 0), (2, 2), (2, 4))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        window=13,
        single_spaces=True,
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(threshold=0.85)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "distance", "rejected"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a count and digest of the matching items."""
    return find_contamination(
        *read_tables(spark, sf_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), LatticeHash(threshold=0.95)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words the curriculum samples from each document, ordered by first position in training."""
    plan = plan_curriculum(
        read_table(spark, sf_dir, "documents"), round_robin_scheduler(SCHEDULES)
    )
    n_sampled_words = F.aggregate(
        "draws.taken", F.lit(0).cast("long"), lambda acc, x: acc + x
    ).alias("taken")
    first_position = F.array_min("draws.position").alias("first_position")
    mix = plan.select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        first_position,
    )
    return mix.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality using a model trained without negative labels and with one of five folds held out."""
    (docs, labels), held_out = read_tables(
        spark, sf_dir, "documents", "labels"
    ), _in_fold(0, 5)
    features_df = extract_text_features(docs)
    model = fit_quality_model(
        features_df.filter(~held_out),
        labels.filter(~held_out & (F.col("quality") == 1)),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(features_df, model).select(
        "doc_id", held_out, "score", predicted
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to the new directory ``target``, then read back and list the records."""
    output_dir = resolve_output_folder(spark, target)
    write_archives(read_table(spark, sf_dir, "pages"), output_dir, datetime.now(UTC))
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("long")
    n_bytes = F.when(F.col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )
    return read_archives(spark, output_dir).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        n_bytes.alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )
