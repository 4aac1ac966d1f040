"""Five-stage pipeline that transforms raw documents into a training stream.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages but the last preserve the ``documents`` schema. Every stage passes through extra
columns of any name, reads texts without truncation, and returns an empty DataFrame for empty input.

    python corpus_pipeline.py TABLES TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.llm.curriculum import (
    plan_curriculum,
    round_robin_scheduler,
    build_training_stream,
)
from growthframe.llm.decontamination import drop_contaminated
from growthframe.llm.language import fit_language_model
from growthframe.llm.near_duplicates import MinHash, drop_near_duplicates
from growthframe.llm.queries import SCHEDULES
from growthframe.llm.repeats import remove_repeats
from growthframe.llm.rows import pack_row
from growthframe.runtime import resolve_output_folder
from growthframe.session import start_session
from growthframe.sources.filesystem import escape_glob
from growthframe.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Texts that are null, empty or contain no letters are also dropped. Rows are classified by text only, so a null or
    duplicate ``lang`` or id gets no special handling. If the corpus has no labels, only texts without letters are
    dropped.
    """
    model = fit_language_model(docs)
    return docs.filter(
        ~model.columns("text")["rejected"]
        if len(model.languages)
        else F.col("text").rlike(r"\p{L}")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters of documents linked by at least 80% similarity of their five-word shingles.

    Keeps the smallest id in each cluster, nulls last, and one copy of duplicate rows. Texts that are null or contain no
    words never match.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but their first document, and drop emptied documents.

    ``n_chars`` is recomputed for modified texts. Null or empty texts and rows with a null id are left unchanged. Rows
    with the same id are not deduplicated against each other.
    """
    deduped_df = remove_repeats(docs.select("doc_id", "text", pack_row()), window=50)
    is_modified = F.col("n_removed") > 0
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    rows = F.when(~is_modified, F.array("row")).when(
        F.col("n_removed") < F.col("n_words"), F.array(updated_row)
    )
    # A filter would be pushed below the projection, causing passage removal to be evaluated twice.
    return deduped_df.select(F.inline(rows))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Rows are evaluated by text only, regardless of id. Texts that are null or contain no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size and sort into training order, breaking ties by id.

    Adds or overwrites ``epoch``, ``taken`` and ``position``. A null source is treated as its own source, and duplicate
    rows are sampled independently. Texts that are null or contain no words are never sampled.
    """
    return build_training_stream(
        docs, plan_curriculum(docs, round_robin_scheduler(SCHEDULES))
    )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training stream.

    Each stage writes its output to a new directory under ``target``.
    """
    output_dir = resolve_output_folder(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(
            escape_glob(f"{output_dir}/{name}")
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training stream."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the output of each stage")
    arguments = parser.parse_args()
    stream = run(start_session("corpus"), arguments.tables, arguments.target)
    print(f"{stream.count()} documents in the training stream.")
