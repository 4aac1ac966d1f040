"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Hashable, Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.runtime import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "1234 ?!",
    "a\u00a0b\u2003c",
    "É é İ ß \U0001f30d",
]
EDGE_CASE_TEXTS += ["nul\0byte", "q" * 70_000]

# Names that collide with the operators' own columns, including case variants, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "id key row node root digest bucket tile size n_words n_hit matches items score position epoch taken kept claims "
    "count vector payload n_links n_tokens rejected lang_pred component_id target a.b N_Removed Contaminated"
).split()


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame. Rows may omit trailing columns."""
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("in the way") for name in _CONFLICTING_COLUMNS})


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = tuple("ka ti mo ru se na lo vi pe du".split()),
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", *, lower: bool = False
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def make_ngrams(words: Sequence[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}
