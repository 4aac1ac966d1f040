"""Language identification using a nearest-centroid classifier.

Each text is represented as a normalized TF-IDF vector of the hashed character bigrams and trigrams of its lowercased
words. Spherical k-means fits several centroids per language, so one label can cover different scripts or styles.

Texts far from every centroid are rejected. Short texts always have low cosine similarity: with n distinct n-grams, it
is bounded by the norm of the centroid's n largest weights. Distance is therefore defined as ``1 - cosine / bound``,
which is comparable across text lengths. Because a single rare word is weak evidence of an unknown language, the
acceptance radius also widens as the number of n-grams decreases.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.llm.arrays import offsets, run_ids_from_lengths
from growthframe.llm.blocks import to_list_array, map_text_blocks
from growthframe.llm.rows import sample_ids
from growthframe.llm.scratch import scratch_tables
from growthframe.llm.words import SPACE

UNDETERMINED = "und"
FEATURE_BITS = 14
N_FEATURES = 1 << FEATURE_BITS
# Limits the size of the sampled ids and the centroids, both of which are sent to every task.
MAX_LANGUAGES = 500
KMEANS_STEPS = 10
# A text with this many distinct n-grams (about one word) needs half the normalized similarity required of a long text.
EVIDENCE_HALF_SATURATION = 16

_BLOCK_LIMITS = {"max_bytes": 1 << 18, "max_rows": 64}
_PREDICTION_SCHEMA = "lang_pred string, score double, distance double, rejected boolean"


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables for the Unicode planes that contain letters.

    The lowercase table maps everything except letters and marks to a space.
    """
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(0x40000)]
    )
    lower = np.array(
        [ord(chr(code_point).lower()[0]) for code_point in range(0x40000)], np.uint32
    )
    return (
        np.where((categories == "L") | (categories == "M"), lower, np.uint32(SPACE)),
        categories == "L",
    )


def ngram_counts(texts: list[bytes]) -> np.ndarray:
    """Return one row of hashed n-gram counts per text. Texts with no letters get an all-zero row."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), np.uint32)
    folded, is_letter = (
        table.take(code_points, mode="clip") for table in _build_char_tables()
    )
    row = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << np.uint32(FEATURE_BITS), lengths
    )
    bigrams = (folded[:-2] * np.uint32(0x9E3779B1) ^ folded[1:-1]) * np.uint32(
        0x85EBCA6B
    )
    trigrams = (bigrams ^ folded[2:]) * np.uint32(0xC2B2AE35)
    in_word = folded != SPACE
    shift = np.uint32(32 - FEATURE_BITS)
    indices = [
        (row | bigrams >> shift)[in_word[:-2] | in_word[1:-1]],
        (row | trigrams >> shift)[in_word[1:-1]],
    ]
    counts = np.bincount(
        np.concatenate(indices), minlength=len(texts) * N_FEATURES
    ).reshape(len(texts), N_FEATURES)
    counts[~np.logical_or.reduceat(is_letter, offsets(lengths)[:-1])] = 0
    return counts.astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-30)[:, None]
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _bounds(centroids: np.ndarray) -> np.ndarray:
    """Return cosine upper bounds: ``[c, n - 1]`` is the bound between centroid c and any vector with n features."""
    return np.sqrt(np.cumsum(np.sort(centroids)[:, ::-1] ** 2, axis=1))


def _spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids with k-means++ initialization. Return fewer than ``n_clusters`` if the vectors are too similar."""
    rng = np.random.default_rng(0)
    centroids = vectors[:1]
    for _ in range(n_clusters - 1):
        distances = np.maximum(
            1 - (vectors @ centroids.T).max(axis=1).astype(np.float64), 1e-12
        )
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=distances / distances.sum())],
            ]
        )
    for _ in range(KMEANS_STEPS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalize(
            (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        )
    return centroids


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier: per-feature ``idf`` weights and ``centroids``, each with a language and acceptance radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    @cached_property
    def _bounds(self) -> np.ndarray:
        return _bounds(self.centroids)

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        if not len(self.centroids):
            return tuple(
                np.full(len(texts), value) for value in (UNDETERMINED, 0.0, 1.0, True)
            )
        counts = ngram_counts(texts)
        n_features = np.count_nonzero(counts > 0, axis=1)
        cosines = _tf_idf(counts, self.idf) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).astype(np.float64).clip(0, 1)
        distance = (1 - score / self._bounds[nearest, n_features - 1]).clip(0, 1)
        language = np.where(n_features > 0, self.languages[nearest], UNDETERMINED)
        radius = 1 - (1 - self.radii[nearest]) * n_features / (
            n_features + EVIDENCE_HALF_SATURATION
        )
        return language, score, distance, distance >= radius

    def columns(self, text: Column | str) -> dict[str, Column]:
        """Return the prediction columns added by ``identify_language``, keyed by name."""
        return map_text_blocks(self.predict, _PREDICTION_SCHEMA, text, **_BLOCK_LIMITS)


def _sparse_counts(texts: list[bytes]) -> list[pa.Array]:
    counts = ngram_counts(texts)
    row, feature = np.nonzero(counts > 0)
    lengths = np.bincount(row, minlength=len(texts))
    return [
        to_list_array(feature.astype(np.int32), lengths),
        to_list_array(counts[row, feature], lengths),
    ]


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, n_centroids: int, strictness: float
) -> pa.Table:
    """Fit each language's centroids and acceptance radius, using one task per language."""

    def fit_language(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        features = group["features"].combine_chunks()
        values = group["counts"].combine_chunks()
        lengths = features.value_lengths().to_numpy()
        counts = np.zeros((len(group), N_FEATURES), np.float32)
        counts[run_ids_from_lengths(lengths), features.flatten().to_numpy()] = (
            values.flatten().to_numpy()
        )
        vectors = _tf_idf(counts, idf)
        centroids = _spherical_kmeans(vectors, n_centroids)
        cosines = vectors @ centroids.T
        similarities = (
            cosines.max(axis=1)
            / _bounds(centroids)[cosines.argmax(axis=1), lengths - 1]
        )
        lang_fields = {
            "lang": group["lang"][0].as_py(),
            "radius": 1 - strictness * float(np.median(similarities)),
        }
        records = [
            {**lang_fields, "number": i, "centroid": centroid}
            for i, centroid in enumerate(centroids)
        ]
        return pa.Table.from_pylist(records)

    schema = "lang string, radius double, number long, centroid array<float>"
    centroid_table = sample.groupBy("lang").applyInArrow(fit_language, schema).toArrow()
    return centroid_table.sort_by([("lang", "ascending"), ("number", "ascending")])


def fit_language_model(
    train_df: DataFrame,
    texts_per_language: int = 1_000,
    n_centroids: int = 4,
    strictness: float = 0.35,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``texts_per_language`` full texts per language, sampled by a hash of their ids.

    Each language's acceptance threshold is ``strictness`` times the median normalized similarity of its training texts.
    Rows with a null id, text or language are ignored, as are texts with no letters. Rows are deduplicated by id and
    language. If no rows remain, the model has no languages.
    """
    df = train_df.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).alias("lang"),
        F.col(text_col).alias("text"),
    )
    df = df.dropna()
    with scratch_tables(train_df.sparkSession, "language") as store:
        ids = store(sample_ids(df, texts_per_language, ["lang"]))
        if ids.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"{lang_col} has more than {MAX_LANGUAGES} values; is it a column of languages?"
            )
        texts = (
            df.join(F.broadcast(ids), ["lang", "id"])
            .groupBy("lang", "id")
            .agg(F.min("text").alias("text"))
        )
        counts = map_text_blocks(
            _sparse_counts,
            "features array<int>, counts array<float>",
            "text",
            **_BLOCK_LIMITS,
        )
        sample = store(texts.select("lang", "id", *counts.values())).filter(
            "size(features) > 0"
        )

        feature_counts = (
            sample.select(F.explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_freq = np.bincount(
            feature_counts["feature"].to_numpy(),
            feature_counts["count"].to_numpy(),
            N_FEATURES,
        )
        idf = (1 + np.log((1 + sample.count()) / (1 + doc_freq))).astype(np.float32)
        centroid_table = _fit_centroids(sample, idf, n_centroids, strictness)
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    return LanguageModel(
        idf,
        centroids,
        centroid_table["lang"].to_numpy(),
        centroid_table["radius"].to_numpy(),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score``, the ``distance`` and a distance-based ``rejected`` flag.

    Rejected texts are still assigned their nearest language, with ties broken alphabetically. Null texts and texts with
    no letters get ``und`` and a score of 0 and are rejected, as are all texts if the model has no languages. Each row
    is classified independently on its full text, without a shuffle; empty input yields empty output. Other columns are
    preserved unless an added column has the same name.
    """
    return docs.withColumns(model.columns(text_col))
