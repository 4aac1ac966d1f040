"""Quality classifier trained without negative labels: non-negative positive-unlabelled learning (Kiryo et al., 2017).

Unlabelled web text is a mixture of high-quality (positive) and low-quality (negative) text. Given the fraction of
positives, the class *prior*, the loss on negatives can be estimated as the loss on unlabelled text minus the prior
times the loss on trusted text. A model can overfit the noise in this estimate and drive it below zero, so training
switches to gradient ascent whenever it is negative.

The prior is estimated from the same two datasets (Garg et al., 2021). An initial classifier separates trusted from
unlabelled text. Its high-scoring region contains only positives, so the ratio of unlabelled to trusted density there
equals the prior.

The prior and the risk are defined over the full unlabelled dataset. To avoid a full scan per step, training runs on a
sample, whose loss and gradient are corrected by the sampling error from the last full pass (Jordan et al., 2019).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.llm.arrays import run_ids_from_lengths, find_runs
from growthframe.llm.blocks import to_list_array, map_text_blocks
from growthframe.llm.rows import sample_ids
from growthframe.llm.words import LOWER_CASE, TokenizedTexts
from growthframe.runtime import materialize

TRAINING_STEPS = 400
CORRECTION_PASSES = 2
N_THRESHOLDS = 200
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4

# ASCII character classes whose ratios are features. Other ASCII characters and non-ASCII bytes form two more classes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:'\"()-",
    "!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) + (byte >= 128),
    )
    for byte in range(256)
)
N_FEATURES = _N_CHAR_CLASSES + 9

# Takes a matrix and returns a vector of means over its rows.
MeanFunction = Callable[[np.ndarray], np.ndarray]


def _ngram_repetition_ratios(
    words: TokenizedTexts, ngram_size: int
) -> list[np.ndarray]:
    """Return each text's repeat counts for all n-grams and for its most frequent n-gram, divided by its word count."""
    text_idx, _, hashes = words.windows(ngram_size)
    starts, counts = find_runs(
        np.sort(text_idx.view(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    )
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, text_idx[starts], counts - 1)
    total_repeats = np.bincount(text_idx[starts], counts - 1, len(max_repeats))
    n_words = np.maximum(words.counts, 1)
    return [total_repeats / n_words, max_repeats / n_words]


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text: character class ratios, word lengths, n-gram repetition and text length."""
    n_bytes = np.array([len(text) for text in texts])
    bin_ids = run_ids_from_lengths(n_bytes) * _N_CHAR_CLASSES + np.frombuffer(
        b"".join(texts).translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    char_ratios = (
        np.bincount(bin_ids, minlength=len(texts) * _N_CHAR_CLASSES).reshape(
            -1, _N_CHAR_CLASSES
        )
        / np.maximum(n_bytes, 1)[:, None]
    )
    words = TokenizedTexts(texts, LOWER_CASE)
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    short_ratio, long_ratio = (
        words.sum_by_text(mask) / n_words for mask in (lengths <= 3, lengths > 20)
    )
    ratios = np.column_stack(
        [
            char_ratios,
            short_ratio,
            long_ratio,
            *_ngram_repetition_ratios(words, 1),
            *_ngram_repetition_ratios(words, 3),
            1 / n_words,
        ]
    )
    return np.column_stack(
        [
            np.sqrt(ratios),
            np.log1p(words.sum_by_text(lengths) / n_words),
            np.log(n_words),
        ]
    )


def extract_text_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize each row's id and text ``features``, so fitting and scoring share a single scan of the corpus.

    Texts are never truncated, null texts are treated as empty, and other columns are ignored.
    """

    def compute_features(block: list[bytes]) -> list[pa.Array]:
        return [
            to_list_array(text_features(block).ravel(), np.full(len(block), N_FEATURES))
        ]

    return materialize(
        docs.select(
            id_col,
            *map_text_blocks(
                compute_features, "features array<double>", text_col
            ).values(),
        )
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_FEATURES)


@dataclass(frozen=True, eq=False)
class Unlabelled:
    """An unlabelled dataset of ``n_rows`` rows, with a local ``sample`` and ``over_all`` to compute global means."""

    sample: np.ndarray
    n_rows: int
    over_all: Callable[[MeanFunction], np.ndarray]

    def map(self, transform: Callable[[np.ndarray], np.ndarray]) -> "Unlabelled":
        def compute_transformed_means(means: MeanFunction) -> np.ndarray:
            return self.over_all(lambda rows: means(transform(rows)))

        return Unlabelled(
            transform(self.sample), self.n_rows, compute_transformed_means
        )


def _compute_global_means(described: DataFrame, means: MeanFunction) -> np.ndarray:
    def compute_batch_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "means": [means(_to_feature_matrix(batch["features"]))],
                    "n_rows": [len(batch)],
                }
            )

    batch_means = described.select("features").mapInArrow(
        compute_batch_means, "means array<double>, n_rows long"
    )
    global_means = (
        batch_means.select("n_rows", F.posexplode("means"))
        .groupBy("pos")
        .agg(F.expr("sum(col * n_rows) / sum(n_rows)"))
    )
    # Partial sums merge in nondeterministic order. Round off the floating-point noise so the model is reproducible.
    return np.round([mean for _, mean in sorted(global_means.collect())], 7)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Build an intercept plus upper and lower hinge terms per feature, as either extreme can indicate low quality."""
    z_scores = (features - centre) / scale
    return np.column_stack(
        [
            np.ones(len(features)),
            np.maximum(z_scores - 1, 0),
            np.maximum(-z_scores - 1, 0),
        ]
    )


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam with linear learning rate decay. Feature weights are capped at zero, so outliers only lower a score."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: Unlabelled) -> float:
    """Estimate the fraction of positives in unlabelled data, fitting on half of each sample and holding out all else."""
    positive_train = positive[0::2]
    unlabelled_train = unlabelled.sample[0::2]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(unlabelled_train @ weights) @ unlabelled_train / len(
            unlabelled_train
        ) - _sigmoid(-(positive_train @ weights)) @ positive_train / len(positive_train)

    weights = _minimise_with_adam(compute_gradient, positive.shape[1])
    positive_holdout = positive[min(1, len(positive) - 1) :: 2]
    thresholds = (
        np.quantile(positive_holdout @ weights, np.arange(N_THRESHOLDS) / N_THRESHOLDS)
        - 1e-9
    )

    def compute_pass_rates(rows: np.ndarray) -> np.ndarray:
        return ((rows @ weights)[:, None] > thresholds).mean(axis=0)

    n_above = unlabelled.over_all(
        compute_pass_rates
    ) * unlabelled.n_rows - compute_pass_rates(unlabelled_train) * len(unlabelled_train)
    n_unlabelled_holdout = max(unlabelled.n_rows - len(unlabelled_train), 1)
    positive_rates = compute_pass_rates(positive_holdout)
    unlabelled_rates = n_above / n_unlabelled_holdout
    # Pick the threshold with the lowest upper confidence bound: low enough to retain many rows, high enough to exclude
    # negatives.
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * size))
        for size in (len(positive_holdout), n_unlabelled_holdout)
    )
    best_idx = np.argmin((unlabelled_rates + error_bound) / positive_rates)
    return float(
        np.clip(unlabelled_rates[best_idx] / positive_rates[best_idx], 0.01, 0.99)
    )


def _negative_class_loss_and_gradient(
    rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the mean logistic loss with all ``rows`` labelled negative, followed by its gradient."""
    margins = rows @ weights
    return np.append(
        np.logaddexp(0, margins).mean(), _sigmoid(margins) @ rows / len(rows)
    )


def minimise_risk(
    positive: np.ndarray, unlabelled: Unlabelled, prior: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative unbiased risk, using logistic loss so scores are probabilities."""

    def compute_gradient(
        weights: np.ndarray, reference_weights: np.ndarray, error: np.ndarray
    ) -> np.ndarray:
        negative_terms = (
            _negative_class_loss_and_gradient(unlabelled.sample, weights)
            - error
            - prior * _negative_class_loss_and_gradient(positive, weights)
        )
        risk = negative_terms[0] - error[1:] @ (weights - reference_weights)
        grad = negative_terms[1:]
        return (
            -grad
            if risk < 0
            else grad
            - prior * _sigmoid(-(positive @ weights)) @ positive / len(positive)
        )

    n_weights = positive.shape[1]
    fitted_weights = _minimise_with_adam(
        partial(
            compute_gradient,
            reference_weights=np.zeros(n_weights),
            error=np.zeros(n_weights + 1),
        ),
        n_weights,
    )
    for _ in range(CORRECTION_PASSES):
        loss_fn = partial(_negative_class_loss_and_gradient, weights=fitted_weights)
        error = loss_fn(unlabelled.sample) - unlabelled.over_all(loss_fn)
        fitted_weights = _minimise_with_adam(
            partial(compute_gradient, reference_weights=fitted_weights, error=error),
            n_weights,
        )
    return fitted_weights


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model over ``text_features``, with the class ``prior`` used to fit it."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _build_design_matrix(features, self.centre, self.scale) @ self.weights
        )

    @classmethod
    def fit(
        cls, positive: np.ndarray, unlabelled: Unlabelled, prior: float | None = None
    ) -> "QualityModel":
        if not len(positive):
            return cls(
                np.zeros(N_FEATURES),
                np.ones(N_FEATURES),
                np.zeros(2 * N_FEATURES + 1),
                0.5,
            )
        mean, mean_square = np.split(
            unlabelled.over_all(lambda rows: np.hstack([rows, rows**2]).mean(axis=0)), 2
        )
        centre = positive.mean(axis=0)
        scale = np.sqrt(np.maximum(mean_square - mean**2, 0)) + 0.01
        to_design_matrix = partial(_build_design_matrix, centre=centre, scale=scale)
        positive = to_design_matrix(positive)
        unlabelled = unlabelled.map(to_design_matrix)
        prior = estimate_prior(positive, unlabelled) if prior is None else prior
        return cls(centre, scale, minimise_risk(positive, unlabelled, prior), prior)


def fit_quality_model(
    described: DataFrame,
    trusted: DataFrame,
    sample_size: int = 20_000,
    prior: float | None = None,
    id_col: str = "doc_id",
) -> QualityModel:
    """Fit a model on ``extract_text_features`` output, using all rows as unlabelled and ``trusted`` ids as positives.

    The positive and unlabelled samples each have at most ``sample_size`` rows. Both are sampled by id hash, so rows
    with a null id are only ever unlabelled, and rows with the same id count as one positive. ``prior`` is estimated if
    omitted. If there are no trusted documents, every text scores 0.5.
    """
    features_df = described.select(F.col(id_col).alias("id"), "features")
    trusted_ids = trusted.select(F.col(id_col).alias("id")).join(
        features_df, "id", "left_semi"
    )
    positive_ids = sample_ids(trusted_ids, sample_size, seed=1).withColumn(
        "is_trusted", F.lit(True)
    )
    sampled_ids = positive_ids.union(
        sample_ids(features_df, sample_size, seed=2).withColumn(
            "is_trusted", F.lit(False)
        )
    )
    sample_df = (
        features_df.join(F.broadcast(sampled_ids), "id")
        .groupBy("id", "is_trusted")
        .agg(F.min("features").alias("features"))
    )
    sample = sample_df.toArrow().sort_by("id")
    features = _to_feature_matrix(sample["features"].combine_chunks())
    is_trusted = sample["is_trusted"].to_numpy()
    unlabelled = Unlabelled(
        features[~is_trusted],
        features_df.count(),
        partial(_compute_global_means, features_df),
    )
    return QualityModel.fit(features[is_trusted], unlabelled, prior)


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the ``features`` from ``extract_text_features`` with ``score``, the probability of the trusted class.

    Each row is scored independently on its full text, without a shuffle, so identical texts get identical scores. Null
    texts are scored as empty, ids may be null or duplicated, and empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_feature_matrix(features)))

    return described.withColumn("score", score("features")).drop("features")
