"""One-week-ahead models trained across all entities and evaluated on the held-out last week.

Each example is an entity at a forecast *origin*: its features come from the three weeks up to that day, and its label
from the following week. Test examples have their origin at the cutoff, one week before the latest day. Training origins
step back from the cutoff in whole weeks, as far as the first week of the history. Training therefore covers every week
that ends by the cutoff and uses no later data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.functions.ratios import safe_divide
from growthframe.operators.calendar import Calendar
from growthframe.operators.ordering import with_preceding_sum
from growthframe.operators.rollup import drop_null_keys, build_history_arrays
from growthframe.operators.series import DAYS_PER_WEEK
from growthframe.runtime import materialize

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 3 * DAYS_PER_WEEK


@dataclass(frozen=True)
class Backtest:
    """A model's predictions and scores for the held-out week. Undefined scores are ``None``."""

    predictions: DataFrame
    scores: dict[str, float | None]


def _log_count(count: Column) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def _bounded_log_ratio(current: Column, previous: Column, scale: float = 0.3) -> Column:
    """Return a log ratio bounded to [-1, 1] with tanh, so that a single outlier cannot dominate."""
    return F.tanh((_log_count(current) - _log_count(previous)) / scale)


def _slice_median(values: Column, start: int, length: int) -> Column:
    return F.sort_array(F.slice(values, start + 1, length))[length // 2]


def _slice_mean(values: Column, start: int, length: int) -> Column:
    return (
        F.aggregate(
            F.slice(values, start + 1, length), F.lit(0.0), lambda acc, x: acc + x
        )
        / length
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Replace ``recent`` (the totals up to the origin, newest first) with the ``features`` struct used by the models.

    Medians and same-weekday changes give a trend that is robust to typos and backlog spikes. The other features
    indicate how much the last week is affected by such reporting artefacts.
    """
    totals = F.col("recent")
    increases = F.col("increases")
    measures = {
        **{
            f"week_{lag}": totals[lag * DAYS_PER_WEEK]
            - totals[(lag + 1) * DAYS_PER_WEEK]
            for lag in range(3)
        },
        "typical": DAYS_PER_WEEK * _slice_median(increases, 0, DAYS_PER_WEEK),
        "typical_before": DAYS_PER_WEEK
        * _slice_median(increases, DAYS_PER_WEEK, DAYS_PER_WEEK),
        "usual_total": _slice_median(totals, 1, 3),
        "flat_days": F.array_position(
            F.transform(increases, lambda increase: ~increase.eqNullSafe(0)), True
        )
        - 1,
        "by_weekday": F.zip_with(
            increases,
            F.slice(increases, DAYS_PER_WEEK + 1, 2 * DAYS_PER_WEEK),
            lambda curr, prev: _bounded_log_ratio(curr, prev, 0.5),
        ),
    }
    (
        week,
        week_before,
        earliest_week,
        typical,
        typical_before,
        median_total,
        flat_days,
        by_weekday,
    ) = map(F.col, measures)
    level = totals[0]
    last_week_increases = F.slice(increases, 1, DAYS_PER_WEEK)
    dip = F.greatest(median_total - level, F.lit(0))
    counts = {
        "level": level,
        "week": week,
        "week_before": week_before,
        "earliest_week": earliest_week,
        "last_three_days": (level - totals[3]) * (DAYS_PER_WEEK / 3),
        "typical_week": typical,
        "typical_week_before": typical_before,
        "largest_day": F.array_max(last_week_increases),
        "dip": dip,
        "rebound": typical + dip,
    }
    features = {
        **{name: _log_count(count) for name, count in counts.items()},
        "trend": _bounded_log_ratio(week, week_before),
        "trend_before": _bounded_log_ratio(week_before, earliest_week),
        "typical_trend": _bounded_log_ratio(typical, typical_before),
        "above_typical": _bounded_log_ratio(week, typical),
        "latest_weekdays": _slice_mean(by_weekday, 0, 3),
        "earlier_weekdays": _slice_mean(by_weekday, 3, 4),
        "weekdays_before": _slice_mean(by_weekday, DAYS_PER_WEEK, DAYS_PER_WEEK),
        "spike": F.when(level > 5 * (median_total + 1), _log_count(week)).otherwise(0),
        "fell": week < 0,
        "unchanged": week == 0,
        "moving_days": F.size(F.array_remove(last_week_increases, 0)),
        "backlog": F.least(flat_days, F.lit(DAYS_PER_WEEK)) * _log_count(week_before),
        "dormant": flat_days >= 2 * DAYS_PER_WEEK,
    }
    feature_struct = F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )
    return (
        examples.withColumn(
            "increases",
            F.zip_with(totals, F.slice(totals, 2, LOOKBACK_DAYS), lambda a, b: a - b),
        )
        .withColumns(measures)
        .select(*examples.drop("recent").columns, feature_struct.alias("features"))
    )


def _build_examples(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row of ``features`` per entity and origin, requiring data at the origin and one week either side."""
    calendar = Calendar.of(panel)
    positions = F.col("positions")
    origin = F.col("origin")
    filled = F.col("filled")
    cutoff = len(calendar.days) - 1 - DAYS_PER_WEEK

    def forward_fill(value: Column, index: Column) -> Column:
        end = F.coalesce(F.get(positions, index + 1), F.lit(len(calendar.days)))
        return F.array_repeat(value, end - positions[index])

    def total_at(offset: int) -> Column:
        return filled[origin + LOOKBACK_DAYS + offset]

    # One total per calendar position: zero-padded before the entity's first row and forward-filled across gaps.
    zero_padding = F.array_repeat(F.lit(0).cast("bigint"), positions[0] + LOOKBACK_DAYS)
    origins = F.filter(
        F.sequence(F.lit(max(cutoff, 0)), F.lit(0), F.lit(-DAYS_PER_WEEK)),
        lambda pos: F.forall(
            F.array(pos - DAYS_PER_WEEK, pos, pos + DAYS_PER_WEEK),
            lambda required: F.array_contains(positions, required),
        ),
    )
    examples = (
        build_history_arrays(drop_null_keys(panel, keys), keys)
        .withColumn("positions", F.transform("day", calendar.position))
        .withColumn(
            "filled",
            F.concat(zero_padding, F.flatten(F.transform("confirmed", forward_fill))),
        )
        .select(*keys, "filled", F.explode(origins).alias("origin"))
        .select(
            *keys,
            (origin == cutoff).alias("held_out"),
            (total_at(0) - total_at(-DAYS_PER_WEEK)).alias("last_week"),
            (total_at(DAYS_PER_WEEK) - total_at(0)).alias("next_week"),
            F.reverse(F.slice(filled, origin + 1, LOOKBACK_DAYS + 1)).alias("recent"),
        )
    )
    return materialize(_with_features(examples))


def _fit_glm(examples: DataFrame, label: Column, family: str) -> Column | None:
    """Fit a GLM and return its linear predictor, or ``None`` if the label or all features lack variance."""
    train_df = examples.filter(~F.col("held_out")).select(
        "features.*", label.cast("double").alias("label")
    )
    has_variance = train_df.selectExpr(
        *(f"min({name}) < max({name}) AS {name}" for name in train_df.columns)
    ).first()
    feature_cols = [
        name for name in train_df.columns if name != "label" and has_variance[name]
    ]
    if not feature_cols or not has_variance["label"]:
        return None
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-3).fit(
        assembled_df
    )
    # Partial sums merge in a non-deterministic order, so round the coefficients to keep predictions reproducible.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    return intercept + F.expr(
        " + ".join(
            f"features.{name} * {weight}D"
            for name, weight in zip(feature_cols, weights)
        )
    )


def forecast_weekly_cases(panel: DataFrame, keys: Sequence[str]) -> Backtest:
    """Forecast next week's new cases by regression on log counts, repeating last week if there is no training data.

    The scores are the root mean squared logarithmic errors (RMSLE) of the model and of that naive baseline.
    """
    examples = _build_examples(panel, keys)
    last_week, next_week = (
        F.greatest(name, F.lit(0)) for name in ("last_week", "next_week")
    )
    predictor = _fit_glm(examples, F.log1p(next_week), "gaussian")
    forecast = (
        last_week.cast("double")
        if predictor is None
        else F.expm1(F.greatest(predictor, F.lit(0.0)))
    )
    predictions = examples.filter("held_out").select(
        *keys,
        last_week.alias("last_week"),
        next_week.alias("actual"),
        forecast.alias("forecast"),
    )
    errors = [
        F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual")) ** 2)).alias(name)
        for name, prediction_col in (
            ("model_error", "forecast"),
            ("baseline_error", "last_week"),
        )
    ]
    return _build_backtest_result(
        "Weekly forecast", predictions, predictions.select(*errors).first().asDict()
    )


def predict_acceleration(panel: DataFrame, keys: Sequence[str]) -> Backtest:
    """Use logistic regression to predict the probability that next week has more new cases than last week."""
    examples = _build_examples(panel, keys)
    accelerated = F.col("next_week") > F.col("last_week")
    predictor = _fit_glm(examples, accelerated, "binomial")
    probability = F.lit(0.5) if predictor is None else 1 / (1 + F.exp(-predictor))
    predictions = examples.filter("held_out").select(
        *keys,
        "last_week",
        accelerated.alias("accelerated"),
        probability.alias("probability"),
    )
    auc = area_under_roc(predictions, "probability", "accelerated")
    return _build_backtest_result(
        "Acceleration warning", predictions, {"area_under_roc": auc}
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return ``None`` unless both classes are present."""
    positives = F.col("n_true").cast("double")
    negatives = F.col("n_false")
    counts = df.groupBy(score_col).agg(
        F.count_if(label_col).alias("n_true"),
        F.count_if(~F.col(label_col)).alias("n_false"),
    )
    u_statistic = F.sum(positives * (F.col("false_below") + negatives / 2))
    cumulative_counts = with_preceding_sum(
        counts, [], [score_col], negatives, "false_below"
    )
    return cumulative_counts.select(
        safe_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]


def _build_backtest_result(
    model_name: str, predictions: DataFrame, scores: dict[str, float | None]
) -> Backtest:
    log.info("%s on the held-out week: %s", model_name, scores)
    return Backtest(predictions, scores)
