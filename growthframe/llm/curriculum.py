"""Source mixing with weights that vary over the course of training.

A source's *schedule* is a piecewise linear weight function with evenly spaced knots from the start of training to the
end. Its integral is the source's share of the word budget, and its cumulative integral is the source's cumulative
demand. Each source's documents are shuffled, concatenated and repeated across epochs. Inverting the demand gives each
document's scheduled time, and the total demand of all sources at that time is its position in the training stream.

Documents depend on their predecessors only through a prefix sum, so task size does not grow with the largest source.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.llm.blocks import map_text_blocks
from growthframe.llm.rows import row_key, unpack_row, pack_row
from growthframe.llm.words import TokenizedTexts
from growthframe.operators.joins import null_safe_join
from growthframe.operators.ordering import with_row_number, with_preceding_sum
from growthframe.runtime import materialize

# Adds a ``schedule`` column to (source, source_size) rows: two or more weights, with the same length for every source.
Scheduler = Callable[[DataFrame], DataFrame]


def round_robin_scheduler(schedules: Sequence[Sequence[float]]) -> Scheduler:
    """Return a scheduler that assigns ``schedules`` round-robin to sources in code point order, nulls last."""
    choices = [[float(weight) for weight in schedule] for schedule in schedules]

    def assign_schedules(sources: DataFrame) -> DataFrame:
        numbered_df = with_row_number(sources, [], [F.asc_nulls_last("source")], "turn")
        schedule = F.get(
            F.lit(choices), ((F.col("turn") - 1) % len(choices)).cast("int")
        )
        return numbered_df.withColumn("schedule", schedule).drop("turn")

    return assign_schedules


def _cumulative_integral(rates: Column) -> Column:
    """Compute the cumulative trapezoidal integral at each knot, assuming unit spacing between knots."""

    def integrate_to_knot(rate: Column, knot: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(rates, 1, knot + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum - (rates[0] + rate) / 2

    return F.transform(rates, integrate_to_knot)


def _find_preceding_knot(demand: Column, n_words: Column) -> Column:
    """Return the index of the last knot before the cumulative ``demand`` reaches ``n_words``."""
    return (
        F.least(F.size(F.filter(demand, lambda x: x < n_words)), F.size(demand) - 1) - 1
    )


def _time_to_reach_demand(
    rates: Column, demand: Column, knot: Column, n_words: Column
) -> Column:
    """Solve for the time after ``knot`` at which ``demand`` reaches ``n_words``.

    ``demand`` is the integral of ``rates``, so it is quadratic between knots.
    """
    rate = rates[knot]
    remaining = n_words - demand[knot]
    final_rate = F.sqrt(
        F.greatest(rate * rate + 2 * (rates[knot + 1] - rate) * remaining, F.lit(0.0))
    )
    return F.least(F.try_divide(2 * remaining, rate + final_rate), F.lit(1.0))


def _demand_at(rates: Column, demand: Column, knot: Column, time: Column) -> Column:
    return demand[knot] + time * (
        rates[knot] + time * (rates[knot + 1] - rates[knot]) / 2
    )


def _validate_schedules(sources: DataFrame) -> None:
    is_valid = F.forall(
        "schedule", lambda weight: (weight >= 0) & (weight < float("inf"))
    ) & (F.size("schedule") >= 2)
    same_length = F.min(F.size("schedule")) == F.max(F.size("schedule"))
    if (
        sources.agg(F.every(is_valid.eqNullSafe(True)) & same_length).first()[0]
        is False
    ):
        raise ValueError(
            "Every source needs a schedule of the same two or more finite, non-negative weights."
        )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources until no more hit their cap."""
    weight = F.element_at(_cumulative_integral(F.col("schedule")), -1)
    cap = max_epochs * F.col("source_size").cast("double")
    scale, n_capped = 0.0, -1
    while True:
        capped = (weight > 0) & (cap <= scale * weight)
        budget = share * F.sum("source_size") - F.zeroifnull(F.sum(F.when(capped, cap)))
        count, new_scale = sources.agg(
            F.count_if(capped), F.try_divide(budget, F.sum(F.when(~capped, weight)))
        ).first()
        if count <= n_capped or new_scale is None:
            break
        scale, n_capped = new_scale, count
    target = F.least(cap, scale * weight)
    rates = F.transform(
        "schedule", lambda x: F.zeroifnull(F.try_divide(x * target, weight))
    )
    rounded_target = F.least(F.round(target).cast("long"), F.floor(cap))
    allocated_df = sources.withColumns(
        {"target": target, "wanted": rounded_target, "rates": rates}
    )
    return allocated_df.withColumn("demand", _cumulative_integral(F.col("rates")))


def _total_demand(sources: DataFrame) -> tuple[Column, Column]:
    """Return the rates summed over all sources and their cumulative integral, as literal columns."""
    knots = sources.select(F.posexplode("rates")).groupBy("pos").sum("col").collect()
    rates = [rate for _, rate in sorted(knots)] or [0.0, 0.0]
    return F.lit(rates), F.lit(
        [
            sum(rates[: knot + 1]) - (rates[0] + rate) / 2
            for knot, rate in enumerate(rates)
        ]
    )


def _build_draws(total_rates: Column, total_demand: Column) -> Column:
    """Build the array of draws for a document of ``size`` words at word offset ``before`` in each source epoch."""
    rates = F.col("rates")
    demand = F.col("demand")
    remaining = F.col("wanted") - F.col("before")

    def create_draw(epoch: Column) -> Column:
        epoch_offset = epoch * F.col("source_size")
        n_words = F.least(F.col("size"), remaining - epoch_offset)
        midpoint = epoch_offset + F.col("before") + n_words / 2
        return F.struct(
            epoch.alias("epoch"), n_words.alias("taken"), midpoint.alias("middle")
        )

    def with_knot(draw: Column) -> Column:
        return draw.withField("knot", _find_preceding_knot(demand, draw["middle"]))

    def with_time(draw: Column) -> Column:
        return draw.withField(
            "time", _time_to_reach_demand(rates, demand, draw["knot"], draw["middle"])
        )

    def with_position(draw: Column) -> Column:
        position = F.round(
            _demand_at(total_rates, total_demand, draw["knot"], draw["time"]), 3
        )
        return F.struct(
            draw["epoch"].alias("epoch"),
            draw["taken"].alias("taken"),
            position.alias("position"),
        )

    is_sampled = (F.col("size") > 0) & (remaining > 0)
    epochs = F.when(
        is_sampled, F.sequence(F.lit(0), F.ceil(remaining / F.col("source_size")) - 1)
    ).otherwise(F.array())
    # Spark does not eliminate common subexpressions in array functions, so each step stores values the next one reuses.
    return reduce(
        F.transform, (create_draw, with_knot, with_time, with_position), epochs
    )


def plan_curriculum(
    docs: DataFrame,
    scheduler: Scheduler,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build a sampling plan with one row per input row.

    The output columns are ``key``, ``source``, ``size``, ``source_size``, the source's ``target``, and ``draws``. Sizes
    are counts of words delimited by ASCII whitespace. The word budget is ``share`` times the corpus size, with each
    source capped at ``max_epochs`` times its own size. A draw is one occurrence of a document in the training stream:
    its ``epoch``, the number of words ``taken`` and the ``position`` of its midpoint. Only a source's last draw can be
    truncated, so that the source meets its target word count exactly. The plan is deterministic for a given ``seed``.

    A null source is treated as its own source. Texts that are null or contain no words have size 0 and no draws. Rows
    with null or duplicate ids are treated as separate documents. Texts are counted in full regardless of length, extra
    columns are ignored, and empty input returns an empty DataFrame.
    """
    size = map_text_blocks(
        lambda texts: [TokenizedTexts(texts).counts], "size long", text_col
    )["size"]
    key = row_key(id_col, text_col, source_col)
    sizes = materialize(
        docs.select(key.alias("key"), F.col(source_col).alias("source"), size)
    )
    sources = materialize(
        scheduler(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    _validate_schedules(sources)
    sources = _with_targets(sources, share, max_epochs)
    draws = _build_draws(*_total_demand(sources)).alias("draws")
    offsets = with_preceding_sum(
        sizes,
        ["source"],
        [F.xxhash64("key", F.lit(seed)), "key"],
        F.col("size"),
        "before",
    )
    return null_safe_join(offsets, sources, ["source"]).select(
        "key", "source", "size", "source_size", "target", draws
    )


def build_training_stream(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Join ``docs`` to ``plan`` and return one row per draw, with ``epoch``, ``taken`` and ``position`` added.

    The output is range-partitioned and sorted by position, with ties broken by id, so the written files can be read in
    file name order. Texts are not truncated; consumers should read the first ``taken`` words. Rows are deduplicated on
    id, text and source before the join. Extra columns pass through unless an added column overwrites them.
    """
    key = row_key(id_col, text_col, source_col)
    deduped_df = docs.select(key.alias("key"), pack_row()).dropDuplicates(["key"])
    # A plain inline would make Spark evaluate the draws two more times to filter out empty arrays.
    draws = plan.select("key", F.inline_outer("draws")).dropna(subset="epoch")
    stream_df = draws.join(deduped_df, "key").orderBy("position", "key", "epoch")
    return unpack_row(
        stream_df, {name: F.col(name) for name in ("epoch", "taken", "position")}
    )
