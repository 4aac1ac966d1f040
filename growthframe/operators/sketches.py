"""Approximate aggregates over all places. Sketches are fixed-size and mergeable, so per-group state stays bounded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.functions.dates import week_start
from growthframe.functions.ratios import growth_rate
from growthframe.operators.joins import key_hash
from growthframe.operators.rollup import explode_levels, build_histories, total
from growthframe.operators.series import DAYS_PER_WEEK, lagged_total
from growthframe.schemas import ENTITY_KEYS, PLACE_KEYS

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_reporting_places(panel: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct places that reported each week, per country and worldwide.

    Each estimate uses a HyperLogLog sketch with ``2 ** precision`` registers (a standard error of 0.8% at 14). The
    world sketch is the union of the country sketches, so each row is hashed only once.
    """
    keys = ["country", "week_start"]
    hashed = panel.withColumns(
        {"week_start": week_start("day"), "place": key_hash(PLACE_KEYS)}
    )
    # Sketches use sort-based aggregation. A leading hash key lets the sort skip most string comparisons.
    country_sketches = hashed.groupBy(key_hash(keys), *keys).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("place", precision).alias("places"),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("places")).alias("approx_places")
    return (
        explode_levels(country_sketches)
        .groupBy(*ENTITY_KEYS, "week_start")
        .agg(total("n_rows").alias("n_rows"), estimate)
    )


def approx_growth_quantiles(
    panel: DataFrame, quantiles: Mapping[str, float] = QUANTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate daily quantiles of the places' weekly growth rates, within a relative rank error of ``1 / accuracy``."""
    week_before = F.col("week_before")
    percentiles = F.percentile_approx(
        growth_rate(F.col("confirmed"), week_before), list(quantiles.values()), accuracy
    )
    return (
        build_histories(panel, PLACE_KEYS)
        .withColumn("week_before", lagged_total(PLACE_KEYS, DAYS_PER_WEEK))
        .filter(week_before > 0)
        .groupBy("day")
        .agg(F.count("*").alias("n_places"), percentiles.alias("band"))
        .select(
            "day",
            "n_places",
            *(F.col("band")[index].alias(name) for index, name in enumerate(quantiles))
        )
    )
