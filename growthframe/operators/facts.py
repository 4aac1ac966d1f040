"""Build cumulative panels from fact tables, so the growth jobs can run on orders or events as well as reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.operators.series import day_ordered_window
from growthframe.schemas import PLACE_KEYS


def build_cumulative_panel(facts: DataFrame) -> DataFrame:
    """Compute a running count per place. ``facts`` needs the place keys and ``day``; days without facts get no row."""
    daily_counts = (
        facts.filter(F.col("day").isNotNull()).groupBy(*PLACE_KEYS, "day").count()
    )
    return daily_counts.select(
        *PLACE_KEYS,
        "day",
        F.sum("count").over(day_ordered_window(PLACE_KEYS)).alias("confirmed")
    )


def _with_nation(customer: DataFrame, nation: DataFrame) -> DataFrame:
    return customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"))


def order_facts(
    orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Map orders to place keys using the hierarchy region > nation > priority."""
    customer_dim = _with_nation(
        customer, nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"))
    )
    return orders.join(customer_dim, F.col("o_custkey") == F.col("c_custkey")).select(
        F.col("r_name").alias("country"),
        F.col("n_name").alias("locale"),
        F.col("o_orderpriority").alias("admin2"),
        F.col("o_orderdate").cast("date").alias("day"),
    )


def event_facts(events: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Map events to place keys using the hierarchy nation > event type."""
    return events.join(
        _with_nation(customer, nation), F.col("user_id") == F.col("c_custkey")
    ).select(
        F.col("n_name").alias("country"),
        F.col("event_type").alias("locale"),
        F.lit(None).cast("string").alias("admin2"),
        F.col("ts").cast("date").alias("day"),
    )
