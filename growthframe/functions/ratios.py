"""Growth ratios, and the three ways the published tables handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide and return a double, or null on division by zero. Never returns negative zero."""
    return F.try_divide(numerator, denominator) + 0.0


def ieee_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide with IEEE 754 semantics: a (signed) zero denominator gives infinity or NaN instead of a Spark error."""
    return F.when(denominator == 0, numerator * F.pow(denominator, -1)).otherwise(
        numerator / denominator
    )


def growth_rate(now: Column, before: Column, keep_infinite: bool = False) -> Column:
    """Compute the relative change in a value. Growth from zero is null, or infinite with ``keep_infinite``."""
    if keep_infinite:
        return null_if_nan(ieee_ratio(now - before, before)) + 0.0
    return safe_divide(now - before, before)


def growth_factor(increase: Column, prior_increase: Column) -> Column:
    """Divide a period's increase by the prior period's increase. A factor of 1 marks an inflection point."""
    return safe_divide(increase, prior_increase)


def round_ratio(value: Column) -> Column:
    """Round to two decimal places using half-even rounding on the scaled double, so 23/40 gives 0.57."""
    return F.rint(value * 100) / 100 + 0.0


def null_if_nan(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def null_if_infinite(value: Column) -> Column:
    """Replace positive infinity, negative infinity and NaN with null."""
    return F.when(F.abs(value) < float("inf"), value)


def null_if_negative(value: Column) -> Column:
    return F.when(value >= 0, value)
