"""Make cumulative series monotonic, so that recounts and typos do not produce negative new cases."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.models.per_series import apply_per_series
from growthframe.operators.rollup import drop_null_keys, build_history_arrays


def closest_non_decreasing(values: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression by pooling adjacent violators (PAVA). Integer arithmetic keeps comparisons exact."""
    if np.all(values[:-1] <= values[1:]):
        return values.astype(float)
    sums, sizes = [], []
    for value in values.tolist():
        size = 1
        while sums and sums[-1] * size > value * sizes[-1]:
            value, size = value + sums.pop(), size + sizes.pop()
        sums.append(value)
        sizes.append(size)
    return np.repeat([pool_sum / size for pool_sum, size in zip(sums, sizes)], sizes)


def monotone_repair(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each entity's totals with their least-squares non-decreasing fit as ``repaired``."""
    repaired = apply_per_series(
        closest_non_decreasing, "array<double>", "confirmed"
    ).alias("repaired")
    histories = build_history_arrays(drop_null_keys(panel, keys), keys)
    return histories.select(*keys, F.inline(F.arrays_zip("day", "confirmed", repaired)))
