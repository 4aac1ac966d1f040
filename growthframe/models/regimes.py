"""Change point detection: segment each history into regimes with different mean levels of new cases."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.models.per_series import apply_per_series
from growthframe.operators.rollup import drop_null_keys, build_history_arrays


def find_optimal_segments(
    values: np.ndarray, n_segments: int, min_length: int
) -> list[tuple[int, int, float, float]]:
    """Find the least-squares segmentation by dynamic programming. Return each segment's start, length, mean and SSE."""
    size = len(values)
    prefix_sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    # The total sum of squares is the same for every segmentation, so maximising the explained part minimises the SSE.
    explained = np.full((n_segments + 1, size + 1), -np.inf)
    explained[0, 0] = 0.0
    last_start = np.zeros(explained.shape, dtype=int)
    for end in range(min_length, size + 1):
        starts = np.arange(end - min_length + 1)
        candidates = explained[:-1, starts] + (
            prefix_sums[end] - prefix_sums[starts]
        ) ** 2 / (end - starts)
        explained[1:, end], last_start[1:, end] = candidates.max(
            axis=1
        ), candidates.argmax(axis=1)
    boundaries = [size]
    for segment_number in range(n_segments, 0, -1):
        boundaries.insert(0, int(last_start[segment_number, boundaries[0]]))
    segments = ((start, values[start:end]) for start, end in pairwise(boundaries))
    return [
        (start, len(segment), segment.mean(), segment.var() * len(segment))
        for start, segment in segments
    ]


def regime_segments(
    panel: DataFrame, keys: Sequence[str], n_segments: int = 4, min_days: int = 7
) -> DataFrame:
    """Segment each entity's ``y = ln(1 + new cases)`` series. Entities with insufficient history are dropped."""

    def segment_series(totals: np.ndarray) -> list[tuple[int, int, float, float]]:
        return find_optimal_segments(
            np.log1p(np.diff(totals).clip(min=0)), n_segments, min_days
        )

    def build_segment_struct(segment: Column, index: Column) -> Column:
        """Build a segment's output row. Day indices are offset by one because differencing drops the first day."""
        return F.struct(
            (index + 1).alias("segment"),
            F.col("day")[segment["start"] + 1].alias("first_day"),
            F.col("day")[segment["start"] + segment["n_days"]].alias("last_day"),
            *(segment[name].alias(name) for name in ("n_days", "mean_y", "sse")),
        )

    histories = build_history_arrays(drop_null_keys(panel, keys), keys).filter(
        F.size("day") > n_segments * min_days
    )
    segments = apply_per_series(
        segment_series,
        "array<struct<start: int, n_days: int, mean_y: double, sse: double>>",
        "confirmed",
    )
    return histories.select(
        *keys, F.inline(F.transform(segments, build_segment_struct))
    )
