"""Tests that packed bundles are compact and round-trip losslessly. All names and counts are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from growthframe.operators.bundles import BUFFER_BYTES, pack_bundles, unpack_bundles
from growthframe.runtime import create_small_df
from tests.builders import EDGE_CASE_NAMES, day, make_timestamp, make_panel_df
from tests.compare import assert_rows_equal, collect_rows


def test_edge_case_values_round_trip_per_key(spark):
    days = [day(2), None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    values = [(None, None, None), (-(2**63), math.inf, make_timestamp(1))]
    rows = [
        (name, day_key, *value)
        for name in [*EDGE_CASE_NAMES, None, "", "\0\n"]
        for day_key in days
        for value in values
    ] * 2
    input_df = create_small_df(
        spark,
        rows,
        "name STRING, day DATE, count BIGINT, rate DOUBLE, at TIMESTAMP_NTZ",
    )
    bundles_df = pack_bundles(input_df, "day")
    for day_key in [*days, day(3)]:
        day_bundles_df = bundles_df.filter(
            F.col("day").eqNullSafe(F.lit(day_key and str(day_key)).cast("date"))
        )
        assert_rows_equal(
            unpack_bundles(day_bundles_df, input_df.schema),
            [row for row in rows if row[1] == day_key],
        )


@pytest.mark.parametrize("gathered_bytes, n_bundles", [(BUFFER_BYTES, 2), (1, 6)])
def test_bundles_are_size_bounded_and_compact(spark, gathered_bytes, n_bundles):
    counts = {
        ("Country", f"Locale {index // 9}", f"District {index}"): [index, None]
        for index in range(12_500)
    }
    panel_df = make_panel_df(spark, counts).coalesce(1)
    bundles_df = pack_bundles(panel_df, "day", gathered_bytes)
    sizes = [size for (size,) in collect_rows(bundles_df.select(F.length("bundle")))]
    assert len(sizes) == n_bundles and sum(sizes) < 5 * 25_000
    assert_rows_equal(unpack_bundles(bundles_df, panel_df.schema), panel_df)
