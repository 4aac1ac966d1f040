"""Tests for the packed key shuffle, single-pass and multi-pass, against a dictionary-based reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from growthframe.llm import recurrences
from growthframe.llm.arrays import mix
from growthframe.llm.recurrences import Occurrences, find_recurrences
from growthframe.runtime import distribute_package, create_small_df
from tests.compare import collect_rows


@pytest.mark.parametrize("fan_out_bits", [8, 3])
def test_links_each_recurrence_to_one_earlier_source_and_spreads_hot_keys(
    spark, monkeypatch, fan_out_bits
):
    monkeypatch.setattr(recurrences, "FAN_OUT_BITS", fan_out_bits)
    keys = mix(
        np.random.default_rng(0).integers(-4_000, 8_000, (600, 20)).clip(0)
    ).view(np.int64)
    rows = [
        (int(key), owner - 300, position)
        for (owner, position), key in np.ndenumerate(keys)
    ]
    first_positions = defaultdict(dict)
    for key, owner, position in rows:
        first_positions[key].setdefault(owner, position)
    occurrences_df = create_small_df(
        spark, rows, "key BIGINT, owner BIGINT, place BIGINT"
    ).repartition(12, "owner")
    distribute_package(spark)

    def extract_occurrences(batch):
        yield Occurrences(
            batch["key"].to_numpy().view(np.uint64),
            batch["owner"].to_numpy(),
            batch["place"].to_numpy(),
        )

    actual = collect_rows(
        find_recurrences(occurrences_df, extract_occurrences, len(rows)).select(
            "source", "source_place", "copy", "copy_place"
        )
    )

    assert sorted(row[2:] for row in actual) == sorted(
        occurrence
        for position_by_owner in first_positions.values()
        for occurrence in [*position_by_owner.items()][1:]
    )
    assert all(
        source < copy and keys[source + 300, source_pos] == keys[copy + 300, copy_pos]
        for source, source_pos, copy, copy_pos in actual
    )
    assert max(Counter(row[:2] for row in actual).values()) < 100
