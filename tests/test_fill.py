"""Tests for gap filling on long-format rows and packed arrays."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecastframe import TimeIndex
from forecastframe.functions.gaps import FILL_METHODS
from forecastframe.operators import fill, outliers, reshape
from tests.support import KEY, close, column, group_by_key, index_by_key, make_slots_df

WEEK = TimeIndex.between("2024-01-01", "2024-01-07")
SERIES_WITH_GAPS = [None, 10, None, float("nan"), None, 30, None]
SERIES_STRATEGY = st.lists(st.none() | st.floats(-1e6, 1e6), min_size=3, max_size=12)


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("linear", [None, 10, 15, 20, 25, 30, None]),
        ("nearest", [10, 10, 10, 10, 30, 30, 30]),
        ("next", [10, 10, 30, 30, 30, 30, None]),
        ("previous", [None, 10, 10, 10, 10, 30, 30]),
    ],
)
def test_fill_gaps_is_correct_and_idempotent(spark, method, expected):
    filled_df = fill.fill_gaps(
        make_slots_df(spark, a=SERIES_WITH_GAPS), KEY, method, WEEK
    )
    assert column(filled_df, "value") == expected
    assert column(fill.fill_gaps(filled_df, KEY, method, WEEK), "value") == expected


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    method=st.sampled_from(FILL_METHODS),
    values=st.lists(SERIES_STRATEGY, min_size=20, max_size=20),
)
def test_fill_results_match_in_long_and_packed_formats(spark, method, values):
    slots_df = make_slots_df(
        spark, **{str(i): series for i, series in enumerate(values)}
    )
    rows_by_key = group_by_key(fill.fill_gaps(slots_df, KEY, method), "key", "pos")
    packed_by_key = index_by_key(
        reshape.to_series(reshape.to_points(slots_df, KEY), method)
    )
    assert len(packed_by_key) == len(values)
    for key, series in packed_by_key.items():
        expected = [(row.pos, row.value) for row in rows_by_key.get(key, [])]
        assert list(enumerate(series.vals, series.first_pos or 0)) == expected


def test_clean_outliers_iterates_until_no_outliers_remain(spark):
    spikes = [10.0 ** (3 * power) for power in range(25, 0, -1)]
    cleaned_df = outliers.clean_outliers(
        make_slots_df(spark, a=[*spikes, *[1, 2] * 20]), KEY
    )
    assert column(cleaned_df, "removed_round") == [*range(1, 26), *[None] * 40]
    assert close(column(cleaned_df, "cleaned"), [1] * 25 + [1, 2] * 20)
