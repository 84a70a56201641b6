"""Tests for the time index and for aligning raw rows to it."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecastframe import Predictor, TimeIndex
from forecastframe.operators import align, horizon, reshape
from tests.support import (
    KEY,
    column,
    make_df,
    index_by_key,
    make_series_df,
    make_slots_df,
    to_tuples,
)

FOUR_DAYS = TimeIndex.between("2024-01-01", "2024-01-04")


@pytest.mark.parametrize(
    ("start", "end", "step", "expected"),
    [
        (
            "2024-02-28 17:00",
            "2024-03-01 01:00",
            "1 day",
            ["2024-02-28", "2024-02-29", "2024-03-01"],
        ),
        (date(2024, 1, 1), date(2024, 1, 14), "1 week", ["2024-01-01", "2024-01-08"]),
        ("2023-11-30", "2024-02-01", "1 quarter", ["2023-11-01", "2024-02-01"]),
        (
            "2018-03-11 01:55",
            "2018-03-11 02:04",
            "5 minutes",
            ["2018-03-11 01:55:00", "2018-03-11 02:00:00"],
        ),
    ],
)
def test_index_includes_both_bounds_and_round_trips_labels(
    spark, start, end, step, expected
):
    index = TimeIndex.between(start, end, step)
    slots_df = index.slots(spark).withColumn("back", index.position("ts"))
    assert [
        (pos, str(ts), round_trip_pos)
        for pos, ts, round_trip_pos in to_tuples(slots_df)
    ] == [(pos, label, pos) for pos, label in enumerate(expected)]


def test_timezone_aware_bounds_are_truncated_to_local_day():
    start = datetime(2017, 12, 31, 15, tzinfo=UTC)
    end = datetime(2018, 5, 23, 15, tzinfo=UTC)
    index = TimeIndex.between(start, end, tz="+09:00")
    assert (index.start, index.size) == (datetime(2018, 1, 1), 144)


@pytest.mark.parametrize(
    ("agg", "first_day"),
    [("last", 2), ("sum", 3), ("mean", 1.5), ("min", 1), ("count", 2)],
)
def test_aggregates_rows_per_slot_and_preserves_gaps(spark, agg, first_day):
    rows = [
        ("a", datetime(2023, 12, 31, 23), "9"),
        ("a", datetime(2024, 1, 1, 17), "2"),
        ("a", datetime(2024, 1, 1, 8), "1"),
        ("a", datetime(2024, 1, 2), "oops"),
        ("a", datetime(2024, 1, 4, 23, 59), "1"),
        ("a", datetime(2024, 1, 5), "9"),
        ("a", None, "9"),
        (None, datetime(2024, 1, 2), "9"),
    ]
    df = make_df(spark, rows, "key STRING, time TIMESTAMP_NTZ, text STRING")
    slots_df = align.aggregate_to_slots(
        align.observations(df, KEY, "time", "text", FOUR_DAYS), KEY, agg
    )
    assert column(align.reindex_slots(slots_df, KEY, FOUR_DAYS), "value") == [
        first_day,
        None,
        None,
        1,
    ]


@pytest.mark.parametrize(
    ("types", "time", "value", "tz", "pos"),
    [
        ("time DATE, measure INT", date(2024, 1, 4), 2, "+09:00", 3),
        (
            "time STRING, measure DECIMAL(5, 2)",
            "2024-01-02 23:00:00",
            Decimal(2),
            "UTC",
            1,
        ),
        (
            "time TIMESTAMP, measure FLOAT",
            datetime(2024, 1, 2, 1, tzinfo=UTC),
            2,
            "UTC",
            1,
        ),
        (
            "time TIMESTAMP, measure DOUBLE",
            datetime(2023, 12, 31, 15, tzinfo=UTC),
            2,
            "Asia/Seoul",
            0,
        ),
    ],
)
def test_accepts_common_time_and_measure_types(spark, types, time, value, tz, pos):
    df = make_df(spark, [("a", time, value)], f"key STRING, {types}")
    index = TimeIndex.between("2024-01-01", "2024-01-04", tz=tz)
    observations_df = align.observations(df, KEY, "time", "measure", index)
    assert to_tuples(observations_df.select("pos", "value")) == [(pos, 2.0)]


def test_accepts_arbitrary_source_column_names(spark):
    df = make_df(
        spark, [("a", date(2024, 1, 2), "3", 9)], "k STRING, t DATE, v STRING, p INT"
    )
    df = df.toDF("trade lane", "TS", "Value", "pos")
    prepared_df = Predictor(
        df, ["trade lane"], "TS", "Value", FOUR_DAYS, fill="next"
    ).prepared()
    assert column(prepared_df, "value") == [3, 3, None, None]


def test_packed_series_are_padded_with_nulls_or_edge_values(spark):
    points_df = reshape.to_points(make_slots_df(spark, a=[None, 1, None, 5]), KEY)
    six_days = TimeIndex.between("2024-01-01", "2024-01-06")
    assert index_by_key(reshape.to_padded_series(points_df, 2, 5))["a"].vals == [
        None,
        5,
        None,
        None,
    ]
    padded_df = reshape.pad_with_edge_values(reshape.to_series(points_df), six_days)
    assert index_by_key(padded_df)["a"].vals == [1, 1, 3, 5, 5, 5]


def test_tail_preserves_positions_and_gaps(spark):
    series_df = make_series_df(
        spark, long=[1, 2, float("nan"), 4], short=[7], empty=[], missing=None
    )
    assert sorted(
        to_tuples(reshape.tail(series_df, 2).select("key", "step", "pos", "value"))
    ) == [
        ("long", 1, 2, None),
        ("long", 2, 3, 4),
        ("short", 1, 0, 7),
    ]


def test_calendar_has_exactly_one_label_per_step(spark):
    end_df = spark.range(1).select(F.expr("TIMESTAMP_NTZ'2018-06-30' AS finish"))
    calendar_df = horizon.build_forecast_calendar(
        end_df, 31, a=("finish", "1 day"), b=("finish", "5 minutes")
    )
    first, *middle, last = to_tuples(calendar_df.select("a", "b"))
    assert first == ("2018-07-01 00:00:00", "2018-06-30 00:05:00") and len(middle) == 29
    assert last == ("2018-07-31 00:00:00", "2018-06-30 02:35:00")
