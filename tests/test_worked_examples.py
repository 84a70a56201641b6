"""Test queries on small tables against hand-calculated results.

The standard models forecast constant or weekly periodic series exactly.
"""

from datetime import date, datetime
from math import sqrt

from forecastframe.plans import (
    decomposition,
    portfolio,
    preparation,
    smoothing,
)
from tests.made_up_tables import write_lanes, write_table
from tests.support import close, to_tuples

WEEKLY_PATTERN = [4, 8, 12, 16, 12, 10, 8]


def steady(value, **overrides) -> dict:
    return dict.fromkeys(range(181), value) | {
        int(day[1:]): override for day, override in overrides.items()
    }


def rows(query, spark, data_dir) -> list[tuple]:
    return sorted(to_tuples(query(spark, str(data_dir))))


def test_gap_detection_and_fill_method_errors(spark, tmp_path):
    write_lanes(tmp_path, a={1: 10, 2: 20, 5: 2})
    assert rows(preparation.gap_runs, spark, tmp_path) == [
        ("a", date(2018, 1, 1), date(2018, 1, 1), 1, "leading"),
        ("a", date(2018, 1, 4), date(2018, 1, 5), 2, "inner"),
        ("a", date(2018, 1, 7), date(2018, 6, 30), 175, "trailing"),
    ]
    errors = {"linear": 12, "nearest": 10, "next": 18, "previous": 10}
    expected = [("a", method, 1, error, error) for method, error in errors.items()]
    assert close(rows(preparation.fill_method_errors, spark, tmp_path), expected)


def test_late_starting_series_shifts_group_forecast_but_not_base_forecasts(
    spark, tmp_path
):
    write_lanes(tmp_path, a=steady(10), b=dict.fromkeys(range(160, 181), 30))
    actual = portfolio.forecast_reconciliation(spark, str(tmp_path)).collect()
    assert len(actual) == 62
    for row in actual:
        base, total = {"a": (10, 1810), "b": (30, 630)}[row.series_key]
        assert close(row.reconciled, base + total / 2440 * (row.group_forecast - 40))
        assert close(row.base_forecast, base) and abs(row.group_forecast - 40) > 0.1


def test_growth_reflects_july_weekday_counts(spark, tmp_path):
    # July has an extra Sunday, Monday and Tuesday: 8 + 4 + 8 versus three average days of 10.
    write_lanes(
        tmp_path,
        flat=steady(5),
        weekly={day: WEEKLY_PATTERN[day % 7] for day in range(181)},
    )
    expected = [("G", 1, "flat", 5, 5, 0), ("G", 2, "weekly", 10, 300 / 31, -10 / 31)]
    assert close(rows(portfolio.top_growth_keys, spark, tmp_path), expected)


def test_seasonal_adjustment_of_weekly_pattern_returns_its_mean(spark, tmp_path):
    write_lanes(tmp_path, a=dict(enumerate(WEEKLY_PATTERN * 2)))
    actual = [
        row[2:] for row in rows(decomposition.seasonal_adjustment, spark, tmp_path)
    ]
    assert close(actual[2:4], [(12, None, 1.2, 10, None), (16, 10, 1.6, 10, 1)])


def test_single_nonzero_residual_is_flagged_as_anomaly(spark, tmp_path):
    write_lanes(tmp_path, a=steady(10, d180=39), b=steady(10))
    expected = [("a", date(2018, 6, 30), 39, 10, 29 / sqrt(174))]
    assert close(rows(smoothing.hw_anomalies, spark, tmp_path), expected)


def test_local_day_alignment_handles_new_york_dst_start(spark, tmp_path):
    times = [(11, 4, 59), (11, 5, 0), (12, 3, 59), (12, 4, 0)]
    declarations = [
        (
            i,
            timestamp := datetime(2018, 3, *time),
            "a",
            str(10**i),
            "X",
            None,
            None,
            timestamp,
        )
        for i, time in enumerate(times)
    ]
    write_table(tmp_path / "declarations.parquet", "declarations", declarations)
    actual_df = preparation.align_local_days(spark, str(tmp_path)).filter("n_obs > 0")
    assert sorted(to_tuples(actual_df.select("zone_name", "day_start", "amount"))) == [
        ("+09:00", datetime(2018, 3, 10, 15), 11),
        ("+09:00", datetime(2018, 3, 11, 15), 1100),
        ("America/New_York", datetime(2018, 3, 10, 5), 1),
        ("America/New_York", datetime(2018, 3, 11, 5), 110),
        ("America/New_York", datetime(2018, 3, 12, 4), 1000),
    ]


def test_nowcast_scales_recent_days_by_historical_development_factors(spark, tmp_path):
    # Late arrivals raise totals from 300 to 450 at lag 1, and from 150 to 165 at lag 2.
    arrivals = [
        (28, 28, 100),
        (28, 29, 50),
        (28, 30, 15),
        (29, 29, 200),
        (29, 30, 100),
        (30, 30, 40),
    ]
    declarations = [
        (
            i,
            datetime(2018, 6, day),
            None,
            str(price),
            "X",
            None,
            None,
            datetime(2018, 6, arrival_day),
        )
        for i, (day, arrival_day, price) in enumerate(arrivals)
    ]
    write_table(tmp_path / "declarations.parquet", "declarations", declarations * 2)
    actual = [row[2:] for row in rows(portfolio.late_arrival_nowcast, spark, tmp_path)]
    assert close(actual, [(165, 1, 165), (300, 1.1, 330), (40, 1.65, 66)])
