"""Tests for analyses with no exact reference output, using synthetic lanes with known ground truth."""

from collections import Counter
from datetime import date

import numpy as np

from forecastframe.plans import decomposition
from tests.made_up_tables import WEEKLY_PROFILES, write_lanes
from tests.support import close, group_by_key, index_by_key

SERIES_START_DATE = date(2018, 1, 1)
DAY_OFFSETS = np.arange(212)


def make_lane_series(
    kind: str, count: int, level=1.0, noise=0.15, days=lambda rng: DAY_OFFSETS >= 0
) -> dict:
    series = {}
    for i in range(count):
        rng = np.random.default_rng([i, *kind.encode()])
        values = (
            1000
            * level
            * np.take(WEEKLY_PROFILES[i % 4], DAY_OFFSETS % 7)
            * rng.lognormal(0, noise, 212)
        )
        series[f"{kind} {i}"] = {
            day: values[day] for day in DAY_OFFSETS[days(rng)].tolist()
        }
    return series


def get_series_kind(key: str) -> str:
    return key.split()[0]


def test_detects_level_shifts_with_few_false_positives(spark, tmp_path):
    step_level = np.where(DAY_OFFSETS < 90, 1, 2)
    true_shifts = {"stairs": [60, 120], "plateau": [50, 110], "zero": [90]}
    simulated = (
        make_lane_series("dense", 100)
        | make_lane_series("growing", 100, level=1 + DAY_OFFSETS / 400)
        | make_lane_series("sparse", 100, days=lambda rng: rng.random(212) < 0.2)
        | make_lane_series("short", 100, days=lambda _: DAY_OFFSETS < 45)
        | make_lane_series(
            "paused", 100, days=lambda _: (DAY_OFFSETS < 50) | (DAY_OFFSETS > 110)
        )
        | make_lane_series("spiky", 100, level=np.where(DAY_OFFSETS % 53 == 9, 8, 1))
        | make_lane_series(
            "stairs", 100, level=1.6 ** np.digitize(DAY_OFFSETS, true_shifts["stairs"])
        )
        | make_lane_series(
            "plateau",
            100,
            level=np.where((DAY_OFFSETS >= 50) & (DAY_OFFSETS < 110), 1.6, 1),
        )
        | make_lane_series(
            "zero", 100, level=step_level * (DAY_OFFSETS != 30), noise=0.1
        )
    )
    for i, increments in enumerate(
        np.random.default_rng(0).normal(0, 0.03, (100, 212))
    ):
        simulated |= make_lane_series(
            f"wandering {i}", 1, level=np.exp(increments.cumsum()), noise=0.1
        )
    shifts_df = decomposition.level_shifts(spark, write_lanes(tmp_path, **simulated))
    false_positives = Counter()
    true_positives = Counter()
    for key, rows in group_by_key(shifts_df, "series_key", "shift_date").items():
        false_positives[get_series_kind(key)] += get_series_kind(key) not in true_shifts
        detected_days = np.array(
            [(row.shift_date - SERIES_START_DATE).days for row in rows]
        )
        true_positives[get_series_kind(key)] += all(
            abs(detected_days - day).min() <= 3
            for day in true_shifts.get(get_series_kind(key), [])
        )
    assert max(false_positives.values()) <= 5 and all(
        true_positives[kind] >= 95 for kind in true_shifts
    )
    median_shift_df = shifts_df.filter(
        "series_key LIKE 'plateau%' AND shift > 0"
    ).selectExpr("median(shift)")
    assert close(median_shift_df.first()[0], 600, 0.1)


def test_detects_holidays_without_flagging_adjacent_days(spark, tmp_path):
    level = (
        np.where(np.isin(DAY_OFFSETS, [0, 45, 46, 47, 180]), 0.6, 1)
        * 1.005**DAY_OFFSETS
    )
    simulated = make_lane_series("open", 3, level) | make_lane_series(
        "closing", 57, level, days=lambda _: DAY_OFFSETS != 100
    )
    simulated["open 0"][20] = -5.0
    actual = index_by_key(
        decomposition.holiday_effects(spark, write_lanes(tmp_path, **simulated)),
        "obs_date",
    )
    rows_by_day = {
        (obs_date - SERIES_START_DATE).days: row for obs_date, row in actual.items()
    }
    assert sorted(rows_by_day) == list(range(181))
    assert {day for day, row in rows_by_day.items() if row.unusual} == {
        0,
        45,
        46,
        47,
        100,
        180,
    }
    assert close(
        (
            rows_by_day[46].effect,
            rows_by_day[100].n_keys,
            rows_by_day[100].trading_share,
        ),
        (0.6, 3, 0.05),
        0.04,
    )
