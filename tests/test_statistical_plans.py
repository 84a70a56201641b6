"""Test queries with no SQL equivalent against brute-force references or holdout accuracy."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from forecastframe.plans import customs_sql, decomposition, portfolio, preparation
from tests import brute_force
from tests.brute_force import can_smooth, interpolate_series
from tests.made_up_tables import write_lanes, write_table
from tests.support import close, group_by_key, index_by_key, run_sql, to_tuples

JULY_DATES = [date(2018, 7, day) for day in range(1, 32)]


def get_training_totals(data_dir) -> dict:
    totals = {
        key: {day: total for day, total in sorted(days.items()) if 0 <= day <= 180}
        for key, days in brute_force.daily_totals(data_dir).items()
    }
    return {key: days for key, days in totals.items() if days}


def compute_july_relative_error(daily_totals: dict, forecasts: list) -> float | None:
    """Return the absolute error of a July forecast, relative to the actual totals."""
    pairs = [
        (total, forecasts[day - 181])
        for day, total in daily_totals.items()
        if 181 <= day <= 211
    ]
    scale = sum(abs(actual) for actual, _ in pairs)
    return (
        sum(abs(actual - forecast) for actual, forecast in pairs) / scale
        if scale
        else None
    )


def check_quantiles(row, values) -> None:
    values, count = np.array(values), len(values)
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        nearest = values[np.abs(values - estimate).argmin()].item()
        assert close(estimate, nearest)
        assert (values < nearest).sum() <= (quantile + 0.01) * count
        assert (values <= nearest).sum() >= (quantile - 0.01) * count


def test_clean_outliers_matches_iterative_sigma_clipping(spark, data_dir):
    actual = group_by_key(
        preparation.clean_outliers(spark, data_dir), "series_key", "obs_date"
    )
    totals = get_training_totals(data_dir)
    assert actual.keys() == totals.keys()
    for key, days in totals.items():
        inliers, outliers = dict(days), {}
        for iteration in range(1, len(days)):
            values = np.array(list(inliers.values()))
            outlier_mask = np.abs(values - values.mean()) > 3 * values.std() + 0.01
            if not outlier_mask.any():
                break
            outliers |= {
                day: iteration
                for day, is_outlier in zip(inliers, outlier_mask)
                if is_outlier
            }
            inliers = {
                day: total for day, total in inliers.items() if day not in outliers
            }
        cleaned = np.interp(list(days), list(inliers), list(inliers.values()))
        expected = list(zip(days.values(), map(outliers.get, days), cleaned))
        assert close([row[2:] for row in actual[key]], expected)


def test_autocorrelations_solve_the_yule_walker_equations(spark, data_dir):
    actual = group_by_key(
        decomposition.series_autocorrelation(spark, data_dir), "series_id", "lag"
    )
    vectors = {
        k: y
        for k, (_, y) in brute_force.load_finite_vectors(data_dir).items()
        if np.ptp(y)
    }
    assert actual.keys() == vectors.keys()
    for key, y in vectors.items():
        demeaned = y - y.mean()
        acf = np.correlate(demeaned, demeaned, "full")[len(y) - 1 :] / (
            demeaned @ demeaned
        )
        expected = []
        for lag in range(1, min(24, len(y) - 1) + 1):
            matrix = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
            expected.append(
                (lag, acf[lag], np.linalg.solve(matrix, acf[1 : lag + 1])[-1])
            )
        assert close([row[1:] for row in actual[key]], expected)


def test_approx_price_quantiles_are_within_rank_error_bounds(spark, data_dir):
    select_sql = """SELECT office_code, obs_date, list(price) FROM priced
                WHERE office_code IS NOT NULL AND pos BETWEEN 0 AND 180 GROUP BY ALL"""
    prices = brute_force.query_nested_dict(
        data_dir, customs_sql.build_query(customs_sql.PRICED, select_sql)
    )
    for row in portfolio.approx_daily_price_quantiles(spark, data_dir).collect():
        values = prices[row.office_code].pop(row.obs_date)
        assert row.n_obs == len(values)
        check_quantiles(row, values)
    assert not any(prices.values())


def test_approx_trader_counts_are_close_to_exact_distinct_counts(spark, data_dir):
    traders = brute_force.query_nested_dict(
        data_dir,
        """SELECT office_code, acpt_date::DATE AS obs_date, list(trader_id) FROM declarations
           WHERE office_code IS NOT NULL AND trader_id IS NOT NULL
             AND obs_date BETWEEN '2018-01-01' AND '2018-06-30' GROUP BY ALL""",
    )
    rows = portfolio.approx_active_traders(spark, data_dir).collect()
    assert len(rows) == sum(map(len, traders.values()))
    for row in rows:
        traders_by_day = traders[row.office_code]
        for estimate, window_size in ((row.traders_day, 1), (row.traders_week, 7)):
            window_days = [
                day
                for day in traders_by_day
                if 0 <= (row.obs_date - day).days < window_size
            ]
            distinct_ids = {
                trader for day in window_days for trader in traders_by_day[day]
            }
            assert estimate >= 1 and abs(estimate - len(distinct_ids)) <= max(
                0.05 * len(distinct_ids), 2
            )


def compute_best_kmeans_cost(profiles: np.ndarray) -> float:
    """Return the lowest cost over 200 runs of Lloyd's algorithm with four clusters."""
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(200):
        centroids = rng.choice(profiles, 4, replace=False)
        for _ in range(15):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_weekly_profile_clusters_have_near_optimal_cost(spark, data_dir):
    profiles = {}
    for key, days in get_training_totals(data_dir).items():
        weekday_totals = [
            [total for day, total in days.items() if day % 7 == w] for w in range(7)
        ]
        if min(days.values()) > 0 and min(map(len, weekday_totals)) >= 4:
            means = np.array([np.mean(totals) for totals in weekday_totals])
            profiles[key] = means / means.mean()
    actual = index_by_key(
        portfolio.weekly_profile_clusters(spark, data_dir), "series_key"
    )
    assert actual.keys() == profiles.keys()
    features = np.array(list(profiles.values()))
    labels = np.array([actual[key].cluster for key in profiles])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert close([actual[key].distance for key in profiles], distances.min(axis=1))
    assert np.square(distances.min(axis=1)).sum() <= 1.1 * compute_best_kmeans_cost(
        features
    )


def test_pooled_autoregression_matches_least_squares_fit(spark, data_dir):
    series = {
        key: interpolate_series(days)
        for key, days in get_training_totals(data_dir).items()
    }
    series = {
        key: (y, gap) for key, (y, gap) in series.items() if can_smooth(y, 7, True)
    }
    windows = np.array(
        [
            [1, *(y[t - 7 : t + 1] / y.mean())]
            for y, _ in series.values()
            for t in range(7, len(y))
        ]
    )
    intercept, *coefs_oldest_first = np.linalg.lstsq(windows[:, :-1], windows[:, -1])[0]
    actual = group_by_key(
        portfolio.pooled_autoregression(spark, data_dir), "series_key", "forecast_date"
    )
    assert actual.keys() == series.keys()
    for key, (y, gap) in series.items():
        model = 0, intercept * y.mean(), coefs_oldest_first[::-1], []
        forecasts = brute_force.arima_forecast(y, *model, 31, gap)
        assert close([row[1:] for row in actual[key]], list(zip(JULY_DATES, forecasts)))


def test_global_model_covers_every_series_and_beats_seasonal_naive(spark, data_dir):
    actual = group_by_key(
        portfolio.global_model_forecast(spark, data_dir), "series_key", "forecast_date"
    )
    training_totals = get_training_totals(data_dir)
    all_totals = brute_force.daily_totals(data_dir)
    assert actual.keys() == training_totals.keys()
    errors = []
    for key, days in training_totals.items():
        forecasts = [row.forecast for row in actual[key]]
        assert [row.forecast_date for row in actual[key]] == JULY_DATES and np.isfinite(
            forecasts
        ).all()
        latest_by_weekday = {day % 7: total for day, total in days.items()}
        naive = [
            latest_by_weekday.get(day % 7, days[max(days)]) for day in range(181, 212)
        ]
        if (
            len(days) >= 28
            and compute_july_relative_error(all_totals[key], forecasts) is not None
        ):
            errors.append(
                [
                    compute_july_relative_error(all_totals[key], forecasts),
                    compute_july_relative_error(all_totals[key], naive),
                ]
            )
    model_error, baseline_error = np.mean(errors, axis=0)
    assert model_error <= 0.97 * baseline_error


def test_stored_mean_profiles_match_cluster_centroids(spark, tmp_path):
    peaks = enumerate([0, 0, 2, 2, 4, 4, 6, 6])
    series = {
        str(i): {d: 1 + (9 + i) * (d % 7 == peak) for d in range(28)}
        for i, peak in peaks
    }
    assignments_df = portfolio.weekly_profile_clusters(
        spark, write_lanes(tmp_path, **series), f"{tmp_path}/means"
    )
    centroids = dict(to_tuples(spark.read.parquet(f"{tmp_path}/means")))
    for cluster, rows in group_by_key(assignments_df, "cluster", "series_key").items():
        weeks = np.array(
            [[series[row.series_key][day] for day in range(7)] for row in rows]
        )
        assert len(rows) == 2 and close(
            centroids[cluster], (weeks.T / weeks.mean(axis=1)).mean(axis=1)
        )


def test_intermittent_models_have_lowest_sse_on_parameter_grid(spark, data_dir):
    def run_tsb_smoothing(y, alpha, beta):
        probability = np.mean(y != 0)
        size = y[y != 0].mean()
        sse = 0
        for value in y:
            sse = sse + (value - probability * size) ** 2
            size = alpha * value + (1 - alpha) * size if value else size
            probability = beta * bool(value) + (1 - beta) * probability
        return sse, probability, size

    actual = portfolio.intermittent_trade_forecast(spark, data_dir).collect()
    sparse_totals = brute_force.daily_totals(
        data_dir, "series_key || '/' || office_code"
    )
    dense_totals = {
        key: np.array([totals.get(day, 0.0) for day in range(181)])
        for key, totals in sparse_totals.items()
    }
    series = {
        key: y * (abs(y) >= 0.005)
        for key, y in dense_totals.items()
        if abs(y).max() >= 0.005
    }
    assert sorted(f"{row.series_key}/{row.office_code}" for row in actual) == sorted(
        series
    )
    for row in actual[::5]:
        y = series[f"{row.series_key}/{row.office_code}"]
        sse, probability, size = run_tsb_smoothing(y, row.alpha, row.beta)
        assert close(row[5:], (sse, probability, size, 31 * probability * size))
        assert row.n_trading == np.count_nonzero(y)
        assert (
            sse
            <= run_tsb_smoothing(y, *brute_force.GRID[::11, :2].T)[0].min() * (1 + 1e-9)
            + 1e-9
        )


def test_scenario_quantiles_match_reference_simulation(spark, data_dir):
    groups = dict(
        to_tuples(
            run_sql(data_dir, "SELECT series_key, goods_group FROM series_catalog")
        )
    )
    # The first scenario has zero residuals: it samples day 0, before the first fitted value.
    sampled_days = np.random.default_rng(1).integers(7, 181, (212, 6001)) * (
        np.arange(6001) > 0
    )
    totals = defaultdict(list)
    for key, days in get_training_totals(data_dir).items():
        y, start = interpolate_series(days)[0], min(days)
        if len(y) < 14 or max(days) < 151:
            continue
        moving_avg = np.convolve(y[:14], np.ones(7) / 7, "valid")
        trend, level = np.polyfit(np.arange(1, 9), moving_avg, 1)
        means = np.array(
            [
                (y[3:11] - moving_avg)[np.arange(3, 11) % 7 == day].mean()
                for day in range(7)
            ]
        )
        season = list(means - means.mean())
        residuals = np.zeros(181)
        july_total = 0
        for t in range(7, 212 - start):
            fitted = level + trend + season[t % 7]
            if t < len(y):
                value, residuals[start + t] = y[t], y[t] - fitted
            else:
                residuals[start + 7 : start + len(y)] -= residuals[
                    start + 7 : start + len(y)
                ].mean()
                value = fitted + residuals[sampled_days[start + t]]
            new_level = 0.3 * (value - season[t % 7]) + 0.7 * (level + trend)
            level, trend = new_level, 0.1 * (new_level - level) + 0.9 * trend
            season[t % 7] = 0.1 * (value - level) + 0.9 * season[t % 7]
            july_total = july_total + value * (start + t > 180)
        totals["unlisted" if groups.get(key) is None else groups[key]].append(
            july_total
        )
    actual = index_by_key(
        portfolio.month_total_scenarios(spark, data_dir), "goods_group"
    )
    assert actual.keys() == totals.keys()
    for group, row in actual.items():
        expected, *scenarios = np.sum(totals[group], axis=0)
        assert close((row.n_keys, row.expected), (len(totals[group]), expected))
        for name, quantile in portfolio.SCENARIO_QUANTILES.items():
            low, high = np.quantile(scenarios, [quantile - 0.03, quantile + 0.03])
            assert low - 1e-6 <= row[name] <= high + 1e-6
