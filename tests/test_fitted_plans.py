"""Tests that model-fitting queries report valid models and forecasts consistent with them."""

from datetime import date, timedelta

import numpy as np

from forecastframe.plans import (
    customs_sql,
    delivery,
    delivery_sql,
    smoothing,
)
from tests import brute_force
from tests.brute_force import can_smooth, interpolate_series
from tests.support import close, group_by_key, index_by_key, run_sql

SERIES_START_DATE = date(2018, 1, 1)
JULY_DATES = [date(2018, 7, day) for day in range(1, 32)]


def weights(row) -> tuple:
    return row.alpha, row.beta, row.gamma


def check_smoothing_weights(row, y, period, multiplicative) -> float:
    """Assert the weights are in [0, 1] and no worse than the best grid point; return their SSE."""
    sse = brute_force.holt_winters(y, period, multiplicative, *weights(row))[0]
    assert all(0 <= weight <= 1 for weight in weights(row))
    assert (
        sse
        <= brute_force.compute_grid_sse(y, period, multiplicative).min() * (1 + 1e-8)
        + 1e-8
    )
    return sse


def check_smoothing_forecast(rows, y, period, multiplicative, gap=0) -> None:
    expected = brute_force.smoothing_forecast(
        y, period, multiplicative, weights(rows[0]), len(rows), gap
    )
    assert close([row.forecast for row in rows], expected)


def coefficients(row) -> tuple:
    """Parse the intercept, AR and MA coefficients from a report's comma-separated string."""
    values = [float(token) for token in row.coefficients.split(",") if token]
    intercept = values.pop(0) if len(values) > row.p + row.q else None
    assert len(values) == row.p + row.q and " " not in row.coefficients
    return intercept, values[: row.p], values[row.p :]


def check_arima_model(y, d, intercept, ar, ma) -> float | None:
    """Assert the model is admissible for the series; return its AIC, or None for a perfect fit."""
    z = np.diff(y, d)
    assert d == brute_force.select_differencing_order(y)
    if brute_force.is_flat(z, y):
        assert close((intercept, ar, ma), (z[0], [], []))
        return None
    n_params = len(ar) + len(ma) + (intercept is not None)
    assert len(ar) <= 5 and len(ma) <= 5 and len(z) - len(ar) >= 3 * n_params
    assert intercept is None or d < 2
    for polynomial in ([1, *np.negative(ar)], [1, *ma]):
        assert all(abs(np.roots(polynomial[::-1])) >= 1.001)
    css = np.square(brute_force.residuals(z, intercept or 0, ar, ma)).sum()
    is_perfect_fit = css / len(z) <= (1e-12 * np.abs(y).max()) ** 2
    return None if is_perfect_fit else brute_force.aic(css, len(z), len(ar), n_params)


def check_arima_report(row, y) -> None:
    aic = check_arima_model(y, row.d, *coefficients(row))
    n_params = len([token for token in row.coefficients.split(",") if token])
    assert close(
        (row.aic, row.log_likelihood),
        (aic, None if aic is None else n_params - aic / 2),
    )


def check_arima_forecast(rows, y, gap=0) -> None:
    model = rows[0].d, *coefficients(rows[0])
    check_arima_model(y, *model)
    expected = brute_force.arima_forecast(y, *model, len(rows), gap)
    assert close([row.forecast for row in rows], expected)


def lane_series(data_dir) -> dict:
    return {
        key: interpolate_series(days)
        for key, days in brute_force.daily_totals(data_dir).items()
    }


def extract_series(data_dir) -> dict:
    latest_price_sql = """SELECT series_key, acpt_date::DATE - DATE '2018-01-01',
                       last(price ORDER BY acpt_date, price)
                FROM csv_rows WHERE price IS NOT NULL GROUP BY ALL"""
    prices = brute_force.query_nested_dict(
        data_dir, customs_sql.build_query(customs_sql.CSV_ROWS, latest_price_sql)
    )
    return {key: interpolate_series(days) for key, days in prices.items()}


def get_smoothable_vectors(data_dir) -> dict:
    vectors = brute_force.load_finite_vectors(data_dir)
    return {
        key: (period, y)
        for key, (period, y) in vectors.items()
        if can_smooth(y, period, False)
    }


def get_vectors_with_min_length(data_dir, min_length=10) -> dict:
    return {
        k: y
        for k, (_, y) in brute_force.load_finite_vectors(data_dir).items()
        if len(y) >= min_length
    }


def test_batch_job_with_holt_winters(spark, data_dir):
    actual = group_by_key(
        delivery.forecast_job_holt_winters(spark, data_dir), "series_key", "step"
    )
    series = extract_series(data_dir)
    assert actual.keys() == {
        key for key, (y, _) in series.items() if can_smooth(y, 7, True)
    }
    for key, rows in actual.items():
        y, gap = series[key]
        assert [row.forecast_date for row in rows] == JULY_DATES
        assert close(rows[0].sse, check_smoothing_weights(rows[0], y, 7, True))
        check_smoothing_forecast(rows, y, 7, True, gap)


def test_batch_job_with_arima(spark, data_dir):
    actual = group_by_key(
        delivery.forecast_job_arima(spark, data_dir), "series_key", "step"
    )
    series = extract_series(data_dir)
    assert actual.keys() == {key for key, (y, _) in series.items() if len(y) >= 10}
    for key, rows in actual.items():
        assert [row.forecast_date for row in rows] == JULY_DATES
        check_arima_forecast(rows, *series[key])


def test_predictor_treats_whole_table_as_single_series(spark, data_dir):
    y, gap = interpolate_series(
        brute_force.daily_totals(data_dir, "'total'")["total"], last=143
    )
    dates = [date(2018, 5, 24) + timedelta(step) for step in range(1, 32)]

    rows = group_by_key(
        delivery.predict_holt_winters(spark, data_dir), "series_key", "step"
    )["total"]
    assert [row.forecast_date for row in rows] == dates
    assert close(rows[0].sse, check_smoothing_weights(rows[0], y, 7, True))
    check_smoothing_forecast(rows, y, 7, True, gap)

    rows = group_by_key(delivery.predict_arima(spark, data_dir), "series_key", "step")[
        "total"
    ]
    assert [row.forecast_date for row in rows] == dates
    check_arima_report(rows[0], y)
    check_arima_forecast(rows, y, gap)


def test_predictor_fits_many_short_series(spark, data_dir):
    totals = brute_force.query_nested_dict(
        data_dir,
        """SELECT user_id, ts::DATE - DATE '2024-01-01', sum(value) FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL""",
    )
    hw_forecasts = group_by_key(
        delivery.user_forecast_holt_winters(spark, data_dir), "user_id", "step"
    )
    arima_forecasts = group_by_key(
        delivery.user_forecast_arima(spark, data_dir), "user_id", "step"
    )
    assert hw_forecasts.keys() == arima_forecasts.keys() == totals.keys()
    for user_id, days in totals.items():
        y, gap = interpolate_series(days, last=29)
        check_smoothing_weights(hw_forecasts[user_id][0], y, 7, False)
        check_smoothing_forecast(hw_forecasts[user_id], y, 7, False, gap)
        check_arima_forecast(arima_forecasts[user_id], y, gap)


def test_fits_separate_model_per_request(spark, data_dir):
    actual = group_by_key(
        delivery.serve_forecast_requests(spark, data_dir), "request_id", "step"
    )
    totals = brute_force.daily_totals(data_dir)
    valid_requests_sql = f"""SELECT DISTINCT * FROM forecast_requests
        JOIN ({delivery_sql.VALIDATE_FORECAST_REQUESTS}) USING (request_id) WHERE status = 'ok'"""
    for request in run_sql(data_dir, valid_requests_sql).to_pylist():
        start, end = request["start_time"].date(), request["end_time"].date()
        days = totals.get(request["series_key"], {})
        y, gap = interpolate_series(
            days, (start - SERIES_START_DATE).days, (end - SERIES_START_DATE).days
        )
        period = request["season_len"]
        multiplicative = str(request["model_type"]).lower() != "additive"
        is_holt_winters = request["model_name"] == "holtwinters"
        if not (
            can_smooth(y, period, multiplicative) if is_holt_winters else len(y) >= 10
        ):
            continue
        rows = actual.pop(request["request_id"])
        steps = range(1, request["horizon"] + 1)
        assert [row.forecast_date for row in rows] == [
            end + timedelta(step) for step in steps
        ]
        if is_holt_winters:
            assert (rows[0].p, rows[0].d, rows[0].q, rows[0].coefficients) == (
                None,
            ) * 4
            check_smoothing_weights(rows[0], y, period, multiplicative)
            check_smoothing_forecast(rows, y, period, multiplicative, gap)
        else:
            assert weights(rows[0]) == (None,) * 3
            check_arima_forecast(rows, y, gap)
    assert not actual


def test_lane_model_table(spark, data_dir):
    actual = index_by_key(smoothing.hw_fit(spark, data_dir), "series_key")
    series = {
        key: (y, gap) for key, (y, gap) in lane_series(data_dir).items() if len(y)
    }
    assert actual.keys() == series.keys()
    for key, (y, gap) in series.items():
        row = actual[key]
        assert row.last_date == date(2018, 6, 30) - timedelta(gap)
        if not can_smooth(y, 7, True):
            assert row.status == ("too_short" if len(y) < 14 else "non_positive")
            assert row[3:] == (None,) * 7
            continue
        check_smoothing_weights(row, y, 7, True)
        sse, level, trend, season = brute_force.holt_winters(y, 7, True, *weights(row))
        season_by_weekday = np.roll(
            season, (row.last_date - timedelta(len(y) - 1)).weekday()
        )
        assert close(
            (row.status, *row[6:]), ("ok", sse, level, trend, season_by_weekday)
        )


def test_fitted_additive_forecasts(spark, data_dir):
    actual = group_by_key(
        smoothing.hw_fit_forecast(spark, data_dir), "series_id", "step"
    )
    vectors = get_smoothable_vectors(data_dir)
    assert actual.keys() == vectors.keys()
    for key, (period, y) in vectors.items():
        assert [row.step for row in actual[key]] == list(range(1, 32))
        assert close(
            actual[key][0].sse,
            check_smoothing_weights(actual[key][0], y, period, False),
        )
        check_smoothing_forecast(actual[key], y, period, False)


def test_grid_search_breaks_ties_by_smallest_weights(spark, data_dir):
    actual = index_by_key(smoothing.hw_grid_search(spark, data_dir), "series_id")
    vectors = get_smoothable_vectors(data_dir)
    assert actual.keys() == vectors.keys()
    for key, (period, y) in vectors.items():
        grid_sse = brute_force.compute_grid_sse(y, period, False)
        best_index = np.flatnonzero(
            grid_sse <= grid_sse.min() + 1e-9 * (grid_sse.min() + 1)
        )[0]
        assert close(
            actual[key][1:], (*brute_force.GRID[best_index], grid_sse[best_index])
        )


def test_selects_model_type_with_lowest_sse(spark, data_dir):
    actual = group_by_key(
        smoothing.hw_model_type_choice(spark, data_dir), "series_id", "model_type"
    )
    vectors = get_smoothable_vectors(data_dir)
    assert actual.keys() == vectors.keys()
    for key, (period, y) in vectors.items():
        rows = actual[key]
        assert len(rows) == (2 if min(y) > 0 else 1)
        for row, multiplicative in zip(rows, (False, True)):
            assert close(
                row.sse, check_smoothing_weights(row, y, period, multiplicative)
            )
        assert [row for row in rows if row.chosen] == [
            min(rows, key=lambda row: row.sse)
        ]


def test_group_weights_minimise_mean_loss(spark, data_dir):
    catalog = run_sql(data_dir, "FROM series_catalog").to_pydict()
    groups = dict(zip(catalog["series_key"], catalog["goods_group"]))
    losses = {}
    for key, (y, _) in lane_series(data_dir).items():
        if len(y) >= 14:
            loss = brute_force.compute_grid_sse(y, 7, False) / (1 + y[7:] @ y[7:])
            losses.setdefault(groups.get(key) or "unlisted", []).append(loss)
    actual = index_by_key(smoothing.hw_group_fit(spark, data_dir), "goods_group")
    assert actual.keys() == losses.keys()
    for group, row in actual.items():
        mean_losses = np.mean(losses[group], axis=0)
        selected_loss = mean_losses[
            (brute_force.GRID == weights(row)).all(axis=1)
        ].item()
        assert row.n_keys == len(losses[group])
        assert close(
            (row.loss, selected_loss), (mean_losses.min(), mean_losses.min()), 1e-12
        )
