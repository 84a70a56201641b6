"""DuckDB reference SQL for the queries that evaluate the standard forecast's accuracy."""

from forecastframe.plans.customs_sql import (
    JULY_ACTUALS,
    PRICED,
    STANDARD_JULY,
    month_end_forecasts_cte,
    build_query,
    daily_totals_cte,
)

HOLDOUT_ACCURACY = build_query(
    STANDARD_JULY,
    JULY_ACTUALS,
    """SELECT k AS series_key, count(*) AS n_days, avg(v - forecast) AS bias,
              avg(abs(v - forecast)) AS mae, sqrt(avg(pow(v - forecast, 2))) AS rmse,
              sum(abs(v - forecast)) / nullif(sum(abs(v)), 0) AS wape
       FROM lane_forecasts JOIN july USING (k, pos) GROUP BY k""",
)

SEASONAL_NAIVE_BENCHMARK = build_query(
    STANDARD_JULY,
    JULY_ACTUALS,
    """last_week AS (
        SELECT k, pos % 7 AS phase, arg_max(v, pos) AS naive FROM lane_days GROUP BY ALL)""",
    """scales AS (
        SELECT k, list_avg([abs(y[t] - y[t - 7]) FOR t IN range(8, len(y) + 1)]) AS scale
        FROM lane_series)""",
    """SELECT k AS series_key, count(*) AS n_days, avg(abs(v - forecast)) AS model_mae,
              avg(abs(v - naive)) AS naive_mae, if(scale < 1e-6, NULL, model_mae / scale) AS mase,
              naive_mae - model_mae > 0.01 AS model_wins
       FROM (SELECT *, pos % 7 AS phase FROM july)
       JOIN lane_forecasts USING (k, pos) JOIN last_week USING (k, phase) JOIN scales USING (k)
       GROUP BY k, scale""",
)

ROLLING_ORIGIN_BACKTEST = build_query(
    PRICED,
    daily_totals_cte("actual", "2018-07-31"),
    month_end_forecasts_cte(),
    """SELECT made.k.origin AS origin_date, step, count(*) AS n_keys, avg(abs(v - forecast)) AS mae,
              sqrt(avg(pow(v - forecast, 2))) AS rmse
       FROM past_forecasts made JOIN actual ON actual.k = made.k.lane AND actual.pos = made.pos
       GROUP BY ALL""",
)
