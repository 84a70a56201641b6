"""DuckDB SQL for the Holt-Winters queries that use fixed smoothing weights."""

from forecastframe.plans.customs_sql import (
    ADDITIVE_JULY,
    DAY,
    READINGS,
    SLOT,
    STANDARD_JULY,
    forecasts,
    grid_cte,
    holt_winters,
    standard_holt_winters_cte,
    build_query,
)

_SETTINGS_MODELS = holt_winters(
    "given",
    """SELECT setting_id AS k, series_id, 0 AS first_pos, vals AS y, hw_settings.season_len AS m,
              lower(model_type) = 'multiplicative' AS ratio, alpha, beta, gamma
       FROM hw_settings JOIN series_vectors USING (series_id)
       WHERE lower(model_type) IN ('additive', 'multiplicative')
         AND alpha BETWEEN 0 AND 1 AND beta BETWEEN 0 AND 1 AND gamma BETWEEN 0 AND 1
         AND isfinite(alpha + beta + gamma)""",
)
_POSITIONS = """positions AS (
    SELECT k AS setting_id, t AS pos, ratio, amount, fitted, step.l AS level, step.b AS trend,
           coalesce(step.s, given_start.s)[t % m + 1] AS season
    FROM (SELECT k, m, ratio, unnest(range(len(y))) AS t, unnest(y) AS amount FROM given_final)
    JOIN given_start USING (k) LEFT JOIN given_steps step USING (k, t))"""

HW_COMPONENTS_ADDITIVE = build_query(
    _SETTINGS_MODELS,
    _POSITIONS,
    "SELECT setting_id, pos, level, trend, season FROM positions WHERE NOT ratio",
)

HW_COMPONENTS_MULTIPLICATIVE = build_query(
    _SETTINGS_MODELS,
    _POSITIONS,
    "SELECT setting_id, pos, level, trend, season FROM positions WHERE ratio",
)

HW_FITTED = build_query(
    _SETTINGS_MODELS,
    _POSITIONS,
    "SELECT setting_id, pos, amount, fitted, amount - fitted AS residual FROM positions",
)

HW_SSE = build_query(
    _SETTINGS_MODELS,
    "SELECT k AS setting_id, series_id, len(y) - m AS n_errors, sse FROM given_final",
)

HW_FORECAST = build_query(
    _SETTINGS_MODELS,
    forecasts("given", "last_pos"),
    "SELECT k AS setting_id, step, forecast FROM given_forecasts",
)

HW_DAILY_FORECAST = build_query(
    STANDARD_JULY,
    f"SELECT k AS series_key, step, {DAY} AS forecast_date, forecast FROM lane_forecasts",
)

HW_FORECAST_INTERVALS = build_query(
    ADDITIVE_JULY,
    """spreads AS (
        SELECT k, pos, forecast, 1.96 * sqrt(sse / (len(y) - 7) * list_sum(
            [1] || [pow(0.3 + 0.03 * j + if(j % 7 = 0, 0.07, 0), 2) FOR j IN range(1, ahead)]
        )) AS reach
        FROM lane_forecasts JOIN lane_final USING (k))""",
    f"""SELECT k AS series_key, {DAY} AS forecast_date, forecast,
               forecast - reach AS lower_bound, forecast + reach AS upper_bound
        FROM spreads""",
)

HW_ANOMALIES = build_query(
    STANDARD_JULY,
    """judged AS (
        FROM (SELECT k, first_pos + step.t AS pos, step.fitted
              FROM lane_steps step JOIN lane_final USING (k) WHERE step.t >= 7)
        JOIN lane USING (k, pos))""",
    f"""SELECT k AS series_key, {DAY} AS obs_date, v AS amount, fitted,
               sqrt(avg(pow(v - fitted, 2)) OVER (PARTITION BY k)) AS rmse
        FROM judged QUALIFY abs(v - fitted) > 3 * rmse + 0.01""",
)

EVENT_TYPE_FORECAST = build_query(
    """kind AS (
        SELECT event_type AS k, ts::DATE - DATE '2024-01-01' AS pos, sum(value) AS v FROM events
        WHERE event_type IS NOT NULL AND isfinite(value) AND pos BETWEEN 0 AND 29 GROUP BY ALL)""",
    standard_holt_winters_cte("kind", ratio=True),
    forecasts("kind", origin=29),
    """SELECT k AS event_type, step, DATE '2024-01-30' + step::INT AS forecast_date, forecast
       FROM kind_forecasts""",
)

MONTHLY_ORDER_FORECAST = build_query(
    """priority AS (
        SELECT o_orderpriority AS k, date_diff('month', DATE '1995-01-01', o_orderdate) AS pos,
               sum(o_totalprice) AS v
        FROM orders
        WHERE o_orderpriority IS NOT NULL AND isfinite(o_totalprice) AND pos BETWEEN 0 AND 78
        GROUP BY ALL)""",
    standard_holt_winters_cte("priority", ratio=False, m=12),
    forecasts("priority", origin=78, horizon=12),
    """SELECT k AS o_orderpriority, step,
              (DATE '2001-07-01' + to_months(step::INT))::DATE AS month_start, forecast
       FROM priority_forecasts""",
)

INTRADAY_FORECAST = build_query(
    READINGS,
    grid_cte("slots", 1152),
    """held AS (
        SELECT k, pos, coalesce(line, v0, v1) AS v FROM slots_grid
        WHERE k IN (SELECT k FROM slots GROUP BY k HAVING max(pos) - min(pos) + 1 >= 576))""",
    standard_holt_winters_cte("held", ratio=False, m=288),
    forecasts("held", origin=1151),
    f"SELECT k AS terminal_id, step, {SLOT} AS slot_start, forecast FROM held_forecasts",
)
