"""DuckDB SQL for the expected output of the streaming queries after all input is processed."""

from forecastframe.plans.customs_sql import (
    CSV_ROWS,
    DAY,
    JULY_ACTUALS,
    PRICED,
    READINGS,
    SLOT,
    STANDARD_JULY,
    forecasts,
    series,
    standard_holt_winters_cte,
    build_query,
    daily_totals_cte,
)

STREAM_CSV_DAILY_VALUES = build_query(
    CSV_ROWS,
    """SELECT series_key, acpt_date::DATE AS obs_date, acpt_date, price
       FROM csv_rows WHERE price IS NOT NULL
       QUALIFY row_number() OVER (
           PARTITION BY series_key, obs_date ORDER BY acpt_date DESC, price DESC) = 1""",
)

STREAM_DAILY_TOTALS = build_query(
    PRICED,
    "marked AS (SELECT *, received_at > acpt_date + INTERVAL 72 HOUR AS late FROM priced)",
    """SELECT series_key, obs_date, count(*) FILTER (NOT late) AS n_obs,
              sum(price) FILTER (NOT late) AS amount, count(*) FILTER (late) AS n_late
       FROM marked WHERE series_key IS NOT NULL GROUP BY ALL""",
)

STREAM_HW_FORECAST = build_query(
    PRICED,
    daily_totals_cte("lane", "2018-07-31"),
    standard_holt_winters_cte("lane", ratio=True),
    forecasts("lane", "last_pos"),
    f"SELECT k AS series_key, step, {DAY} AS forecast_date, forecast FROM lane_forecasts",
)

STREAM_FORECAST_TRACKING = build_query(
    STANDARD_JULY,
    JULY_ACTUALS,
    f"""SELECT k AS series_key, {DAY} AS obs_date, v AS actual, forecast, v - forecast AS error,
               sum(v - forecast) OVER (PARTITION BY k ORDER BY pos) AS running_error
        FROM july LEFT JOIN lane_forecasts USING (k, pos)""",
)

STREAM_FILL_LINEAR = build_query(
    READINGS,
    series("slots"),
    f"""SELECT k AS terminal_id, {SLOT} AS slot_start, v AS amount, NOT known AS interpolated
        FROM slots_days""",
)

STREAM_MOVING_AVERAGE = build_query(
    READINGS,
    "windows AS (SELECT k, v, pos - pos % 3 - unnest([0, 3, 6, 9]) AS pos FROM slots)",
    f"""SELECT k AS terminal_id, {SLOT} AS window_start, count(*) AS n_slots, avg(v) AS mean_amount
        FROM windows GROUP BY ALL""",
)

STREAM_TERMINAL_OUTAGES = build_query(
    READINGS,
    """pairs AS (
        SELECT k AS terminal_id, lag(read_at) OVER (PARTITION BY k ORDER BY read_at) AS silent_from,
               read_at AS resumed_at
        FROM readings)""",
    """SELECT *, epoch_us(resumed_at - silent_from) // 1000000 AS silent_seconds
       FROM pairs WHERE epoch_us(resumed_at - silent_from) > 900000000""",
)

STREAM_ANOMALY_ALERTS = build_query(
    READINGS,
    standard_holt_winters_cte("slots", ratio=False, m=288),
    """judged AS (
        SELECT k, t, first_pos + t AS pos, fitted,
               sqrt(lag(sse) OVER (PARTITION BY k ORDER BY t) / greatest(t - 288, 1)) AS rmse
        FROM slots_steps JOIN slots_input USING (k))""",
    f"""SELECT k AS terminal_id, {SLOT} AS slot_start, v AS amount, fitted, rmse
        FROM judged JOIN slots USING (k, pos)
        WHERE t >= 576 AND abs(v - fitted) > 4 * rmse + 0.01""",
)
