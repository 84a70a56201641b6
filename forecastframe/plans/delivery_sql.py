"""DuckDB SQL for the file source, text sink and request handling queries."""

from forecastframe.plans.customs_sql import (
    ADDITIVE_JULY,
    CSV_ROWS,
    DAY,
    PRICED,
    build_query,
)

CSV_SOURCE = build_query(CSV_ROWS, "FROM csv_rows")

FORECAST_RUN_AUDIT = build_query(
    CSV_ROWS,
    """lines AS (
        SELECT *, acpt_date::DATE AS day, day BETWEEN '2018-01-01' AND '2018-06-30' AS inside,
               inside AND price IS NOT NULL AND row_number() OVER (
                   PARTITION BY series_key, day ORDER BY price IS NULL, acpt_date DESC, price DESC
               ) = 1 AS used
        FROM csv_rows)""",
    """counts AS (
        SELECT series_key, min(price) FILTER (used) AS lowest, count(*) AS n_lines,
               count(*) FILTER (NOT inside) AS n_outside,
               count(*) FILTER (inside AND price IS NULL) AS n_unpriced,
               count(*) FILTER (used) AS n_used,
               n_lines - n_outside - n_unpriced - n_used AS n_superseded,
               coalesce(max(day) FILTER (used) - min(day) FILTER (used) + 1 - n_used, 0) AS n_filled
        FROM lines GROUP BY series_key)""",
    """SELECT series_key,
              CASE WHEN n_used + n_filled < 14 THEN 'too_short'
                   WHEN lowest <= 0 THEN 'non_positive' ELSE 'ok' END AS status,
              * EXCLUDE (series_key, lowest), if(status = 'ok', 31, 0)::BIGINT AS n_forecasts
       FROM counts
       UNION ALL
       SELECT '', 'rejected', count(*) - (SELECT count(*) FROM csv_rows), 0, 0, 0, 0, 0, 0
       FROM extract_lines WHERE line_text != 'ACPT_DATE,key,DCLR_USD_PRC'""",
)

FORECAST_TEXT_SINK = build_query(
    ADDITIVE_JULY,
    f"SELECT k AS series_key, step, {DAY} AS forecast_date, forecast FROM lane_forecasts",
)

VALIDATE_FORECAST_REQUESTS = """
    SELECT DISTINCT request_id,
           CASE WHEN series_key IS NULL THEN 'bad_key'
                WHEN coalesce(model_name, '') NOT IN ('holtwinters', 'arima') THEN 'bad_model_name'
                WHEN model_name = 'holtwinters'
                     AND lower(coalesce(model_type, '')) NOT IN ('additive', 'multiplicative')
                    THEN 'bad_model_type'
                WHEN model_name = 'holtwinters' AND coalesce(season_len, 0) < 1 THEN 'bad_period'
                WHEN coalesce(horizon, 0) < 1 THEN 'bad_horizon'
                WHEN coalesce(start_time::DATE > end_time::DATE, true) THEN 'bad_range'
                ELSE 'ok' END AS status,
           if(status = 'ok', end_time::DATE - start_time::DATE + 1, NULL) AS n_days
    FROM forecast_requests"""

TRAINING_WINDOW = build_query(
    PRICED,
    """calendar AS (
        SELECT request_id, series_key, pos, start_time::DATE + pos::INT AS obs_date
        FROM (SELECT *, unnest(range(end_time::DATE - start_time::DATE + 1)) AS pos
              FROM (SELECT DISTINCT * FROM forecast_requests WHERE series_key IS NOT NULL)))""",
    """SELECT request_id, calendar.pos, obs_date, sum(price) AS amount
       FROM calendar LEFT JOIN priced USING (series_key, obs_date) GROUP BY ALL""",
)

FORECAST_CALENDAR = """
    SELECT request_id, step,
           strftime(end_time::DATE + step::INT, '%Y-%m-%d %H:%M:%S') AS day_label,
           strftime(end_time + to_minutes(5 * step), '%Y-%m-%d %H:%M:%S') AS five_minute_label
    FROM (SELECT *, unnest(range(1, horizon + 1)) AS step
          FROM (SELECT DISTINCT * FROM forecast_requests WHERE end_time IS NOT NULL))"""
