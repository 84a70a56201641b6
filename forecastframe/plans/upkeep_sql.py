"""DuckDB SQL that computes the expected final contents of the incremental tables in one pass."""

from forecastframe.plans.customs_sql import (
    DAY,
    LANES,
    START_DATE,
    PRICED,
    STANDARD_JULY,
    forecasts,
    month_end_forecasts_cte,
    standard_holt_winters_cte,
    build_query,
    daily_totals_cte,
)

DAILY_TOTALS_UPSERT = build_query(
    PRICED,
    """SELECT series_key, obs_date, count(*) AS n_obs, sum(price) AS amount,
              max(received_at) AS last_received_at
       FROM priced WHERE series_key IS NOT NULL GROUP BY ALL""",
)

HW_STATE_ROLL_FORWARD = build_query(
    LANES,
    daily_totals_cte(
        "longer",
        "2018-07-31",
        "series_key IN (SELECT k FROM lane GROUP BY k HAVING max(pos) - min(pos) + 1 >= 14)",
    ),
    standard_holt_winters_cte("longer", ratio=False),
    f"""SELECT k AS series_key, isodow({START_DATE} + (first_pos + phase)::INT) AS day_of_week,
               {START_DATE} + last_pos::INT AS last_date, l AS level, b AS trend,
               s[phase + 1] AS season
        FROM (SELECT *, unnest(range(7)) AS phase FROM longer_final)""",
)

REFRESH_LATE_SERIES = build_query(
    STANDARD_JULY,
    daily_totals_cte("early", where="received_at < '2018-07-01'"),
    daily_totals_cte("late", where="received_at >= '2018-07-01'"),
    standard_holt_winters_cte("early", ratio=True),
    forecasts("early"),
    f"""SELECT k AS series_key, {DAY} AS forecast_date, earlier.forecast AS previous_forecast,
               latest.forecast, k IN (SELECT k FROM late) AS refreshed
        FROM lane_forecasts latest LEFT JOIN early_forecasts earlier USING (k, pos)""",
)

FORECAST_BACKFILL_RESTART = build_query(
    PRICED,
    month_end_forecasts_cte("received_at::DATE <= origin"),
    f"""SELECT k.origin AS origin_date, k.lane AS series_key, {DAY} AS forecast_date, forecast
        FROM past_forecasts""",
)
