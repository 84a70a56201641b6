"""DuckDB reference SQL for the trend, seasonality and autocorrelation queries."""

from forecastframe.plans.customs_sql import (
    DAY,
    LANES,
    READINGS,
    SLOT,
    centred_moving_average,
    all_finite,
    series,
    initial_state_cte,
    build_query,
)


def _trend_cte(source: str) -> str:
    return f"""trended AS (
        SELECT k, m, len(y) AS n, list_min(y) AS lowest,
               first_pos + unnest(range(len(y))) AS pos, unnest(y) AS v,
               unnest([{centred_moving_average("t")} FOR t IN range(len(y))]) AS trend
        FROM ({source}))"""


_LANE_TRENDS = ",\n".join(
    [LANES, series("lane"), _trend_cte("SELECT *, 7 AS m FROM lane_series")]
)
_VECTOR_TRENDS = _trend_cte(
    f"""SELECT series_id AS k, 0 AS first_pos, vals AS y, season_len AS m
        FROM series_vectors WHERE season_len >= 1 AND {all_finite("vals")}"""
)

WEIGHTED_MOVING_AVERAGE = build_query(
    LANES,
    series("lane"),
    "starts AS (SELECT *, unnest(range(len(y) - 3)) AS t FROM lane_series)",
    f"""SELECT k AS series_key, {DAY} AS window_start,
               list_dot_product(y[t + 1:t + 4], [0.1, 0.2, 0.3, 0.4]::DOUBLE[]) AS smoothed
        FROM (SELECT *, first_pos + t AS pos FROM starts)""",
)

CENTERED_MOVING_AVERAGE = build_query(
    READINGS,
    series("slots"),
    _trend_cte("SELECT *, 288 AS m FROM slots_series"),
    f"SELECT k AS terminal_id, {SLOT} AS slot_start, trend FROM trended WHERE trend IS NOT NULL",
)

DETREND = build_query(
    _VECTOR_TRENDS,
    """SELECT k AS series_id, pos, trend, v - trend AS difference,
              if(abs(trend) < 1e-9, NULL, v / trend) AS ratio
       FROM trended""",
)

SEASONAL_MEANS = build_query(
    _LANE_TRENDS,
    """SELECT k AS series_key, pos % 7 AS phase, count(trend) AS n_days,
              avg(v - trend) AS mean_difference
       FROM trended WHERE n >= 14 GROUP BY ALL""",
)

SEASONAL_INDICES = build_query(
    _VECTOR_TRENDS,
    """means AS (
        SELECT k, pos % m AS phase, avg(v - trend) AS difference,
               avg(v / trend) FILTER (lowest > 0) AS ratio
        FROM trended WHERE n >= 2 * m::BIGINT GROUP BY ALL)""",
    """SELECT k AS series_id, phase, difference - avg(difference) OVER own AS additive_index,
              ratio / avg(ratio) OVER own AS multiplicative_index
       FROM means WINDOW own AS (PARTITION BY k)""",
)

LINEAR_TREND = build_query(
    LANES,
    series("lane"),
    "numbered AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY pos) AS x FROM lane_days)",
    """SELECT k AS series_key, count(*) AS n_values,
              if(n_values > 1, regr_intercept(v, x), NULL) AS intercept,
              if(n_values > 1, regr_slope(v, x), NULL) AS slope
       FROM numbered GROUP BY k""",
)

HW_INITIAL_STATE = build_query(
    f"""first_input AS (
        SELECT {{'id': series_id, 'ratio': ratio}} AS k, ratio, season_len::BIGINT AS m,
               vals[1:2 * m] AS y
        FROM (SELECT *, unnest([false, true]) AS ratio FROM series_vectors)
        WHERE m >= 1 AND len(y) = 2 * m AND {all_finite("y")} AND (NOT ratio OR list_min(y) > 0))""",
    initial_state_cte("first"),
    """SELECT k.id AS series_id, if(k.ratio, 'multiplicative', 'additive') AS model_type,
              unnest(range(len(s))) AS phase, l AS level, b AS trend, unnest(s) AS season
       FROM first_start""",
)

SEASONAL_ADJUSTMENT = build_query(
    _LANE_TRENDS,
    "used AS (SELECT *, pos % 7 AS phase FROM trended WHERE n >= 14 AND lowest > 0)",
    """effects AS (
        SELECT k, phase, avg(v / trend) / avg(avg(v / trend)) OVER (PARTITION BY k) AS seasonal
        FROM used GROUP BY k, phase)""",
    f"""SELECT k AS series_key, {DAY} AS obs_date, v AS amount, trend, seasonal,
               v / seasonal AS adjusted, adjusted / trend AS remainder
        FROM used JOIN effects USING (k, phase)""",
)

DETECT_SEASON_LENGTH = build_query(
    f"""changes AS (
        SELECT *, [vals[t + 1] - vals[t] FOR t IN range(1, len(vals))] AS z
        FROM series_vectors WHERE len(vals) >= 9 AND {all_finite("vals")})""",
    """centred AS (
        SELECT series_id, season_len, [x - mean FOR x IN z] AS u, unnest([4, 7, 12]) AS m
        FROM (SELECT *, list_avg(z) AS mean FROM changes)
        WHERE list_max(z) - list_min(z) > 1e-9 * list_max([abs(x) FOR x IN vals]))""",
    """leaders AS (
        SELECT *, list_dot_product(u[m + 1:], u[1:greatest(len(u) - m, 0)])
                  / list_dot_product(u, u) AS score
        FROM centred WHERE len(u) >= 2 * m
        QUALIFY score >= max(score) OVER (PARTITION BY series_id) - 1e-9)""",
    """SELECT series_id, min(m) AS best_len, arg_min(score, m) AS score,
              best_len IS NOT DISTINCT FROM season_len AS matches_declared
       FROM leaders GROUP BY series_id, season_len""",
)
