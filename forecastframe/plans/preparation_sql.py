"""DuckDB SQL for the queries that read, align, reshape, fill and validate time series."""

from forecastframe.plans.customs_sql import (
    DAY,
    LANES,
    START_DATE,
    PRICED,
    READINGS,
    SLOT,
    grid_cte,
    number,
    build_query,
)

CAST_VALUE = f"""
    SELECT DISTINCT decl_id, {number("dclr_usd_prc")} AS price,
           CASE WHEN price IS NOT NULL THEN 'ok'
                WHEN coalesce(trim(dclr_usd_prc, ' '), '') = '' THEN 'missing'
                ELSE 'malformed' END AS status
    FROM declarations"""

CONSTANT_KEY = build_query(
    PRICED,
    """SELECT 'total' AS series_key, obs_date, count(*) AS n_obs, sum(price) AS amount
       FROM priced WHERE pos BETWEEN 0 AND 180 GROUP BY obs_date""",
)

UNIFORM_INDEX = build_query(
    LANES,
    f"""SELECT pos, {DAY} AS obs_date, count(k) AS n_keys
        FROM range(181) calendar(pos) LEFT JOIN lane USING (pos) GROUP BY pos""",
)

ALIGN_TO_INDEX = build_query(
    LANES,
    grid_cte("lane", 181),
    f"""SELECT series_key, {DAY} AS obs_date, pos, count(price) AS n_obs,
               last(price ORDER BY acpt_date, price) AS last_price, sum(price) AS sum_price,
               avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
        FROM (SELECT k AS series_key, pos FROM lane_grid) LEFT JOIN priced USING (series_key, pos)
        GROUP BY series_key, pos""",
)

# New York switched from UTC-5 to UTC-4 (DST) on 2018-03-11 at 07:00 UTC.
ALIGN_LOCAL_DAYS = build_query(
    PRICED,
    f"""zoned AS (
        SELECT zone_name, office_code, price, (acpt_date + to_hours(
            CASE WHEN zone_name = '+09:00' THEN 9
                 WHEN acpt_date < '2018-03-11 07:00:00' THEN -5
                 ELSE -4 END))::DATE - {START_DATE} AS pos
        FROM (SELECT *, unnest(['+09:00', 'America/New_York']) AS zone_name FROM priced))""",
    """calendar AS (
        SELECT *, unnest(range(181)) AS pos
        FROM (SELECT DISTINCT zone_name, office_code FROM zoned
              WHERE office_code IS NOT NULL AND pos BETWEEN 0 AND 180))""",
    f"""SELECT zone_name, office_code, {DAY} AS local_date, pos,
               local_date + to_hours(CASE WHEN zone_name = '+09:00' THEN -9
                                          WHEN local_date <= '2018-03-11' THEN 5
                                          ELSE 4 END) AS day_start,
               count(price) AS n_obs, sum(price) AS amount
        FROM calendar LEFT JOIN zoned USING (zone_name, office_code, pos)
        GROUP BY zone_name, office_code, pos""",
)

ALIGN_FIVE_MINUTES = build_query(
    READINGS,
    grid_cte("slots", 1152),
    f"""SELECT k AS terminal_id, {SLOT} AS slot_start, pos,
               coalesce(n_readings, 0) AS n_readings, slots.v AS amount
        FROM slots_grid LEFT JOIN slots USING (k, pos)""",
)

ALIGN_WEEKLY_BY_OFFICE = build_query(
    PRICED,
    """weekly AS (
        SELECT series_key, office_code, pos // 7 AS pos, price FROM priced
        WHERE series_key IS NOT NULL AND office_code IS NOT NULL
          AND obs_date BETWEEN '2018-01-01' AND '2018-07-01')""",
    """calendar AS (
        SELECT *, unnest(range(26)) AS pos
        FROM (SELECT DISTINCT series_key, office_code FROM weekly))""",
    f"""SELECT series_key, office_code, {START_DATE} + 7 * pos::INT AS week_start, pos,
               count(price) AS n_obs, sum(price) AS amount
        FROM calendar LEFT JOIN weekly USING (series_key, office_code, pos) GROUP BY ALL""",
)

PREPARE_SERIES = build_query(
    LANES,
    grid_cte("lane", 181),
    f"""SELECT k AS series_key, {DAY} AS obs_date, pos, line AS amount,
               v IS NULL AND line IS NOT NULL AS interpolated
        FROM lane_grid""",
)

COLLECT_SERIES = build_query(
    LANES,
    grid_cte("lane", 181),
    f"""SELECT k AS series_key, {START_DATE} AS start_date, list(v ORDER BY pos) AS vals,
               count(v) AS n_known
        FROM lane_grid GROUP BY k""",
)

_ENTRIES = """entries AS (
    SELECT *, if(isfinite(entry), entry, NULL) AS amount
    FROM (SELECT * EXCLUDE (vals), len(vals) AS n, unnest(range(len(vals))) AS pos,
                 unnest(vals) AS entry
          FROM series_vectors))"""

FLATTEN_SERIES = build_query(
    _ENTRIES,
    """SELECT series_id, pos,
              (start_date + CASE step_unit WHEN 'day' THEN to_days(pos::INT)
                                           WHEN 'month' THEN to_months(pos::INT)
                                           WHEN 'quarter' THEN to_months(3 * pos::INT)
                            END)::DATE AS obs_date,
              amount
       FROM entries""",
)

SERIES_TAIL = build_query(
    _ENTRIES,
    """SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY pos) AS step,
              pos, amount
       FROM entries WHERE pos >= n - 31""",
)

FILL_LINEAR = build_query(
    """shipped AS (
        SELECT l_suppkey AS k, l_shipdate::DATE - DATE '1995-01-01' AS pos,
               sum(l_extendedprice) AS v
        FROM lineitem
        WHERE l_suppkey IS NOT NULL AND isfinite(l_extendedprice)
          AND l_shipdate::DATE BETWEEN '1995-01-01' AND '2001-12-31'
        GROUP BY ALL)""",
    grid_cte("shipped", "DATE '2002-01-01' - DATE '1995-01-01'"),
    """SELECT k AS l_suppkey, DATE '1995-01-01' + pos::INT AS obs_date, line AS amount,
              v IS NULL AND line IS NOT NULL AS interpolated
       FROM shipped_grid""",
)

FILL_NEAREST = build_query(
    LANES,
    grid_cte("lane", 181),
    "sided AS (SELECT *, coalesce(pos - p0 <= p1 - pos, p1 IS NULL) AS earlier FROM lane_grid)",
    f"""SELECT k AS series_key, {DAY} AS obs_date, if(earlier, v0, v1) AS amount,
               {START_DATE} + if(earlier, p0, p1)::INT AS source_date
        FROM sided""",
)

FILL_NEXT = build_query(
    """active AS (
        SELECT user_id AS k, ts::DATE - DATE '2024-01-01' AS pos, sum(value) AS v FROM events
        WHERE user_id IS NOT NULL AND isfinite(value) AND pos BETWEEN 0 AND 29 GROUP BY ALL)""",
    grid_cte("active", 30),
    """SELECT k AS user_id, DATE '2024-01-01' + pos::INT AS obs_date, v1 AS amount,
              DATE '2024-01-01' + p1::INT AS source_date
       FROM active_grid""",
)

FILL_PREVIOUS = build_query(
    READINGS,
    grid_cte("slots", 1152),
    f"""SELECT k AS terminal_id, {SLOT} AS slot_start, v0 AS amount,
               slot_start - to_minutes(5 * (pos - p0)) AS source_start
        FROM slots_grid""",
)

GAP_RUNS = build_query(
    LANES,
    grid_cte("lane", 181),
    f"""SELECT k AS series_key, min({DAY}) AS gap_start, max({DAY}) AS gap_end,
               count(*) AS gap_days,
               CASE WHEN p0 IS NULL THEN 'leading' WHEN p1 IS NULL THEN 'trailing'
                    ELSE 'inner' END AS gap_kind
        FROM lane_grid WHERE v IS NULL GROUP BY k, p0, p1""",
)

FILL_METHOD_ERRORS = build_query(
    LANES,
    """hidden AS (
        SELECT *, lag(pos) OVER w AS p0, lag(v) OVER w AS v0,
               lead(pos) OVER w AS p1, lead(v) OVER w AS v1
        FROM lane WINDOW w AS (PARTITION BY k ORDER BY pos) QUALIFY p0 < p1)""",
    """guesses AS (
        SELECT k, v, unnest(['previous', 'next', 'nearest', 'linear']) AS fill_method,
               unnest([v0, v1, if(pos - p0 <= p1 - pos, v0, v1),
                       v0 + (v1 - v0) * (pos - p0) / (p1 - p0)]) AS guess
        FROM hidden)""",
    """SELECT k AS series_key, fill_method, count(*) AS n_days, avg(abs(v - guess)) AS mae,
              sqrt(avg(pow(v - guess, 2))) AS rmse
       FROM guesses GROUP BY ALL""",
)

SERIES_SCREENING = build_query(
    LANES,
    f"""SELECT series_key, count(v) AS n_known, min({DAY}) AS first_date, max({DAY}) AS last_date,
               coalesce(max(pos) - min(pos) + 1, 0) AS n_values, n_known < n_values AS has_gaps,
               CASE WHEN n_values < 14 THEN 'too_short' WHEN min(v) <= 0 THEN 'non_positive'
                    ELSE 'ok' END AS hw_status,
               if(n_values < 10, 'too_short', 'ok') AS arima_status
        FROM (SELECT DISTINCT series_key FROM declarations WHERE series_key IS NOT NULL)
        LEFT JOIN lane ON k = series_key GROUP BY series_key""",
)
