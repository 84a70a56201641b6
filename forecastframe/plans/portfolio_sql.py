"""DuckDB SQL for the goods group and office queries."""

from forecastframe.plans.customs_sql import (
    DAY,
    GOODS_GROUPS,
    PRICED,
    STANDARD_JULY,
    forecasts,
    standard_holt_winters_cte,
    build_query,
)

FORECAST_RECONCILIATION = build_query(
    STANDARD_JULY,
    GOODS_GROUPS,
    "members AS (FROM lane JOIN listed USING (k) WHERE k IN (SELECT k FROM lane_final))",
    "whole AS (SELECT goods_group AS k, pos, sum(v) AS v FROM members GROUP BY goods_group, pos)",
    standard_holt_winters_cte("whole", ratio=True),
    forecasts("whole"),
    """shares AS (
        SELECT k, goods_group, sum(v) / sum(sum(v)) OVER (PARTITION BY goods_group) AS share
        FROM members GROUP BY k, goods_group)""",
    f"""SELECT k AS series_key, {DAY} AS forecast_date, goods_group, forecast AS base_forecast,
               group_forecast,
               forecast + share * (
                   group_forecast - sum(forecast) OVER (PARTITION BY goods_group, pos)
               ) AS reconciled
        FROM lane_forecasts JOIN shares USING (k)
        LEFT JOIN (SELECT k AS goods_group, pos, forecast AS group_forecast FROM whole_forecasts)
            USING (goods_group, pos)""",
)

TOP_GROWTH_KEYS = build_query(
    STANDARD_JULY,
    GOODS_GROUPS,
    f"""means AS (
        SELECT k, list_avg(list_reverse(y)[1:28]) AS recent_mean, forecast_mean,
               forecast_mean - recent_mean AS growth
        FROM lane_series
        JOIN (SELECT k, avg(forecast) AS forecast_mean FROM lane_forecasts GROUP BY k) USING (k)
        WHERE k IN (SELECT k FROM lane WHERE month({DAY}) = 6))""",
    """SELECT goods_group,
              row_number() OVER (PARTITION BY goods_group ORDER BY growth DESC, k) AS growth_rank,
              k AS series_key, recent_mean, forecast_mean, growth
       FROM means JOIN listed USING (k) QUALIFY growth_rank <= 10""",
)

LATE_ARRIVAL_NOWCAST = build_query(
    PRICED,
    """booked AS (
        SELECT office_code AS k, pos, received_at::DATE - obs_date AS delay, sum(price) AS price
        FROM priced
        WHERE office_code IS NOT NULL AND pos BETWEEN 0 AND 180 AND received_at < '2018-07-01'
        GROUP BY ALL)""",
    """growths AS (
        SELECT k, wait, sum(price) FILTER (delay <= wait) AS before,
               sum(price) FILTER (delay <= wait + 1) AS after,
               if(before >= 0.005 AND after >= 0.005, after / before, 1) AS growth
        FROM (SELECT *, unnest(range(180 - pos)) AS wait FROM booked) GROUP BY k, wait)""",
    """office AS (
        SELECT k, pos, reported,
               coalesce((SELECT product(growth) FROM growths
                         WHERE growths.k = days.k AND wait >= 180 - pos), 1) AS factor
        FROM (SELECT k, pos, sum(price) AS reported FROM booked GROUP BY ALL) AS days)""",
    "completed AS (SELECT *, reported * factor AS v FROM office)",
    standard_holt_winters_cte("completed", ratio=True),
    forecasts("completed"),
    f"""SELECT k AS office_code, {DAY} AS obs_date, reported, factor, v AS estimate FROM completed
        UNION ALL SELECT k, {DAY}, NULL, NULL, forecast FROM completed_forecasts""",
)
