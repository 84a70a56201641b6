"""DuckDB reference SQL for the stationarity tests and the fixed-coefficient ARIMA queries."""

from forecastframe.plans.customs_sql import all_finite, build_query

_DIFFERENCED = """[CASE d WHEN 0 THEN y[t] WHEN 1 THEN y[t] - y[t - 1]
                          ELSE y[t] - y[t - 1] - (y[t - 1] - y[t - 2]) END
                   FOR t IN range(d + 1, len(y) + 1)]"""
# The 95% critical values of the chi-square distribution for 1 to 14 degrees of freedom.
_CHI_SQUARE_95 = """[3.841458821, 5.991464547, 7.814727903, 9.487729037, 11.070497694,
    12.591587244, 14.067140449, 15.507313056, 16.918977605, 18.307038053, 19.675137573,
    21.026069817, 22.362032495, 23.684791305]"""


def _weighted_sum(weights: str, term: str) -> str:
    return f"coalesce(list_sum([{weights}[i] * {term} FOR i IN range(1, len({weights}) + 1)]), 0)"


def _lagged_product(lag: str) -> str:
    return f"list_dot_product(u[{lag} + 1:], u[1:len(u) - {lag}])"


# ``shocks`` holds the last q residuals, newest first.
_SCORED = f"""listed AS (
    SELECT spec_id, series_id, d, intercept, coalesce(ar, []) AS ar, coalesce(ma, []) AS ma,
           vals AS y
    FROM arima_settings JOIN series_vectors USING (series_id) WHERE d BETWEEN 0 AND 2),
specs AS MATERIALIZED (
    SELECT *, coalesce(intercept, 0) AS c, len(ar) AS p, len(ma) AS q, len(y) - d AS n,
           {_DIFFERENCED} AS z
    FROM listed WHERE n > p AND {all_finite("([c] || ar || ma)")} AND {all_finite("y")}),
steps AS (
    SELECT spec_id, p - 1 AS t, NULL::DOUBLE AS e, [0::DOUBLE FOR x IN ma] AS shocks,
           0::DOUBLE AS css
    FROM specs
    UNION ALL
    SELECT spec_id, t + 1, shock, ([shock] || shocks)[1:q], css + shock * shock
    FROM (SELECT spec_id, t, q, shocks, css,
                 z[t + 2] - c - {_weighted_sum("ar", "z[t + 2 - i]")}
                              - {_weighted_sum("ma", "shocks[i]")} AS shock
          FROM steps JOIN specs USING (spec_id) WHERE t + 1 < n)),
scored AS (
    SELECT *, css / (n - p) AS sigma2,
           if(sigma2 < 1e-12, NULL, -n / 2 * (ln(2 * pi() * greatest(sigma2, 1e-12)) + 1))
               AS log_likelihood
    FROM steps JOIN (SELECT *, n - 1 AS t FROM specs) USING (spec_id, t))"""

ARIMA_LOG_LIKELIHOOD = build_query(
    _SCORED, "SELECT spec_id, series_id, css, sigma2, log_likelihood FROM scored"
)

ARIMA_AIC = build_query(
    _SCORED,
    """SELECT spec_id, series_id, d,
              2 * (p + q + (intercept IS NOT NULL)::INT) - 2 * log_likelihood AS aic,
              if(aic IS NULL, NULL, row_number() OVER (
                  PARTITION BY series_id, d ORDER BY aic NULLS LAST, spec_id)) AS aic_rank
       FROM scored""",
)

ARIMA_FITTED = build_query(
    _SCORED,
    "entries AS (SELECT spec_id, d, unnest(range(len(y))) AS pos, unnest(y) AS amount FROM specs)",
    """SELECT spec_id, pos, amount, amount - e AS fitted, e AS residual
       FROM (SELECT *, pos - d AS t FROM entries) LEFT JOIN steps USING (spec_id, t)""",
)

# Run each model twice: from its history for the forecast, and from a zero state with a unit
# shock for the impulse response.
ARIMA_FORECAST = build_query(
    _SCORED,
    f"""runs AS (
        SELECT spec_id, false AS shocked, 0 AS step, d, c, ar, ma, shocks,
               list_reverse(z)[1:p] AS recent, y[-1] AS now, coalesce(y[-2], 0) AS before
        FROM scored
        UNION ALL
        SELECT spec_id, true, 0, d, 0, ar, ma, [0 FOR x IN ma], [0 FOR x IN ar], 0, 0 FROM scored),
    paths AS (
        FROM runs
        UNION ALL
        SELECT spec_id, shocked, step + 1, d, c, ar, ma, ([shock] || shocks)[1:len(ma)],
               ([change] || recent)[1:len(ar)],
               change + CASE d WHEN 0 THEN 0 WHEN 1 THEN now ELSE 2 * now - before END, now
        FROM (SELECT *, (shocked AND step = 0)::DOUBLE AS shock,
                     shock + c + {_weighted_sum("ar", "recent[i]")}
                               + {_weighted_sum("ma", "shocks[i]")} AS change
              FROM paths WHERE step < 31))""",
    """SELECT spec_id, step, path.now AS forecast,
              sqrt(sigma2 * sum(psi.now * psi.now) OVER (PARTITION BY spec_id ORDER BY step))
                  AS std_error
       FROM paths path JOIN paths psi USING (spec_id, step) JOIN scored USING (spec_id)
       WHERE step > 0 AND psi.shocked AND NOT path.shocked""",
)

ARIMA_RESIDUAL_CHECK = build_query(
    _SCORED,
    """centred AS (
        SELECT spec_id, list(u ORDER BY t) AS u, count(*) AS m
        FROM (SELECT spec_id, t, e - avg(e) OVER (PARTITION BY spec_id) AS u
              FROM steps WHERE e IS NOT NULL)
        GROUP BY spec_id HAVING m > 14)""",
    f"""SELECT spec_id, m AS n_residuals,
               if({_lagged_product("0")} / m < 1e-12, NULL, m * (m + 2) * list_sum(
                   [pow({_lagged_product("j")} / {_lagged_product("0")}, 2) / (m - j)
                    FOR j IN range(1, 15)])) AS ljung_box,
               greatest(1, 14 - p - q) AS dof,
               ljung_box > {_CHI_SQUARE_95}[dof] AS autocorrelated
        FROM centred JOIN specs USING (spec_id)""",
)

ARIMA_DIFFERENCING_ORDER = build_query(
    f"""differenced AS (
        SELECT *, {_DIFFERENCED} AS z, list_avg(z) AS mean
        FROM (SELECT series_id, vals AS y, unnest([0, 1, 2]) AS d FROM series_vectors
              WHERE len(vals) >= 10 AND {all_finite("vals")}))""",
    """centred AS (
        SELECT series_id, d, [x - mean FOR x IN z] AS u, len(z) AS n,
               floor(4 * pow(n / 100, 0.25))::INT AS lags,
               list_max(z) - list_min(z) <= 1e-9 * list_max([abs(x) FOR x IN y]) AS flat
        FROM differenced)""",
    """running AS (
        SELECT series_id, d, sum(x) OVER (PARTITION BY series_id, d ORDER BY t) AS s
        FROM (SELECT series_id, d, unnest(u) AS x, unnest(range(n)) AS t FROM centred))""",
    f"""tested AS (
        SELECT series_id, d,
               if(flat, NULL, squares / n / list_sum(
                   [if(j = 0, 1, 2 * (1 - j / (lags + 1))) * {_lagged_product("j")}
                    FOR j IN range(lags + 1)])) AS kpss,
               flat OR kpss < 0.463 AS stationary
        FROM centred
        JOIN (SELECT series_id, d, sum(s * s) AS squares FROM running GROUP BY ALL)
            USING (series_id, d))""",
    """SELECT *, d = min(if(stationary, d, 2)) OVER (PARTITION BY series_id) AS chosen
       FROM tested""",
)
