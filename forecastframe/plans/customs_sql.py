"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They implement the textbook definitions with joins and recursion, and share no formulas with the
Spark code. Throughout, ``k`` is the series key, ``pos`` the time index position and ``v`` the value.
"""

from forecastframe.plans.customs import END_OF_JUNE

START_DATE = "DATE '2018-01-01'"
DAY = f"{START_DATE} + pos::INT"
SLOT = "TIMESTAMP '2018-06-27' + to_minutes(5 * pos)"
MONTH_ENDS = "unnest([DATE '2018-03-31', DATE '2018-04-30', DATE '2018-05-31', DATE '2018-06-30'])"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite decimal number, or null if invalid."""
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    is_decimal = rf"regexp_full_match(trim({text}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


PRICED = f"""priced AS (
    SELECT *, acpt_date::DATE AS obs_date, acpt_date::DATE - {START_DATE} AS pos
    FROM (SELECT DISTINCT * EXCLUDE (goods_desc), {number("dclr_usd_prc")} AS price
          FROM declarations)
    WHERE price IS NOT NULL AND acpt_date IS NOT NULL)"""

READINGS = """readings AS (
    SELECT DISTINCT terminal_id AS k, read_at, usd_amount,
           epoch_us(read_at - TIMESTAMP '2018-06-27') // 300000000 AS pos
    FROM terminal_readings
    WHERE isfinite(usd_amount) AND read_at::DATE BETWEEN '2018-06-27' AND '2018-06-30'),
slots AS (
    SELECT k, pos, last(usd_amount ORDER BY read_at, usd_amount) AS v, count(*) AS n_readings
    FROM readings GROUP BY ALL)"""


def _unquote(field: str) -> str:
    return f"""if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field})"""


_FIELD = '("(?:[^"]|"")*"|[^",]*)'
CSV_ROWS = rf"""fields AS (
    SELECT file_name,
           unnest(regexp_extract(line_text, '^{_FIELD},{_FIELD},{_FIELD}$', ['a', 'b', 'c']))
    FROM extract_lines),
csv_rows AS (
    SELECT file_name,
           try_strptime({_unquote("a")}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS acpt_date,
           {_unquote("b")} AS series_key,
           {number(_unquote("c"))} AS price
    FROM fields
    WHERE regexp_full_match({_unquote("a")}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
      AND acpt_date IS NOT NULL AND series_key != '')"""


def daily_totals_cte(
    name: str, end_date: str = "2018-06-30", where: str = "true"
) -> str:
    """Build a CTE of daily totals per lane from ``START_DATE`` through ``end_date``."""
    return f"""{name} AS (
        SELECT series_key AS k, pos, sum(price) AS v FROM priced
        WHERE series_key IS NOT NULL AND obs_date BETWEEN {START_DATE} AND '{end_date}' AND {where}
        GROUP BY ALL)"""


def grid_cte(source: str, size: int | str) -> str:
    """Build a CTE that reindexes ``source`` to all positions below ``size``.

    Each row includes the nearest non-null slot on either side.
    """
    return f"""{source}_grid AS (
        SELECT k, pos, v,
               last_value(if(v IS NULL, NULL, pos) IGNORE NULLS) OVER rising AS p0,
               last_value(v IGNORE NULLS) OVER rising AS v0,
               last_value(if(v IS NULL, NULL, pos) IGNORE NULLS) OVER falling AS p1,
               last_value(v IGNORE NULLS) OVER falling AS v1,
               coalesce(v, v0 + (v1 - v0) * (pos - p0) / (p1 - p0)) AS line
        FROM (SELECT k, unnest(range({size})) AS pos FROM (SELECT DISTINCT k FROM {source}))
        LEFT JOIN {source} USING (k, pos)
        WINDOW rising AS (PARTITION BY k ORDER BY pos),
               falling AS (PARTITION BY k ORDER BY pos DESC))"""


def series(source: str) -> str:
    """Build CTEs that interpolate ``source`` between its first and last slots.

    ``_days`` has one row per slot and ``_series`` has one list per series.
    """
    return f"""{grid_cte(source, f"(SELECT max(pos) + 1 FROM {source})")},
    {source}_days AS (
        SELECT k, pos, line AS v, v IS NOT NULL AS known FROM {source}_grid WHERE line IS NOT NULL),
    {source}_series AS (
        SELECT k, min(pos) AS first_pos, list(v ORDER BY pos) AS y FROM {source}_days GROUP BY k)"""


def all_finite(values: str) -> str:
    """Return a SQL predicate that checks whether every element of a list is finite."""
    return f"len(list_filter({values}, lambda x: isfinite(x))) = len({values})"


def centred_moving_average(t: str) -> str:
    """Return SQL for the order-``m`` moving average of ``y`` centred on zero-based index ``t``.

    The result is null if the window extends past either end of the series.
    """
    start = f"{t} + 1 - m // 2"
    end = f"{t} + 1 + m // 2"
    endpoint_correction = f"if(m % 2 = 0, (y[{start}] + y[{end}]) / 2, 0)"
    mean = f"(list_sum(y[{start}:{end}]) - {endpoint_correction}) / m"
    return f"if({start} >= 1 AND {end} <= len(y), {mean}, NULL)"


def initial_state_cte(prefix: str) -> str:
    """Build the ``_start`` CTE: initial level ``l``, trend ``b`` and season ``s`` per ``_input`` row."""
    return f"""{prefix}_opening AS (
        SELECT k, m, ratio, t, y[t + 1] AS v, {centred_moving_average("t")} AS smooth
        FROM (SELECT k, m, ratio, y[1:2 * m] AS y, unnest(range(m // 2, 2 * m - m // 2)) AS t
              FROM {prefix}_input)),
    {prefix}_phases AS (
        SELECT k, t % m AS phase, avg(if(ratio, v / smooth, v - smooth)) AS mean,
               if(ratio, mean / avg(mean) OVER own, mean - avg(mean) OVER own) AS effect
        FROM {prefix}_opening GROUP BY k, ratio, phase WINDOW own AS (PARTITION BY k)),
    {prefix}_start AS (
        FROM (SELECT k, regr_intercept(smooth, t - m // 2 + 1) AS l,
                     regr_slope(smooth, t - m // 2 + 1) AS b
              FROM {prefix}_opening GROUP BY k)
        JOIN (SELECT k, list(effect ORDER BY phase) AS s FROM {prefix}_phases GROUP BY k)
            USING (k))"""


def holt_winters(prefix: str, settings_query: str) -> str:
    """Build the ``_steps`` and ``_final`` state CTEs for the valid rows of ``settings_query``.

    The query must return ``k``, ``first_pos``, ``y``, ``m``, the smoothing weights, and ``ratio``
    (true for a multiplicative model).
    """
    return f"""{prefix}_input AS MATERIALIZED (
        FROM ({settings_query})
        WHERE m >= 1 AND len(y) >= 2 * m::BIGINT AND {all_finite("y")}
          AND (NOT ratio OR list_min(y) > 0)),
    {initial_state_cte(prefix)},
    {prefix}_steps AS (
        SELECT k, m - 1 AS t, NULL::DOUBLE AS v, NULL::DOUBLE AS fitted, l, b, s,
               0::DOUBLE AS sse, false AS broken
        FROM {prefix}_start JOIN {prefix}_input USING (k)
        UNION ALL
        SELECT k, t + 1, now, guess, level, beta * (level - l) + (1 - beta) * b,
               s[1:phase] || [gamma * if(ratio, now / level, now - level) + (1 - gamma) * effect]
                          || s[phase + 2:],
               sse + (now - guess) * (now - guess), broken OR ratio AND 0 IN (effect, level)
        FROM (SELECT k, t, l, b, s, sse, broken, ratio, beta, gamma,
                     y[t + 2] AS now, (t + 1) % m AS phase, s[phase + 1] AS effect,
                     if(ratio, (l + b) * effect, l + b + effect) AS guess,
                     alpha * if(ratio, now / effect, now - effect) + (1 - alpha) * (l + b) AS level
              FROM {prefix}_steps JOIN {prefix}_input USING (k) WHERE t + 1 < len(y))),
    {prefix}_final AS (
        SELECT *, first_pos + t AS last_pos FROM {prefix}_steps
        JOIN (SELECT *, len(y) - 1 AS t FROM {prefix}_input) USING (k, t) WHERE NOT broken)"""


def standard_holt_winters_cte(source: str, ratio: bool, m: int = 7) -> str:
    """Build the ``holt_winters`` CTEs for ``source`` with alpha=0.3, beta=0.1 and gamma=0.1."""
    settings_query = f"""SELECT *, {m} AS m, {ratio} AS ratio,
        0.3::DOUBLE AS alpha, 0.1::DOUBLE AS beta, 0.1::DOUBLE AS gamma FROM {source}_series"""
    return f"{series(source)},\n{holt_winters(source, settings_query)}"


def forecasts(prefix: str, origin: int | str = END_OF_JUNE, horizon: int = 31) -> str:
    """Build the ``_forecasts`` CTE from the final states for ``horizon`` steps after ``origin``."""
    return f"""{prefix}_forecasts AS (
        SELECT k, step, {origin} + step AS pos, pos - last_pos AS ahead,
               s[(pos - first_pos) % m + 1] AS effect,
               if(ratio, (l + ahead * b) * effect, l + ahead * b + effect) AS forecast
        FROM (SELECT *, unnest(range(1, {horizon} + 1)) AS step FROM {prefix}_final))"""


LANES = f"{PRICED},\n{daily_totals_cte('lane')}"
STANDARD_JULY = (
    f"{LANES},\n{standard_holt_winters_cte('lane', ratio=True)},\n{forecasts('lane')}"
)
ADDITIVE_JULY = (
    f"{LANES},\n{standard_holt_winters_cte('lane', ratio=False)},\n{forecasts('lane')}"
)
JULY_ACTUALS = daily_totals_cte("july", "2018-07-31", "obs_date >= '2018-07-01'")
GOODS_GROUPS = """listed AS (
    SELECT k, coalesce(goods_group, 'unlisted') AS goods_group
    FROM (SELECT DISTINCT k FROM lane) LEFT JOIN series_catalog ON series_key = k)"""


def month_end_forecasts_cte(where: str = "true") -> str:
    """Build the ``past_forecasts`` CTE of standard forecasts from each month-end origin.

    The key ``k`` is a struct of ``lane`` and ``origin``.
    """
    return f"""past AS (
        SELECT {{'lane': series_key, 'origin': origin}} AS k, pos, sum(price) AS v
        FROM (SELECT *, {MONTH_ENDS} AS origin FROM priced)
        WHERE series_key IS NOT NULL AND obs_date BETWEEN {START_DATE} AND origin AND {where}
        GROUP BY ALL),
    {standard_holt_winters_cte("past", ratio=True)},
    {forecasts("past", f"(k.origin - {START_DATE})")}"""
