"""Process a table of forecast requests in a single batch.

A request has ``request_id``, ``series_key``, ``model_name``, ``model_type``, ``period``,
``horizon``, and the timezone-naive training bounds ``start_time`` and ``end_time``. Rows with the
same ``request_id`` are retries of one request. The history loader takes a daily index and returns
each ``series_key``'s slots on it, so only the requested date range is read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.models import MODEL_NAMES
from forecastframe.operators import arima, ensemble, holt_winters, reshape
from forecastframe.operators.balance import SALT_BUCKETS, repartition_by_keys
from forecastframe.operators.horizon import explode_forecast_paths
from forecastframe.time_index import ALL_DAYS, TimeIndex
from forecastframe.workspace import materialize, store

HistoryLoader = Callable[[TimeIndex], DataFrame]

_REPORT_COLUMNS = (*holt_winters.REPORT_COLUMNS, *arima.REPORT_COLUMNS)


@dataclass(frozen=True)
class ForecastResults:
    """The ``forecasts`` for successful requests, and the status of ``unanswered`` (failed) ones."""

    forecasts: DataFrame
    unanswered: DataFrame


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``status`` (``ok`` or first error) and, if valid, ``n_days``."""
    is_seasonal = "model_name = 'holtwinters'"
    status = f"""CASE
        WHEN series_key IS NULL THEN 'bad_key'
        WHEN (model_name IN {MODEL_NAMES}) IS NOT TRUE THEN 'bad_model_name'
        WHEN {is_seasonal} AND ({holt_winters.VALID_MODEL_TYPE}) IS NOT TRUE THEN 'bad_model_type'
        WHEN {is_seasonal} AND (period >= 1) IS NOT TRUE THEN 'bad_period'
        WHEN (horizon >= 1) IS NOT TRUE THEN 'bad_horizon'
        WHEN (start_pos <= origin) IS NOT TRUE THEN 'bad_range'
        ELSE 'ok' END"""
    validated = _with_bounds(requests.distinct()).withColumn("status", F.expr(status))
    return validated.withColumn(
        "n_days", F.expr("if(status = 'ok', origin - start_pos + 1, NULL)")
    )


def training_windows(requests: DataFrame, load_history: HistoryLoader) -> DataFrame:
    """Return each request's training window as rows of zero-based ``pos``, ``ts`` and ``value``."""
    ranges = requests.select(
        "request_id", "series_key", "start_time", "end_time"
    ).distinct()
    valid_ranges = _with_bounds(ranges).filter(
        "series_key IS NOT NULL AND start_pos <= origin"
    )
    with_points = _with_history(
        valid_ranges.withColumn("status", F.lit("ok")), load_history
    )
    padded = reshape.to_padded_series(with_points, "start_pos", "origin")
    day = ALL_DAYS.label("first_pos + pos").alias("ts")
    return reshape.flatten(padded).select("request_id", "pos", day, "value")


def serve_requests(
    requests: DataFrame, load_history: HistoryLoader, path: str
) -> ForecastResults:
    """Fit and forecast every valid request, writing one result row per request to ``path``.

    If a request is invalid or its series cannot be modelled, its ``status`` records the reason
    and other requests are unaffected. Hot keys are salted across tasks to avoid skew.
    """
    validated = _with_history(
        validate_requests(requests), load_history
    ).withColumnRenamed("status", "verdict")
    in_range = validated.withColumn(
        "points", F.expr(reshape.points_between("start_pos", "origin"))
    )
    fitted = ensemble.fit_both(
        reshape.to_series(in_range),
        "horizon",
        hw_where="model_name = 'holtwinters'",
        arima_where="model_name = 'arima'",
    )
    output = fitted.selectExpr(
        "request_id",
        "if(verdict = 'ok', if(model_name = 'arima', arima_status, hw_status), verdict) AS status",
        "origin",
        "coalesce(hw_path, arima_path) AS path",
        *_REPORT_COLUMNS,
    )
    results = store(output, path)
    forecasts = explode_forecast_paths(results, "origin").select(
        "request_id", "step", ALL_DAYS.label().alias("ts"), "forecast", *_REPORT_COLUMNS
    )
    return ForecastResults(
        forecasts, results.filter("status != 'ok'").select("request_id", "status")
    )


def _with_bounds(requests: DataFrame) -> DataFrame:
    bounds = {
        "start_pos": ALL_DAYS.position("start_time"),
        "origin": ALL_DAYS.position("end_time"),
    }
    return requests.withColumns(bounds)


def _with_history(requests: DataFrame, load_history: HistoryLoader) -> DataFrame:
    """Join each ``ok`` request to its key's history as ``points``, indexed on ``ALL_DAYS``.

    The join key is salted to avoid skew. Each key's history is filtered to its requested date
    range before being collected into an array, and again per salt bucket. When the requested
    keys are few enough to broadcast, Spark filters out all other keys before the first shuffle.
    """
    salt = F.pmod(F.xxhash64("request_id"), F.lit(SALT_BUCKETS))
    key_exprs = {
        "series_key": F.expr("if(status = 'ok', series_key, NULL)"),
        "salt": salt,
    }
    requests = materialize(requests.withColumns(key_exprs), "requests")
    ranges = materialize(
        _requested_date_ranges(requests.filter("status = 'ok'")), "requested-spans"
    )
    first, last = (
        pos or 0 for pos in ranges.agg(F.min("first"), F.max("last")).first()
    )

    slots = load_history(ALL_DAYS.part(first, last)).join(
        ranges, "series_key", "left_semi"
    )
    slots = repartition_by_keys(
        slots.withColumn("pos", F.col("pos") + first), ["series_key"]
    )
    in_range = slots.join(ranges.hint("merge"), "series_key").filter(
        "pos BETWEEN first AND last"
    )
    history = in_range.groupBy("series_key").agg(
        reshape.collect_points(), F.expr("first(shares) AS shares")
    )
    salted_history = history.select("series_key", "points", F.inline("shares")).select(
        "series_key",
        "salt",
        F.expr(reshape.points_between("first", "last")).alias("points"),
    )
    join_keys = ["series_key", "salt"]
    return (
        repartition_by_keys(requests, join_keys)
        .join(
            repartition_by_keys(salted_history, join_keys).hint("merge"),
            join_keys,
            "left",
        )
        .drop("salt")
    )


def _requested_date_ranges(valid_requests: DataFrame) -> DataFrame:
    """Return each key's ``first`` and ``last`` requested day, and per-salt ranges in ``shares``."""
    by_salt = valid_requests.groupBy("series_key", "salt").agg(
        F.min("start_pos").alias("first"), F.max("origin").alias("last")
    )
    return by_salt.groupBy("series_key").agg(
        F.collect_list(F.struct("salt", "first", "last")).alias("shares"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
