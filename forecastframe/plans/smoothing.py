"""Holt-Winters smoothing, fitting and forecasting queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastframe.arguments import require_choice
from forecastframe.jobs.predictor import Predictor
from forecastframe.models import HoltWinters
from forecastframe.operators import anomalies, holt_winters, reshape
from forecastframe.operators.balance import repartition_by_keys
from forecastframe.operators.holt_winters import (
    MODEL_TYPES,
    STANDARD_WEIGHTS,
    WEIGHT_COLUMNS,
)
from forecastframe.plans import customs
from forecastframe.plans.customs import (
    END_OF_JUNE,
    HORIZON,
    LANE_KEYS,
    TERMINAL_KEYS,
    VECTOR_KEYS,
    amount,
    day,
)
from forecastframe.sources.tables import read_table
from forecastframe.time_index import TimeIndex
from forecastframe.workspace import new_run_folder, store

ORDER_MONTHS = TimeIndex.between("1995-01-01", "2001-07-01", "1 month")
MONTHS_PER_YEAR = 12


def hw_components_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, trend and seasonal components per position for each additive setting."""
    return _compute_components(spark, data_dir, "additive")


def hw_components_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, trend and seasonal components per position for each multiplicative setting."""
    return _compute_components(spark, data_dir, "multiplicative")


def hw_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead fitted values and residuals for each analyst-defined setting."""
    components_df = holt_winters.compute_components(_load_settings(spark, data_dir))
    residual = F.expr("value - fitted AS residual")
    return components_df.select("setting_id", "pos", amount(), "fitted", residual)


def hw_sse(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Return the sum of squared one-step errors (SSE) for each valid setting.

    The stored score table also includes invalid settings, with the reason in ``status``.
    """
    columns = ("setting_id", "series_id", "n_errors", "sse")
    models_df = holt_winters.apply_smoothing(_load_settings(spark, data_dir))
    scores_df = store(
        models_df.select(*columns, "status"), folder or new_run_folder(spark, "scores")
    )
    return scores_df.filter("status = 'ok'").select(*columns)


def hw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 31 steps for each analyst-defined setting, using its weights as provided."""
    models_df = holt_winters.apply_smoothing(_load_settings(spark, data_dir))
    return holt_winters.forecast(models_df, HORIZON).select(
        "setting_id", "step", "forecast"
    )


def hw_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast July per lane using weekly multiplicative Holt-Winters with the standard weights."""
    models_df = customs.WEEKLY_MULTIPLICATIVE.fit(customs.lane_series(spark, data_dir))
    forecasts_df = holt_winters.forecast(models_df, HORIZON, END_OF_JUNE)
    return forecasts_df.select(*LANE_KEYS, "step", day("forecast_date"), "forecast")


def hw_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast July per lane using the standard additive model, with a 95% prediction interval."""
    models_df = customs.WEEKLY_ADDITIVE.fit(customs.lane_series(spark, data_dir))
    intervals_df = holt_winters.with_prediction_interval(
        holt_winters.forecast(models_df, HORIZON, END_OF_JUNE)
    )
    return intervals_df.select(
        *LANE_KEYS, day("forecast_date"), "forecast", "lower_bound", "upper_bound"
    )


def hw_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a lane's absolute one-step residual exceeds three times its RMSE."""
    series_df = customs.WEEKLY_MULTIPLICATIVE.with_settings(
        customs.lane_series(spark, data_dir)
    )
    anomalies_df = anomalies.in_hindsight(series_df, LANE_KEYS)
    return anomalies_df.select(*LANE_KEYS, day("obs_date"), amount(), "fitted", "rmse")


def hw_fit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit and store a weekly multiplicative model per lane; ``season`` starts on Monday."""
    models_df = customs.FITTED_WEEKLY.fit(customs.lane_series(spark, data_dir))
    output_df = models_df.select(*LANE_KEYS, *holt_winters.MODEL_COLUMNS)
    stored_df = store(output_df, folder or new_run_folder(spark, "holt-winters-models"))
    model_columns = (*WEIGHT_COLUMNS, "sse", "level", "trend", "season")
    return stored_df.select(
        *LANE_KEYS, "status", day("last_date", "last_pos"), *model_columns
    )


def hw_fit_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    model_type: str = "additive",
) -> DataFrame:
    """Fit and forecast each series vector using its own seasonal period."""
    models_df = holt_winters.fit(
        _load_vectors_per_model_type(spark, data_dir, [model_type])
    )
    forecasts_df = holt_winters.forecast(models_df, horizon)
    return forecasts_df.select(*VECTOR_KEYS, "step", "forecast", *WEIGHT_COLUMNS, "sse")


def hw_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search additive weights per series vector in 0.1 steps, breaking ties deterministically."""
    models_df = holt_winters.fit(
        _load_vectors_per_model_type(spark, data_dir, ["additive"]), refine=False
    )
    return models_df.filter("status = 'ok'").select(
        *VECTOR_KEYS, *WEIGHT_COLUMNS, "sse"
    )


def hw_model_type_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both model types per series vector and flag the one with the lower SSE as ``chosen``."""
    models_df = holt_winters.fit(
        _load_vectors_per_model_type(spark, data_dir, MODEL_TYPES)
    ).filter("status = 'ok'")
    sse_window = Window.partitionBy(*VECTOR_KEYS).orderBy("sse", "model_type")
    chosen = (F.row_number().over(sse_window) == 1).alias("chosen")
    return models_df.select(*VECTOR_KEYS, "model_type", *WEIGHT_COLUMNS, "sse", chosen)


def hw_group_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shared additive weights per goods group, so low-signal lanes benefit from pooling."""
    lanes_df = customs.with_goods_group(customs.lane_series(spark, data_dir), data_dir)
    series_df = HoltWinters("additive", customs.DAYS_PER_WEEK).with_settings(lanes_df)
    return holt_winters.fit_group_weights(series_df, ["goods_group"])


def event_type_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 31 days of total value per event type using the standard weekly model."""
    events_df = read_table(spark, data_dir, "events")
    predictor = Predictor(
        events_df, ["event_type"], "ts", "value", customs.EVENT_DAYS, agg="sum"
    )
    forecasts_df = predictor.predict(customs.WEEKLY_MULTIPLICATIVE, HORIZON)
    return forecasts_df.selectExpr(
        "event_type", "step", "ts AS forecast_date", "forecast"
    )


def monthly_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast order value per priority for a year after the last full month, with yearly seasonality."""
    orders_df = read_table(spark, data_dir, "orders")
    predictor = Predictor(
        orders_df,
        ["o_orderpriority"],
        "o_orderdate",
        "o_totalprice",
        ORDER_MONTHS,
        agg="sum",
    )
    yearly_model = HoltWinters("additive", MONTHS_PER_YEAR, STANDARD_WEIGHTS)
    forecasts_df = predictor.predict(yearly_model, MONTHS_PER_YEAR)
    return forecasts_df.selectExpr(
        "o_orderpriority", "step", "ts AS month_start", "forecast"
    )


def intraday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 31 five-minute slots for terminals whose readings span at least two days."""
    series_df = reshape.to_series(
        reshape.to_points(customs.load_terminal_slots(spark, data_dir), TERMINAL_KEYS)
    )
    eligible_df = series_df.filter(f"size(vals) >= {2 * customs.SLOTS_PER_DAY}")
    padded_df = reshape.pad_with_edge_values(eligible_df, customs.TERMINAL_FEED_INDEX)
    forecasts_df = holt_winters.forecast(customs.INTRADAY.fit(padded_df), HORIZON)
    return forecasts_df.select(*TERMINAL_KEYS, "step", customs.slot_start(), "forecast")


def _load_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    settings_df = customs.load_settings_with_vectors(
        spark, data_dir, "hw_settings", "setting_id"
    )
    return settings_df.withColumnRenamed("season_len", "period")


def _compute_components(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    settings_df = _load_settings(spark, data_dir).filter(
        F.col("model_type").rlike(f"(?i){model_type}")
    )
    return holt_winters.compute_components(settings_df).select(
        "setting_id", "pos", "level", "trend", "season"
    )


def _load_vectors_per_model_type(
    spark: SparkSession, data_dir: str, model_types: Sequence[str]
) -> DataFrame:
    """Load one row per series vector and model type, repartitioned so the fits run in parallel."""
    for model_type in model_types:
        require_choice("model type", model_type.lower(), MODEL_TYPES)
    vectors_df = customs.load_series_vectors(spark, data_dir).withColumn(
        "model_type", F.explode(F.lit(list(model_types)))
    )
    return repartition_by_keys(vectors_df, [*VECTOR_KEYS, "model_type"])
