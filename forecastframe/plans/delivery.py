"""End-to-end queries for the batch job, the predictor and the request service."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecastframe.jobs import requests
from forecastframe.jobs.forecast_job import ForecastRun
from forecastframe.jobs.predictor import Predictor
from forecastframe.jobs.run_audit import audit_run
from forecastframe.operators import holt_winters, horizon
from forecastframe.plans import customs
from forecastframe.plans.customs import HORIZON, LANE_KEYS, DAYS_PER_WEEK
from forecastframe.sources import csv_files, text_sink
from forecastframe.sources.tables import read_table
from forecastframe.workspace import materialize, new_run_folder, store


def csv_source(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the customs CSV extracts into typed rows and quarantine invalid lines with a reason."""
    files = customs.unpack_extracts(spark, data_dir)
    lines = csv_files.read_unpacked(spark, files, customs.EXTRACT_LAYOUT)
    store(csv_files.rejected(lines), folder or new_run_folder(spark, "rejected-lines"))
    return csv_files.get_valid_observations(lines).withColumnsRenamed(
        {"ts": "acpt_date", "value": "price"}
    )


def forecast_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard additive model's July forecasts in both text layouts and read them back."""
    models = customs.WEEKLY_ADDITIVE.fit(customs.lane_series(spark, data_dir))
    stored_models = materialize(
        models.select(*LANE_KEYS, *holt_winters.MODEL_COLUMNS), "holt-winters-models"
    )
    forecasts = holt_winters.forecast(
        stored_models, HORIZON, customs.END_OF_JUNE
    ).select(*LANE_KEYS, "step", customs.day("forecast_date"), "forecast")
    folder = text_sink.get_timestamped_folder(
        spark, f"{new_run_folder(spark, 'delivery')}/additive_"
    )
    text_sink.write_forecasts(forecasts, LANE_KEYS, f"{folder}/forecasts")
    text_sink.write_forecasts(
        forecasts, LANE_KEYS, f"{folder}/values", values_only=True
    )
    return text_sink.read_forecasts(spark, f"{folder}/forecasts", forecasts.schema)


def forecast_job_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the CSV extracts with fitted weekly multiplicative Holt-Winters."""
    return _run_extracts_job(spark, data_dir).forecasts.withColumnRenamed(
        "ts", "forecast_date"
    )


def forecast_job_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the CSV extracts with auto-ARIMA."""
    forecasts = _run_extracts_job(spark, data_dir, model_name="arima").forecasts
    return forecasts.withColumnRenamed("ts", "forecast_date").drop(
        "log_likelihood", "aic"
    )


def forecast_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a Holt-Winters batch run, accounting for every line and key in the CSV extracts."""
    return audit_run(_run_extracts_job(spark, data_dir, keep_rejected=True))


def predict_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total declared value for 31 days after 24 May with fitted multiplicative Holt-Winters."""
    forecasts = _build_total_predictor(spark, data_dir).holt_winters(
        "multiplicative", HORIZON, DAYS_PER_WEEK
    )
    return forecasts.withColumnRenamed("ts", "forecast_date")


def predict_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total declared value for 31 days after 24 May with auto-ARIMA."""
    return (
        _build_total_predictor(spark, data_dir)
        .arima(HORIZON)
        .withColumnRenamed("ts", "forecast_date")
    )


def user_forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast event value per user (many short series) with fitted Holt-Winters."""
    forecasts = _build_user_predictor(spark, data_dir).holt_winters(
        "additive", HORIZON, DAYS_PER_WEEK
    )
    return forecasts.withColumnRenamed("ts", "forecast_date")


def user_forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast event value per user (many short series) with auto-ARIMA."""
    return (
        _build_user_predictor(spark, data_dir)
        .arima(HORIZON)
        .withColumnRenamed("ts", "forecast_date")
    )


def validate_forecast_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each request's validation status and quarantine rejected requests as submitted."""
    validated = requests.validate_requests(_load_requests(spark, data_dir))
    store(
        validated.filter("status != 'ok'"),
        folder or new_run_folder(spark, "refused-requests"),
    )
    return validated.select("request_id", "status", "n_days")


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals in each request's training window, aligned to its own time index."""
    load_history = partial(customs.lane_totals, spark, data_dir)
    windows = requests.training_windows(_load_requests(spark, data_dir), load_history)
    return windows.withColumnsRenamed({"ts": "obs_date", "value": "amount"})


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time labels for each request's forecast steps at daily and five-minute intervals."""
    request_horizons = _load_requests(spark, data_dir).select(
        "request_id", "end_time", "horizon"
    )
    return horizon.build_forecast_calendar(
        request_horizons.dropna().distinct(),
        "horizon",
        day_label=("CAST(end_time AS DATE)", "1 day"),
        five_minute_label=("end_time", "5 minutes"),
    ).drop("end_time", "horizon")


def serve_forecast_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast each valid request with its own model and store outcomes explaining any failures."""
    load_history = partial(customs.lane_totals, spark, data_dir)
    outcomes_folder = folder or new_run_folder(spark, "outcomes")
    responses = requests.serve_requests(
        _load_requests(spark, data_dir), load_history, outcomes_folder
    )
    forecasts = responses.forecasts.withColumnRenamed("ts", "forecast_date")
    return forecasts.drop("sse", "log_likelihood", "aic")


def _run_extracts_job(spark: SparkSession, data_dir: str, **options) -> ForecastRun:
    files = customs.unpack_extracts(spark, data_dir)
    return customs.run_july_forecast_job(
        spark, files, layout=customs.EXTRACT_LAYOUT, **options
    )


def _build_total_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    return Predictor.of_whole_table(
        read_table(spark, data_dir, "declarations"),
        time_col="acpt_date",
        value_col="dclr_usd_prc",
        start="2018-01-01",
        end="2018-05-24",
        name="total",
        agg="sum",
        row_id=["decl_id"],
    )


def _build_user_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    events = read_table(spark, data_dir, "events")
    return Predictor(events, ["user_id"], "ts", "value", customs.EVENT_DAYS, agg="sum")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_requests = read_table(spark, data_dir, "forecast_requests")
    return raw_requests.withColumnRenamed("season_len", "period")
