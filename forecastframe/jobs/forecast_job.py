"""Batch job that reads observations from CSV files and writes a forecast per key."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least, require_choice
from forecastframe.models import create_model
from forecastframe.operators import reshape
from forecastframe.operators.align import AGGREGATES
from forecastframe.sources import csv_files, text_sink
from forecastframe.sources.csv_files import DEFAULT_LAYOUT, CsvLayout
from forecastframe.time_index import TimestampLike, TimeIndex
from forecastframe.workspace import store

_KEYS = ["series_key"]
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastRun:
    """Result of a run: its output ``folder``, tables, and rejected line counts by reason."""

    folder: str
    forecasts: DataFrame
    models: DataFrame
    tally: DataFrame
    rejected_lines: dict[str, int]
    values_only: bool


def run_forecast_job(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    start: TimestampLike,
    end: TimestampLike,
    model_name: str = "holtwinters",
    model_type: str = "multiplicative",
    period: int = 7,
    horizon: int = 31,
    *,
    layout: CsvLayout = DEFAULT_LAYOUT,
    step: str = "1 day",
    agg: str = "last",
    values_only: bool = False,
    keep_rejected: bool = False,
    run_time: datetime | None = None,
) -> ForecastRun:
    """Fit one model per key in the CSV files at ``input_path`` and write the forecasts.

    Arguments are validated before any data is read. ``agg`` aggregates the values per key and
    time slot (the latest by default), and gaps are interpolated. The job creates a directory
    named ``output_prefix`` plus the run timestamp, containing:

    forecasts
        Text lines of key, step, date and forecast, or only the forecast with ``values_only``.
    models
        Parquet: the status, parameters, scores, ``n_obs`` and ``last_time`` of every key,
        including keys with no valid observations. Each key is fitted once, to build this table.
    tally
        Parquet: counts of all input lines, by key and slot or by rejection reason.
    rejected
        Parquet, with ``keep_rejected``: invalid lines and their reasons. Requires a second scan.
    """
    model = create_model(model_name, model_type, period)
    require_at_least("horizon", horizon, 1)
    require_choice("agg", agg, AGGREGATES)
    index = TimeIndex.between(start, end, step)

    output_dir = text_sink.get_timestamped_folder(spark, output_prefix, run_time)
    lines = csv_files.read_csv(spark, input_path, layout)
    line_stats = store(_aggregate_lines(lines, index, agg), f"{output_dir}/tally")
    rejected_counts = dict(
        line_stats.filter("reason IS NOT NULL").select("reason", "n_lines").collect()
    )
    _log.log(
        logging.WARNING if rejected_counts else logging.INFO,
        "rejected lines: %s",
        rejected_counts,
    )
    if keep_rejected:
        store(csv_files.rejected(lines), f"{output_dir}/rejected")

    obs_aggs = F.sum("n_used").alias("n_obs"), F.max("last_time").alias("last_time")
    series = reshape.to_series(
        reshape.to_points(line_stats.filter("reason IS NULL"), _KEYS, *obs_aggs)
    )
    fitted = model.fit(series).select(
        *_KEYS, *model.model_columns, "n_obs", "last_time"
    )
    models = store(fitted, f"{output_dir}/models")
    forecasts = model.forecast(models, horizon, index.last).select(
        *_KEYS, "step", index.label().alias("ts"), "forecast", *model.report_columns
    )
    output = forecasts.drop(*model.report_columns)
    text_sink.write_forecasts(output, _KEYS, f"{output_dir}/forecasts", values_only)
    return ForecastRun(
        output_dir, forecasts, models, line_stats, rejected_counts, values_only
    )


def _aggregate_lines(lines: DataFrame, index: TimeIndex, agg: str) -> DataFrame:
    """Aggregate lines by rejection reason, key and slot in a single scan.

    Lines outside the index get a null ``pos``; rejected lines also get a null key.
    """
    start, end = (index.label(pos).cast("timestamp_ntz") for pos in (0, index.size))
    is_valid = F.col("reason").isNull()
    in_range = is_valid & (F.col("ts") >= start) & (F.col("ts") < end)
    aligned = lines.select(
        "reason",
        F.when(is_valid, F.col("series_key")).alias("series_key"),
        F.when(in_range, index.position("ts")).alias("pos"),
        F.when(in_range & F.col("value").isNotNull(), F.col("ts")).alias("ts"),
        F.when(in_range, F.col("value")).alias("value"),
    )
    return aligned.groupBy("reason", *_KEYS, "pos").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count(value) AS n_priced"),
        F.expr("least(count(value), 1)" if agg == "last" else "count(value)").alias(
            "n_used"
        ),
        F.expr("max(ts) AS last_time"),
        F.expr(f"if(count(value) > 0, double({AGGREGATES[agg]}), NULL) AS value"),
    )
