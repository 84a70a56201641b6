"""Reconcile input and output row counts per key for a completed batch run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.jobs.forecast_job import ForecastRun
from forecastframe.sources import text_sink
from forecastframe.workspace import store

_COUNTS = {
    "n_lines": "sum(n_lines)",
    "n_outside": "sum(n_lines) FILTER (WHERE pos IS NULL)",
    "n_unpriced": "sum(n_lines - n_priced) FILTER (WHERE pos IS NOT NULL)",
    "n_used": "sum(n_used)",
    "n_superseded": "sum(n_priced - n_used)",
    "n_filled": "max(used_pos) - min(used_pos) + 1 - count(used_pos)",
}


def audit_run(run: ForecastRun) -> DataFrame:
    """Write per-key reconciliation counts to ``audit`` in the run's output directory.

    A key's ``n_lines`` breaks down into ``n_outside`` (outside the date range), ``n_unpriced``
    (no parseable value), ``n_used`` (included in the series) and ``n_superseded`` (replaced by a
    later observation). ``n_filled`` counts interpolated slots and ``n_forecasts`` counts lines in
    the written output. An extra row with an empty key and status ``rejected`` counts invalid lines.
    """
    if run.values_only:
        raise ValueError("forecasts written as values only cannot be counted per key")
    spark = run.models.sparkSession
    used_pos = F.expr("if(n_used > 0, pos, NULL)")
    valid_stats = run.tally.filter("reason IS NULL").withColumn("used_pos", used_pos)
    line_counts = valid_stats.groupBy("series_key").agg(
        *(F.expr(sql).alias(name) for name, sql in _COUNTS.items())
    )
    forecasts = text_sink.read_forecasts(
        spark, f"{run.folder}/forecasts", "series_key STRING"
    )
    forecast_counts = forecasts.groupBy("series_key").agg(
        F.count("*").alias("n_forecasts")
    )
    key_stats = run.models.select("series_key", "status").join(
        line_counts, "series_key"
    )
    n_rejected = sum(run.rejected_lines.values())
    rejected = spark.range(1).selectExpr(
        "'' AS series_key", "'rejected' AS status", f"{n_rejected}L AS n_lines"
    )
    key_audit = key_stats.join(forecast_counts, "series_key", "left")
    audit = key_audit.unionByName(rejected, allowMissingColumns=True)
    return store(audit.fillna(0), f"{run.folder}/audit")
