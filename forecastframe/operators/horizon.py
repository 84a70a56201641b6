"""Validating forecast horizons and expanding them into one row per step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least

# A horizon or origin is either a constant for all series or the name of a per-series column.
PerSeries = int | str


def validate_horizon(horizon: PerSeries) -> None:
    """Raise ``ValueError`` for a fixed horizon below 1."""
    if not isinstance(horizon, str):
        require_at_least("horizon", horizon, 1)


def can_forecast(horizon: PerSeries, origin: PerSeries) -> str:
    """Return a SQL predicate: the model is valid and the requested steps follow its history."""
    validate_horizon(horizon)
    return f"status = 'ok' AND {horizon} >= 1 AND {origin} >= last_pos"


def explode_forecast_paths(paths: DataFrame, origin: PerSeries) -> DataFrame:
    """Explode ``path`` into rows of 1-based ``step``, ``pos`` after ``origin`` and ``forecast``."""
    steps = paths.select("*", F.posexplode("path").alias("step", "forecast")).drop(
        "path"
    )
    return steps.withColumns(
        {"step": F.expr("step + 1"), "pos": F.expr(f"{origin} + step + 1")}
    )


def build_forecast_calendar(
    df: DataFrame, horizon: PerSeries, **labels: tuple[str, str]
) -> DataFrame:
    """Return one row per horizon ``step``, with timestamps formatted as ``yyyy-MM-dd HH:mm:ss``.

    Each keyword argument maps a label column to a timezone-naive start time, as SQL, and an
    interval such as ``"5 minutes"``. Timestamps are formatted by truncating a string cast because
    ``date_format`` converts through the session time zone and would skip its daylight-saving gap.
    """
    validate_horizon(horizon)
    step = F.expr(f"explode(sequence(1, {horizon}))")
    steps = df.filter(f"{horizon} >= 1").withColumn("step", step)
    timestamps = {
        name: F.expr(f"CAST({start} AS TIMESTAMP_NTZ) + INTERVAL {interval} * step")
        for name, (start, interval) in labels.items()
    }
    return steps.withColumns(
        {
            name: F.substring_index(ts.cast("string"), ".", 1)
            for name, ts in timestamps.items()
        }
    )
