"""Queries that build a stored table, update it incrementally, and return its final contents.

Given the ``folder`` of an earlier run, each query resumes from the first incomplete step. All
except the backfill also ingest rows added to the source table since that run.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.jobs import incremental, maintenance
from forecastframe.plans import customs
from forecastframe.plans.customs import (
    DECLARATION_KEYS,
    END_OF_JUNE,
    HORIZON,
    LANE_KEYS,
    WEEKLY_MULTIPLICATIVE,
    day,
)
from forecastframe.sources.stored import SummaryTable
from forecastframe.sources.tables import read_table
from forecastframe.time_index import ALL_DAYS
from forecastframe.workspace import new_run_folder


def daily_totals_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert daily totals per lane, in one batch per month of receipt."""
    declarations_df = customs.get_prices_with_arrival(
        read_table(spark, data_dir, "declarations"), ALL_DAYS
    ).selectExpr(
        *DECLARATION_KEYS,
        "arrival_pos",
        *LANE_KEYS,
        "CAST(ts AS DATE) AS obs_date",
        "1L AS n_obs",
        "value AS amount",
        "received_at AS last_received_at",
    )
    merge_exprs = {
        "n_obs": "sum(n_obs)",
        "amount": "sum(amount)",
        "last_received_at": "max(last_received_at)",
    }
    folder = folder or new_run_folder(spark, "daily-totals")
    totals = SummaryTable(
        f"{folder}/totals", declarations_df, [*LANE_KEYS, "obs_date"], merge_exprs
    )
    ledger = incremental.Ledger(f"{folder}/ledger", declarations_df, DECLARATION_KEYS)
    ledger.record_each(
        declarations_df,
        F.expr("100 * year(last_received_at) + month(last_received_at)"),
    )
    incremental.apply_deliveries(ledger, totals)
    return totals.read()


def hw_state_roll_forward(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store each lane's additive model state as of June, then update it using only July's rows."""
    prices_df = customs.get_prices_with_arrival(
        read_table(spark, data_dir, "declarations"), customs.THROUGH_JULY_INDEX
    )
    folder = folder or new_run_folder(spark, "holt-winters-states")
    models = maintenance.RolledModels(
        prices_df, LANE_KEYS, folder, customs.WEEKLY_ADDITIVE, END_OF_JUNE
    )
    _upsert_in_batches(prices_df, F.lit(0), folder, models.upsert)

    weekdays_df = models.result.read().selectExpr(
        "*", "posexplode(season) AS (phase, effect)"
    )
    return weekdays_df.select(
        *LANE_KEYS,
        F.expr("phase + 1 AS day_of_week"),
        day("last_date", "last_pos"),
        "level",
        "trend",
        F.col("effect").alias("season"),
    )


def refresh_late_series(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store July's forecasts as of 30 June, then recompute lanes with late-arriving declarations."""
    prices_df = customs.get_prices_with_arrival(
        read_table(spark, data_dir, "declarations"), customs.TRAINING_INDEX
    )
    flagged_df = prices_df.withColumn("late", F.col("arrival_pos") > END_OF_JUNE)
    folder = folder or new_run_folder(spark, "refresh")
    forecasts = maintenance.revised_forecasts(
        flagged_df, LANE_KEYS, folder, WEEKLY_MULTIPLICATIVE, HORIZON, END_OF_JUNE
    )
    _upsert_in_batches(flagged_df, F.col("late").cast("int"), folder, forecasts.upsert)
    columns = ("previous_forecast", "forecast", "refreshed")
    return forecasts.result.read().select(*LANE_KEYS, day("forecast_date"), *columns)


def forecast_backfill_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill standard forecasts for four month-end origins, using the rows received by each."""
    history_df = maintenance.backfill_forecasts(
        customs.get_prices_with_arrival(
            read_table(spark, data_dir, "declarations"), customs.TRAINING_INDEX
        ).distinct(),
        LANE_KEYS,
        folder or new_run_folder(spark, "forecast-history"),
        WEEKLY_MULTIPLICATIVE,
        HORIZON,
        customs.MONTH_ENDS,
    )
    return history_df.select(
        day("origin_date", "origin"), *LANE_KEYS, day("forecast_date"), "forecast"
    )


def _upsert_in_batches(
    df: DataFrame,
    batch_id: Column,
    folder: str,
    upsert: Callable[[str, DataFrame], None],
) -> None:
    """Pass each declaration to ``upsert`` once, in one batch per distinct ``batch_id``."""
    ledger = incremental.Ledger(f"{folder}/ledger", df, DECLARATION_KEYS)
    ledger.record_each(df, batch_id)
    for batch_name in ledger.names():
        upsert(batch_name, ledger.new_rows(batch_name))
