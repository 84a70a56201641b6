"""Cross-lane queries: goods group and office aggregates, and pooled models."""

from pyspark.sql import DataFrame, SparkSession

from forecastframe.jobs.maintenance import forecast_slots
from forecastframe.operators import (
    align,
    arima,
    hierarchy,
    intermittent,
    nowcast,
    pooled,
    profiles,
    scenarios,
    sketches,
)
from forecastframe.operators.holt_winters import validate_series, with_path
from forecastframe.operators.reshape import to_series
from forecastframe.plans import customs
from forecastframe.plans.customs import (
    END_OF_JUNE,
    HORIZON,
    LANE_KEYS,
    TRAINING_INDEX,
    DAYS_PER_WEEK,
    day,
)
from forecastframe.sources.tables import read_table
from forecastframe.workspace import materialize, new_run_folder, store

GROUP = ("goods_group",)
OFFICE_KEYS = ("office_code",)
SCENARIO_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def forecast_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile July lane forecasts so they sum to their goods group's forecast."""
    lanes = customs.with_goods_group(
        customs.load_lane_points(spark, data_dir), data_dir
    )
    reconciled = hierarchy.reconcile(
        lanes, LANE_KEYS, GROUP, _forecast_standard_path, END_OF_JUNE
    )
    return reconciled.withColumnRenamed("forecast", "base_forecast").select(
        *LANE_KEYS,
        day("forecast_date"),
        *GROUP,
        "base_forecast",
        "group_forecast",
        "reconciled",
    )


def top_growth_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goods group's top ten lanes active in June, by forecast growth in daily value."""
    active_lanes = _forecast_standard_path(
        customs.load_lane_points(spark, data_dir)
    ).filter(f"last_pos >= {TRAINING_INDEX.position_of('2018-06-01')}")
    lanes = customs.with_goods_group(active_lanes, data_dir)
    top_lanes = hierarchy.top_growth(
        lanes, LANE_KEYS, GROUP, recent=4 * DAYS_PER_WEEK, count=10
    )
    return top_lanes.select(
        *GROUP, "growth_rank", *LANE_KEYS, "recent_mean", "forecast_mean", "growth"
    )


def month_total_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate p10, p50 and p90 July totals per goods group, using lanes active in June."""
    june_start_pos = TRAINING_INDEX.position_of("2018-06-01")
    active_lanes = customs.lane_series(spark, data_dir).filter(
        f"first_pos + size(vals) > {june_start_pos}"
    )
    lanes = customs.with_goods_group(active_lanes, data_dir)
    return scenarios.simulate_total_quantiles(
        lanes,
        LANE_KEYS,
        GROUP,
        customs.WEEKLY_ADDITIVE,
        END_OF_JUNE,
        HORIZON,
        SCENARIO_QUANTILES,
    )


def intermittent_trade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the July total per lane and office from daily trade probability and trade size."""
    keys = (*LANE_KEYS, *OFFICE_KEYS)
    prices = customs.get_deduplicated_prices(
        read_table(spark, data_dir, "declarations"), keys=keys
    )
    models = intermittent.fit(
        align.aggregate_to_slots(prices, keys, "sum"),
        keys,
        TRAINING_INDEX,
        customs.MIN_AMOUNT,
    )
    return models.selectExpr(
        "*", f"{HORIZON} * trade_chance * trade_size AS july_total"
    )


def late_arrival_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each office's daily totals as of 30 June for late-arriving data, then forecast July."""
    prices = customs.get_prices_with_arrival(
        read_table(spark, data_dir, "declarations"), TRAINING_INDEX, OFFICE_KEYS
    )
    nowcasts = nowcast.nowcast_totals(
        prices.distinct(), OFFICE_KEYS, END_OF_JUNE, customs.MIN_AMOUNT
    )
    nowcasts = materialize(nowcasts, "completed-days")
    july_forecasts = forecast_slots(
        nowcasts, OFFICE_KEYS, customs.WEEKLY_MULTIPLICATIVE, HORIZON, END_OF_JUNE
    )
    estimates = nowcasts.unionByName(
        july_forecasts.withColumnRenamed("forecast", "value"), allowMissingColumns=True
    )
    return estimates.select(
        *OFFICE_KEYS,
        day("obs_date"),
        "reported",
        "factor",
        estimates["value"].alias("estimate"),
    )


def weekly_profile_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign lanes to four clusters by weekly seasonal profile and store the centroids."""
    weekly_profiles = profiles.compute_seasonal_profiles(
        customs.lane_totals(spark, data_dir), LANE_KEYS, DAYS_PER_WEEK, 4
    )
    assignments, centroids = profiles.cluster_profiles(weekly_profiles, n_clusters=4)
    store(centroids, folder or new_run_folder(spark, "mean-profiles"))
    return assignments.select(*LANE_KEYS, "cluster", "distance")


def pooled_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast July for all positive-valued lanes with a single AR(7) model pooled across them."""
    lanes = customs.FITTED_WEEKLY.with_settings(customs.lane_series(spark, data_dir))
    valid_lanes = validate_series(lanes).filter("status = 'ok'")
    models = pooled.fit_pooled_autoregression(valid_lanes, LANE_KEYS, DAYS_PER_WEEK)
    forecasts = arima.forecast(models, HORIZON, END_OF_JUNE)
    return forecasts.select(*LANE_KEYS, day("forecast_date"), "forecast")


def global_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast July for every lane with data, using one model trained across lanes and groups."""
    lanes = customs.with_goods_group(
        customs.load_lane_points(spark, data_dir), data_dir
    )
    forecasts = pooled.forecast_with_global_model(
        lanes, LANE_KEYS, GROUP, DAYS_PER_WEEK, HORIZON, END_OF_JUNE
    )
    return forecasts.select(*LANE_KEYS, day("forecast_date"), "forecast")


def approx_daily_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper price quantiles per office and day, which are robust to outliers."""
    prices = customs.get_deduplicated_prices(
        read_table(spark, data_dir, "declarations"), keys=OFFICE_KEYS
    )
    quantiles = sketches.approx_quantiles(
        prices, [*OFFICE_KEYS, "pos"], "value", customs.REPORTED_QUANTILES
    )
    summary = quantiles.withColumnRenamed("n", "n_obs")
    return summary.select(
        *OFFICE_KEYS, day("obs_date"), "n_obs", *customs.REPORTED_QUANTILES
    )


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trader counts per office for each day and its trailing seven-day window."""
    declarations = read_table(spark, data_dir, "declarations").dropna(
        subset=OFFICE_KEYS
    )
    in_range = align.filter_training_window(declarations, "acpt_date", TRAINING_INDEX)
    indexed = in_range.withColumn("pos", TRAINING_INDEX.position("ts"))
    counts = sketches.approx_rolling_distinct(
        indexed, OFFICE_KEYS, "trader_id", DAYS_PER_WEEK
    )
    trader_counts = counts.withColumnsRenamed(
        {"in_slot": "traders_day", "in_span": "traders_week"}
    )
    return trader_counts.select(
        *OFFICE_KEYS, day("obs_date"), "traders_day", "traders_week"
    )


def _forecast_standard_path(points: DataFrame) -> DataFrame:
    models = customs.WEEKLY_MULTIPLICATIVE.fit(to_series(points))
    return with_path(models, HORIZON, END_OF_JUNE)
