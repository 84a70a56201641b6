"""Queries that read, align, reshape, fill and validate time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.jobs.predictor import Predictor
from forecastframe.operators import align, arima, fill, holt_winters, outliers, reshape
from forecastframe.plans import customs
from forecastframe.plans.customs import (
    EVENT_DAYS,
    TERMINAL_FEED_INDEX,
    LANE_KEYS,
    TERMINAL_KEYS,
    TRAINING_INDEX,
    amount,
    day,
)
from forecastframe.sources.tables import read_table
from forecastframe.time_index import TimeIndex

OFFICE_ZONES = ("+09:00", "America/New_York")
# One day of padding on each side is enough, as UTC offsets are under 24 hours.
PADDED_TRAINING_INDEX = TimeIndex.between("2017-12-31", "2018-07-01")
TRAINING_WEEKS = TimeIndex.between("2018-01-01", "2018-07-01", "1 week")
SHIPPING_DAYS = TimeIndex.between("1995-01-01", "2001-12-31")


def cast_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each declaration's price to a number, flagging missing or malformed values."""
    parsed = align.cast_value(
        read_table(spark, data_dir, "declarations"), "dclr_usd_prc"
    )
    return parsed.select("decl_id", F.col("value").alias("price"), "status").distinct()


def constant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum declarations across all lanes into a single daily series named ``total``."""
    keyed = align.with_constant_key(
        read_table(spark, data_dir, "declarations"), "total"
    )
    totals = align.summarise_slots(
        customs.get_deduplicated_prices(keyed), LANE_KEYS, n_obs="count", amount="sum"
    )
    return totals.select(*LANE_KEYS, day("obs_date"), "n_obs", "amount")


def uniform_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day of the training index with the number of lanes that have a value."""
    lane_counts = (
        customs.lane_totals(spark, data_dir)
        .groupBy("pos")
        .agg(F.count("*").alias("n_keys"))
    )
    calendar = TRAINING_INDEX.slots(spark).withColumnRenamed("ts", "obs_date")
    return calendar.join(lane_counts, "pos", "left").fillna(0, ["n_keys"])


def align_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each lane's daily price aggregates to the training index, leaving gaps null."""
    aggregations = {
        f"{agg}_price": agg for agg in ("last", "sum", "mean", "min", "max")
    }
    prices = customs.get_deduplicated_prices(
        read_table(spark, data_dir, "declarations")
    )
    slots = align.summarise_slots(prices, LANE_KEYS, n_obs="count", **aggregations)
    aligned = align.reindex_slots(slots, LANE_KEYS, TRAINING_INDEX).fillna(0, ["n_obs"])
    return aligned.select(*LANE_KEYS, day("obs_date"), "pos", "n_obs", *aggregations)


def align_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's totals by local date in two time zones, with each day's UTC start."""
    keys = ("zone_name", "office_code")
    declarations = read_table(spark, data_dir, "declarations")
    localized_prices = (
        customs.get_deduplicated_prices(
            declarations, PADDED_TRAINING_INDEX, ["office_code"]
        )
        .withColumn("zone_name", F.explode(F.lit(list(OFFICE_ZONES))))
        .withColumn("local_time", F.expr("convert_timezone('UTC', zone_name, ts)"))
    )
    observations = align.observations(
        localized_prices, keys, "local_time", "value", TRAINING_INDEX
    )
    slots = align.summarise_slots(observations, keys, n_obs="count", amount="sum")
    local_midnight = TRAINING_INDEX.label().cast("timestamp_ntz")
    day_start = F.convert_timezone(
        F.col("zone_name"), F.lit("UTC"), local_midnight
    ).alias("day_start")
    aligned = align.reindex_slots(slots, keys, TRAINING_INDEX).fillna(0, ["n_obs"])
    return aligned.select(*keys, day("local_date"), "pos", day_start, "n_obs", "amount")


def align_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's distinct reading count and latest amount for every five-minute slot."""
    distinct_readings = customs.readings(
        read_table(spark, data_dir, "terminal_readings")
    ).distinct()
    slots = align.summarise_slots(
        distinct_readings, TERMINAL_KEYS, n_readings="count", amount="last"
    )
    aligned = align.reindex_slots(slots, TERMINAL_KEYS, TERMINAL_FEED_INDEX).fillna(
        0, ["n_readings"]
    )
    return aligned.select(
        *TERMINAL_KEYS, customs.slot_start(), "pos", "n_readings", "amount"
    )


def align_weekly_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals per lane and office, as these series are too sparse at daily grain."""
    keys = (*LANE_KEYS, "office_code")
    prices = customs.get_deduplicated_prices(
        read_table(spark, data_dir, "declarations"), TRAINING_WEEKS, keys
    )
    slots = align.summarise_slots(prices, keys, n_obs="count", amount="sum")
    aligned = align.reindex_slots(slots, keys, TRAINING_WEEKS).fillna(0, ["n_obs"])
    week_start = TRAINING_WEEKS.label().alias("week_start")
    return aligned.select(*keys, week_start, "pos", "n_obs", "amount")


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw declarations to daily totals on the training index, interpolating interior gaps."""
    declarations = read_table(spark, data_dir, "declarations")
    predictor = Predictor(
        declarations,
        LANE_KEYS,
        "acpt_date",
        "dclr_usd_prc",
        TRAINING_INDEX,
        agg="sum",
        row_id=["decl_id"],
    )
    return predictor.prepared().selectExpr(
        *LANE_KEYS, "ts AS obs_date", "pos", "value AS amount", "filled AS interpolated"
    )


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each lane's daily totals into a null-padded array spanning the training index."""
    padded = reshape.to_padded_series(
        customs.load_lane_points(spark, data_dir), 0, TRAINING_INDEX.last
    )
    return padded.select(
        *LANE_KEYS, day("start_date", 0), "vals", F.size("points").alias("n_known")
    )


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``series_vectors`` into one row per value, deriving dates from each series' step unit."""
    obs_date_expr = """CASE step_unit WHEN 'day' THEN date_add(start_date, pos)
                                 WHEN 'month' THEN add_months(start_date, pos)
                                 WHEN 'quarter' THEN add_months(start_date, 3 * pos) END"""
    flattened = reshape.flatten(read_table(spark, data_dir, "series_vectors"))
    return flattened.select(
        "series_id", "pos", F.expr(obs_date_expr).alias("obs_date"), amount()
    )


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 31 values of each series in ``series_vectors``."""
    tail_values = reshape.tail(
        read_table(spark, data_dir, "series_vectors"), customs.HORIZON
    )
    return tail_values.select("series_id", "step", "pos", amount())


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate seven years of sparse daily shipped value per supplier."""
    lineitem = read_table(spark, data_dir, "lineitem")
    predictor = Predictor(
        lineitem,
        ["l_suppkey"],
        "l_shipdate",
        "l_extendedprice",
        SHIPPING_DAYS,
        agg="sum",
    )
    return predictor.prepared().selectExpr(
        "l_suppkey", "ts AS obs_date", "value AS amount", "filled AS interpolated"
    )


def fill_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each lane's missing training days with the nearest observed total and its source date."""
    filled = fill.fill_gaps(
        customs.lane_totals(spark, data_dir), LANE_KEYS, "nearest", TRAINING_INDEX
    )
    return filled.select(
        *LANE_KEYS, day("obs_date"), amount(), day("source_date", "source_pos")
    )


def fill_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill each user's daily event value from the next active day."""
    events = read_table(spark, data_dir, "events")
    predictor = Predictor(
        events, ["user_id"], "ts", "value", EVENT_DAYS, agg="sum", fill="next"
    )
    source_date = EVENT_DAYS.label("source_pos").alias("source_date")
    return predictor.prepared().select(
        "user_id", F.col("ts").alias("obs_date"), amount(), source_date
    )


def fill_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each terminal's missing slots and report the source slot of each value."""
    filled = fill.fill_gaps(
        customs.load_terminal_slots(spark, data_dir),
        TERMINAL_KEYS,
        "previous",
        TERMINAL_FEED_INDEX,
    )
    source_start = TERMINAL_FEED_INDEX.label("source_pos").alias("source_start")
    return filled.select(*TERMINAL_KEYS, customs.slot_start(), amount(), source_start)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's ranges of consecutive missing days that would need imputation."""
    gaps = fill.find_gaps(
        customs.lane_totals(spark, data_dir), LANE_KEYS, TRAINING_INDEX
    )
    return gaps.select(
        *LANE_KEYS,
        day("gap_start", "from_pos"),
        day("gap_end", "to_pos"),
        F.expr("to_pos - from_pos + 1 AS gap_days"),
        F.col("kind").alias("gap_kind"),
    )


def fill_method_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill method's leave-one-out error on the observed daily totals, per lane."""
    errors = fill.fill_errors(customs.lane_totals(spark, data_dir), LANE_KEYS)
    return errors.withColumnRenamed("n_slots", "n_days")


def series_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lane's training date range and its Holt-Winters and ARIMA validation statuses."""
    lanes = (
        read_table(spark, data_dir, "declarations")
        .select(*LANE_KEYS)
        .dropna()
        .distinct()
    )
    series = lanes.join(customs.lane_series(spark, data_dir), list(LANE_KEYS), "left")
    hw_validated = holt_winters.validate_series(
        customs.FITTED_WEEKLY.with_settings(series)
    )
    validated = arima.screen_series(
        hw_validated.withColumnRenamed("status", "hw_status")
    )
    n_known, n_values = (
        F.expr(f"coalesce(array_size({name}), 0)") for name in ("points", "vals")
    )
    return validated.select(
        *LANE_KEYS,
        n_known.alias("n_known"),
        day("first_date", "first_pos"),
        day("last_date", "first_pos + size(vals) - 1"),
        n_values.alias("n_values"),
        (n_known < n_values).alias("has_gaps"),
        "hw_status",
        F.col("status").alias("arima_status"),
    )


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from daily totals by iterative three-sigma clipping, then fill the gaps."""
    cleaned = outliers.clean_outliers(customs.lane_totals(spark, data_dir), LANE_KEYS)
    return cleaned.select(
        *LANE_KEYS, day("obs_date"), amount(), "removed_round", "cleaned"
    )
