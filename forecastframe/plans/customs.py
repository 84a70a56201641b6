"""Shared time indexes, standard models and cleaned inputs for queries on the customs tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.jobs.forecast_job import ForecastRun, run_forecast_job
from forecastframe.models import HoltWinters
from forecastframe.operators import align, evaluation, reshape
from forecastframe.operators.balance import salted_left_join, repartition_by_keys
from forecastframe.operators.holt_winters import STANDARD_WEIGHTS
from forecastframe.sources.csv_files import CsvLayout, unpack_archive
from forecastframe.sources.tables import read_table
from forecastframe.time_index import TimeIndex
from forecastframe.workspace import new_run_folder

LANE_KEYS = ("series_key",)
TERMINAL_KEYS = ("terminal_id",)
VECTOR_KEYS = ("series_id",)
DECLARATION_KEYS = ("decl_id",)
_TIME_AND_PRICE = ("acpt_date", "dclr_usd_prc")

DAYS_PER_WEEK = 7
SLOTS_PER_DAY = 288
HORIZON = 31
# Amounts are in dollars; anything below half a cent is treated as zero.
MIN_AMOUNT = 0.005
REPORTED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Models are trained on January to June and evaluated on July. Both indexes start on a Monday.
TRAINING_INDEX = TimeIndex.between("2018-01-01", "2018-06-30")
THROUGH_JULY_INDEX = TimeIndex.between("2018-01-01", "2018-07-31")
END_OF_JUNE = TRAINING_INDEX.last
MONTH_ENDS = tuple(
    TRAINING_INDEX.position_of(day)
    for day in ("2018-03-31", "2018-04-30", "2018-05-31", "2018-06-30")
)
TERMINAL_FEED_INDEX = TimeIndex.between(
    "2018-06-27 00:00", "2018-06-30 23:55", "5 minutes"
)
EVENT_DAYS = TimeIndex.between("2024-01-01", "2024-01-30")

EXTRACT_LAYOUT = CsvLayout(header=("ACPT_DATE", "key", "DCLR_USD_PRC"))
EXPORT_LAYOUT = CsvLayout(
    time="acpt_date",
    key="series_key",
    value="dclr_usd_prc",
    header=("decl_id", "series_key", "dclr_usd_prc", "acpt_date"),
    time_format="iso",
)

WEEKLY_MULTIPLICATIVE = HoltWinters("multiplicative", DAYS_PER_WEEK, STANDARD_WEIGHTS)
WEEKLY_ADDITIVE = HoltWinters("additive", DAYS_PER_WEEK, STANDARD_WEIGHTS)
FITTED_WEEKLY = HoltWinters("multiplicative", DAYS_PER_WEEK)
INTRADAY = HoltWinters("additive", SLOTS_PER_DAY, STANDARD_WEIGHTS)


def day(alias: str, pos: str | int = "pos") -> Column:
    """Convert a position in the training index to a date column named ``alias``."""
    return TRAINING_INDEX.label(pos).alias(alias)


def slot_start() -> Column:
    """Convert ``pos`` in the five-minute index to the slot's start timestamp."""
    return TERMINAL_FEED_INDEX.label().alias("slot_start")


def amount() -> Column:
    """Alias the operators' ``value`` column as ``amount`` for reports."""
    return F.col("value").alias("amount")


def get_deduplicated_prices(
    declarations: DataFrame,
    index: TimeIndex = TRAINING_INDEX,
    keys: Sequence[str] = LANE_KEYS,
) -> DataFrame:
    """Return deduplicated declarations that have a parseable price."""
    return align.observations(
        declarations, keys, *_TIME_AND_PRICE, index, row_id=DECLARATION_KEYS
    )


def get_prices_with_arrival(
    declarations: DataFrame, index: TimeIndex, keys: Sequence[str] = LANE_KEYS
) -> DataFrame:
    """Return the priced rows of a table or stream with their arrival day, keeping duplicates."""
    passthrough_cols = [*DECLARATION_KEYS, "received_at"]
    priced = align.observations(
        declarations, keys, *_TIME_AND_PRICE, index, carry=passthrough_cols
    )
    return priced.withColumn("arrival_pos", index.position("received_at"))


def lane_totals(
    spark: SparkSession, data_dir: str, index: TimeIndex = TRAINING_INDEX
) -> DataFrame:
    """Load the total declared value per trade lane and day, in slot format."""
    return align.aggregate_to_slots(
        get_deduplicated_prices(read_table(spark, data_dir, "declarations"), index),
        LANE_KEYS,
        "sum",
    )


def load_lane_points(
    spark: SparkSession, data_dir: str, index: TimeIndex = TRAINING_INDEX
) -> DataFrame:
    """Load daily totals as one ``points`` array per lane."""
    return reshape.to_points(lane_totals(spark, data_dir, index), LANE_KEYS)


def lane_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each lane's training series from its first to last daily total, interpolating gaps."""
    return reshape.to_series(load_lane_points(spark, data_dir))


def load_lane_holdouts(
    spark: SparkSession, data_dir: str, origins: Sequence[int] = (END_OF_JUNE,)
) -> DataFrame:
    """Load each lane's series up to each origin, with the next 31 days of actuals as a holdout."""
    points = load_lane_points(spark, data_dir, THROUGH_JULY_INDEX)
    return reshape.to_series(evaluation.hold_out(points, origins, HORIZON))


def with_goods_group(lanes: DataFrame, data_dir: str) -> DataFrame:
    """Add ``goods_group`` from the catalog, defaulting to ``unlisted``. Expects one row per lane."""
    catalog = read_table(lanes.sparkSession, data_dir, "series_catalog")
    joined = lanes.join(
        catalog.select(*LANE_KEYS, "goods_group"), list(LANE_KEYS), "left"
    )
    return joined.fillna("unlisted", ["goods_group"])


def readings(terminal_readings: DataFrame) -> DataFrame:
    """Align the finite readings of a table or stream to the five-minute index."""
    return align.observations(
        terminal_readings, TERMINAL_KEYS, "read_at", "usd_amount", TERMINAL_FEED_INDEX
    )


def load_terminal_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest reading per terminal and five-minute slot."""
    return align.aggregate_to_slots(
        readings(read_table(spark, data_dir, "terminal_readings")), TERMINAL_KEYS
    )


def load_series_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the series vectors with their declared ``period``."""
    df = read_table(spark, data_dir, "series_vectors")
    return df.selectExpr("*", "season_len AS period", "0 AS first_pos")


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the series vectors, repartitioned by key for parallel per-series processing."""
    return repartition_by_keys(load_series_vectors(spark, data_dir), VECTOR_KEYS)


def load_settings_with_vectors(
    spark: SparkSession, data_dir: str, table_name: str, row_id: str
) -> DataFrame:
    """Load a table of analyst settings and left join each row to its series vector."""
    series = read_table(spark, data_dir, "series_vectors").select(*VECTOR_KEYS, "vals")
    joined = salted_left_join(
        read_table(spark, data_dir, table_name), series, VECTOR_KEYS, [row_id]
    )
    return joined.withColumn("first_pos", F.lit(0))


def unpack_extracts(spark: SparkSession, data_dir: str) -> str:
    """Unpack the external agency's archived CSV extracts into a new directory."""
    archive = read_table(spark, data_dir, "extract_lines")
    return unpack_archive(archive, new_run_folder(spark, "extracts"))


def run_july_forecast_job(
    spark: SparkSession, input_path: str, model_name: str = "holtwinters", **options
) -> ForecastRun:
    """Run the batch job on a CSV directory, training on January to June and forecasting July."""
    return run_forecast_job(
        spark,
        input_path=input_path,
        output_prefix=f"{new_run_folder(spark, 'delivery')}/{model_name}_",
        start="2018-01-01",
        end="2018-06-30",
        model_name=model_name,
        model_type="multiplicative",
        period=DAYS_PER_WEEK,
        horizon=HORIZON,
        **options,
    )


def forecast_july_from_export(spark: SparkSession, input_path: str) -> DataFrame:
    """Forecast July per lane from exported declarations with ISO timestamps, adding input stats."""
    run = run_july_forecast_job(spark, input_path, layout=EXPORT_LAYOUT, agg="sum")
    forecasts = run.forecasts.withColumnRenamed("ts", "forecast_date")
    return forecasts.join(
        run.models.select(*LANE_KEYS, "n_obs", "last_time"), list(LANE_KEYS)
    )
