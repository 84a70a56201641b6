"""Resample raw rows to one value per series and calendar slot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from forecastframe.arguments import require_choice
from forecastframe.functions.binding import evaluate_once
from forecastframe.functions.numbers import finite_or_null, is_finite, parse_decimal
from forecastframe.operators.balance import repartition_by_keys
from forecastframe.time_index import TimeIndex

# Supported per-slot aggregations. "last" breaks timestamp ties by taking the largest value.
AGGREGATES = {
    "last": "max(struct(ts, value)).value",
    "sum": "sum(value)",
    "mean": "avg(value)",
    "min": "min(value)",
    "max": "max(value)",
    "count": "count(value)",
}


def with_constant_key(df: DataFrame, name: str, key: str = "series_key") -> DataFrame:
    """Add a constant key column so that all rows form one series called ``name``."""
    return df.withColumn(key, F.lit(name))


def cast_value(df: DataFrame, value_col: str) -> DataFrame:
    """Cast the measure to a finite ``value`` or null, with a ``status`` of ok, missing or malformed."""
    is_blank = F.coalesce(F.trim(F.col(value_col).cast("string")), F.lit("")) == ""
    parsed = evaluate_once(df, _number=_as_double(df, value_col))
    number = F.col("_number")
    status = (
        F.when(is_finite(number), "ok").when(is_blank, "missing").otherwise("malformed")
    )
    return parsed.withColumns({"value": finite_or_null(number), "status": status}).drop(
        "_number"
    )


def filter_training_window(df: DataFrame, time_col: str, index: TimeIndex) -> DataFrame:
    """Filter to the time range of ``index`` and add the timezone-naive timestamp ``ts``.

    The bounds are cast to match the time column so that the filter is pushed down to the scan.
    """
    time = F.col(time_col)
    data_type = df.select(time_col).schema[0].dataType
    bounds = [index.label(pos).cast("timestamp_ntz") for pos in (0, index.size)]
    local_time = time.try_cast("timestamp_ntz")
    if isinstance(data_type, TimestampType):
        timezone = F.lit(index.tz)
        bounds = [
            F.concat_ws(" ", bound, timezone).cast("timestamp") for bound in bounds
        ]
        since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(time)
        utc = F.expr("TIMESTAMP_NTZ'1970-01-01'") + since_epoch
        local_time = F.convert_timezone(F.lit("UTC"), timezone, utc)
    elif not isinstance(data_type, DateType):
        time = local_time
    return df.filter((time >= bounds[0]) & (time < bounds[1])).withColumn(
        "ts", local_time
    )


def observations(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    index: TimeIndex,
    *,
    row_id: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the valid rows of a table or stream with keys, ``ts``, ``value``, ``pos`` and ``carry``.

    A row is valid if its keys are not null, its time is within ``index`` and its measure is a
    finite number. If ``row_id`` is given, each series is deduplicated on those columns.
    """
    rows = filter_training_window(df, time_col, index)
    for key in keys:
        rows = rows.filter(F.col(key).isNotNull())
    rows = evaluate_once(rows, value=_as_double(df, value_col)).filter(
        is_finite(F.col("value"))
    )
    rows = rows.select(*dict.fromkeys([*keys, *row_id, *carry, "ts", "value"]))
    if row_id:
        # Including the keys avoids the sort-based aggregate Spark needs for non-grouping string columns.
        rows = rows.dropDuplicates([*row_id, *keys])
    return rows.withColumn("pos", index.position("ts"))


def aggregate_to_slots(
    observed: DataFrame, keys: Sequence[str], agg: str = "last"
) -> DataFrame:
    """Aggregate the observations of each series and slot into one ``value``.

    This reduces a hot key to one row per slot, starting with map-side partial aggregation.
    """
    aggregated = summarise_slots(observed, keys, value=agg)
    return aggregated.withColumn("value", F.col("value").cast("double"))


def summarise_slots(observed: DataFrame, keys: Sequence[str], **aggs: str) -> DataFrame:
    """Compute several aggregates per series and slot, each given as ``output_column=aggregate``."""
    for agg in aggs.values():
        require_choice("agg", agg, AGGREGATES)
    columns = [F.expr(AGGREGATES[agg]).alias(name) for name, agg in aggs.items()]
    return observed.groupBy(*keys, "pos").agg(*columns)


def with_neighbours(
    slots: DataFrame, keys: Sequence[str], index: TimeIndex | None
) -> DataFrame:
    """Return one row per series and position, with the nearest observed slots ``earlier`` and ``later``.

    At an observed position, both structs hold that slot. The output covers ``index``, or the
    first through last observed slot if it is ``None``. Gap rows are exploded from the observed
    slots, so only observed slots are shuffled and sorted.
    """
    window = Window.partitionBy(*keys).orderBy("pos")
    slot = F.struct(*(name for name in slots.columns if name not in keys))
    with_next = repartition_by_keys(slots, keys).select(
        *keys,
        slot.alias("_here"),
        F.lead(slot).over(window).alias("_next"),
        F.lag("pos").over(window).isNull().alias("_opens"),
    )
    first, last = (
        ("if(_opens, 0, _here.pos)", index.last)
        if index
        else ("_here.pos", "_here.pos")
    )
    positions = F.expr(f"explode(sequence({first}, coalesce(_next.pos - 1, {last})))")
    return with_next.withColumn("pos", positions).select(
        *keys,
        "pos",
        F.expr("if(_here.pos <= pos, _here, NULL) AS earlier"),
        F.expr("if(pos <= _here.pos, _here, _next) AS later"),
    )


def reindex_slots(slots: DataFrame, keys: Sequence[str], index: TimeIndex) -> DataFrame:
    """Reindex each series to one row per slot of ``index``, with null measures in the gaps."""
    measures = [
        F.expr(f"if(earlier.pos = pos, earlier.`{name}`, NULL)").alias(name)
        for name in slots.columns
        if name not in (*keys, "pos")
    ]
    return with_neighbours(slots, keys, index).select(*keys, "pos", *measures)


def _as_double(df: DataFrame, name: str) -> Column:
    if isinstance(df.select(name).schema[0].dataType, StringType):
        return parse_decimal(F.col(name))
    return F.col(name).cast("double")
