"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least

# Limits the relative rank error of quantiles to 1 / 1000.
QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog buckets give a standard error of about 0.8%.
LOG_BUCKETS = 14


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact count ``n`` and the named approximate quantiles for each group."""
    aggregated = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"),
        F.percentile_approx(
            value_col, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("found"),
    )
    quantile_cols = [F.col("found")[i].alias(name) for i, name in enumerate(quantiles)]
    return aggregated.select(*group_cols, "n", *quantile_cols)


def approx_rolling_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, span: int
) -> DataFrame:
    """Estimate distinct counts per slot (``in_slot``) and over a rolling window (``in_span``).

    Each window covers the last ``span`` slots. Sketches are built once per slot and merged per
    window, so raw rows are never duplicated.
    """
    require_at_least("span", span, 1)
    sketches = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col("pos").alias("own_pos"))
        .agg(F.hll_sketch_agg(value_col, LOG_BUCKETS).alias("sketch"))
    )
    return (
        sketches.withColumn(
            "pos", F.expr(f"explode(sequence(own_pos, own_pos + {span - 1}))")
        )
        .groupBy(*keys, "pos")
        .agg(
            F.expr(
                "max(if(pos = own_pos, hll_sketch_estimate(sketch), NULL)) AS in_slot"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS in_span"),
        )
        .filter("in_slot IS NOT NULL")
    )
