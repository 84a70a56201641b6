"""Chain-ladder nowcasting of recent slots that are incomplete due to late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nowcast_totals(
    observations: DataFrame, keys: Sequence[str], now: int, min_total: float = 1e-9
) -> DataFrame:
    """Estimate the final total per series and ``pos`` from the sum ``reported`` as of ``now``.

    ``observations`` must have an ``arrival_pos`` column. The development factor from one delay to
    the next is estimated from the series' slots old enough to have reached both, and defaults to 1
    if either sum is below ``min_total``. A slot's ``factor`` is the product of its remaining
    development factors, and its ``value`` is ``reported * factor``. Rows are pre-aggregated by
    slot and delay, so the work per series is bounded by the time range.
    """
    slot_keys = [*keys, "pos"]
    reported = observations.filter(f"pos <= {now} AND arrival_pos <= {now}")
    delay = F.expr("greatest(arrival_pos - pos, 0) AS delay")
    arrivals = reported.groupBy(*slot_keys, delay).agg(F.sum("value").alias("value"))
    values_by_delay = F.expr(
        "map_from_entries(collect_list(struct(delay, value))) AS arrived"
    )
    triangle = (
        arrivals.groupBy(*slot_keys)
        .agg(values_by_delay)
        .withColumn("delay", F.expr(f"explode(sequence(0, {now} - pos))"))
        .selectExpr(*slot_keys, "delay", "zeroifnull(arrived[delay]) AS value")
    )
    delay_window = Window.partitionBy(*slot_keys).orderBy("delay")
    cumulative = triangle.withColumns(
        {
            "so_far": F.sum("value").over(delay_window),
            "next": F.lead("value").over(delay_window),
        }
    )
    # At each delay, ``next`` is null only for the slot of exactly that age; older slots have one.
    delay_totals = cumulative.groupBy(*keys, "delay").agg(
        F.expr("sum(so_far) FILTER (WHERE next IS NOT NULL) AS before"),
        F.expr("sum(so_far + next) AS after"),
        F.expr("max(so_far) FILTER (WHERE next IS NULL) AS reported"),
    )
    dev_factor = F.expr(
        f"if(before >= {min_total}D AND after >= {min_total}D, after / before, 1D)"
    )
    factor = F.product(dev_factor).over(
        Window.partitionBy(*keys).orderBy(F.desc("delay"))
    )
    with_factors = delay_totals.withColumn("factor", factor).filter(
        "reported IS NOT NULL"
    )
    return with_factors.selectExpr(
        *keys,
        f"{now} - delay AS pos",
        "reported",
        "factor",
        "reported * factor AS value",
    )
