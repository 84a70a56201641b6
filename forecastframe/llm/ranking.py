"""Running totals in groups of any size, from built-in functions alone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.operators.balance import task_count

BANDS_PER_TASK = 8


def running_total(
    rows: DataFrame, group: list[str], fraction: str, ties: list[str], weight: Column
) -> DataFrame:
    """Add ``before``, the weight of a group's earlier rows, and ``total``, that of all its rows.

    Rows are ordered by the column ``fraction``, then by ``ties``. The fraction must be spread
    evenly over [0, 1): it cuts every group into bands, each band is sorted on its own, and only
    one sum per band meets the rest of its group. The ``group`` columns must not be null.
    """
    n_bands = BANDS_PER_TASK * task_count(rows.sparkSession)
    banded = rows.withColumns(
        {"band": F.floor(F.col(fraction) * n_bands), "weight": weight}
    )
    band = [*group, "band"]
    in_group = Window.partitionBy(*group)
    sums = banded.groupBy(*band).agg(F.sum("weight").alias("weight"))
    offsets = sums.select(
        *band,
        _preceding_weight_sum(in_group.orderBy("band")).alias("earlier_bands"),
        F.sum("weight").over(in_group).alias("total"),
    )
    in_band = _preceding_weight_sum(Window.partitionBy(*band).orderBy(fraction, *ties))
    before = (F.col("earlier_bands") + in_band).alias("before")
    return banded.join(offsets, band).select(*rows.columns, before, "total")


def _preceding_weight_sum(order: Window) -> Column:
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("weight").over(so_far) - F.col("weight")
