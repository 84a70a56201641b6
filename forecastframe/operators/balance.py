"""Partitioning, join and ranking helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastframe.workspace import materialize

SALT_BUCKETS = 1024
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def task_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one task per core."""
    configured = (int(spark.conf.get(name, None) or 0) for name in _PARTITION_SETTINGS)
    return max(spark.sparkContext.defaultParallelism, *configured)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before work that is compute-heavy relative to its data size.

    Adaptive query execution coalesces partitions by size, which would concentrate the fits of
    many small series in a few tasks. An explicit partition count prevents this.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def salted_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Perform a salted many-to-one left join without a broadcast.

    Left rows that share a join key are salted by ``row_id`` into up to ``SALT_BUCKETS`` buckets,
    and the matching right row is replicated only to the buckets in use. The result is evenly
    partitioned for downstream work.
    """
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*row_id), F.lit(SALT_BUCKETS)))
    salted_keys = [*on, "_salt"]
    replicated = right.join(salted.select(*salted_keys).distinct(), list(on))
    joined = repartition_by_keys(salted, salted_keys).join(
        repartition_by_keys(replicated, salted_keys).hint("merge"), salted_keys, "left"
    )
    return joined.drop("_salt")


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Add a 1-based row number within each group, without sorting a large group in one task.

    If any group exceeds ``rows_per_task``, rows are range-partitioned, numbered within each
    partition and offset by their group's row count in earlier partitions. Range boundaries are
    sampled, so the partitioned data is materialized to keep it consistent for both consumers.
    ``order_cols`` must leave no ties, and ``group_cols`` must not contain nulls.
    """
    df = materialize(df, "unranked")
    if df.groupBy(*group_cols).count().filter(F.col("count") > rows_per_task).isEmpty():
        return df.withColumn(rank_col, _row_number(group_cols, order_cols))

    partitioned = df.repartitionByRange(
        task_count(df.sparkSession), *group_cols, *order_cols
    )
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    range_keys = [*group_cols, "_range"]
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_count = F.sum("count").over(cumulative_window) - F.col("count")
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, preceding_count.alias("_ahead"))
    )
    # Safe to broadcast: at most one group spans each boundary, so nonzero offsets are fewer than partitions.
    joined = partitioned.join(
        F.broadcast(offsets.filter("_ahead > 0")), range_keys, "left"
    )
    rank = _row_number(range_keys, order_cols) + F.zeroifnull("_ahead").cast("int")
    return joined.select(*df.columns, rank.alias(rank_col))


def _row_number(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
