"""Sharding by stratified interleaving, preserving the corpus's source distribution per shard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.llm.columns import draw, named, pack_rows, unpack_rows
from forecastframe.llm.ranking import running_total


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    strata: Sequence[str] = ("source",),
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (position in the shard), both contiguous from 0.

    Rows in each stratum are ranked by a seeded hash of ``key``. Rank r of n maps to the fraction
    (r + offset) / n, where a seeded per-stratum offset keeps small strata from clustering at one
    position. All rows are sorted by that fraction and split into ranges whose sizes differ by at
    most one. Every shard, and every contiguous range of slots, therefore represents each stratum
    proportionally. No stratum is sorted in a single task, and input partitioning has no effect.

    No rows are dropped. Null is a valid stratum and key value. No other columns are inspected, so
    texts may be null, empty or of any length. Rows with the same stratum and ``key`` are
    interchangeable and get consecutive ranks. With fewer rows than shards, some shards are empty.
    Empty input returns an empty result.
    """
    require_at_least("n_shards", n_shards, 1)
    packed = pack_rows(
        docs, stratum=F.struct(*map(named, strata)), key=F.struct(*map(named, key))
    )
    randomized = packed.withColumn("draw", draw(seed, F.col("key")))
    ranked = running_total(randomized, ["stratum"], "draw", ["key"], F.lit(1))

    fraction = (F.col("before") + draw(seed, F.col("stratum"))) / F.col("total")
    with_fraction = ranked.select("row", "stratum", fraction.alias("fraction"))
    interleaved = running_total(with_fraction, [], "fraction", ["stratum"], F.lit(1))

    sharded = interleaved.withColumn("shard", F.expr(f"before * {n_shards} DIV total"))
    shard_start = F.expr(f"(shard * total + {n_shards - 1}) DIV {n_shards}")
    return unpack_rows(
        sharded, shard=F.col("shard").cast("int"), slot=F.col("before") - shard_start
    )
