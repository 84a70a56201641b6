"""Exact top-k inner product search over an index keyed by nearest pivot and distance.

Vectors are integer arrays, so scores and ties are exact; ``quantise`` converts float vectors.
Rows with a null id, a null vector or a null component are ignored. Shorter vectors are treated as
zero-padded, and scores are clamped to the 64-bit range. Rows are deduplicated by id, keeping the
lexicographically smallest vector.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.llm.columns import named, nondeterministic_arrow_udf
from forecastframe.llm.kernels.annuli import (
    NO_SCORE,
    Rings,
    choose_pivots,
    pivot_distances,
    to_matrix,
    score_upper_bound,
    squared_norms,
)
from forecastframe.operators.balance import repartition_by_keys
from forecastframe.workspace import materialize

_BLOCK_KEYS = ["pivot", "part", "lane"]


class PivotBounds(NamedTuple):
    """The minimum radius, maximum radius and maximum squared norm for each non-empty pivot."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest_square: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Materialized vectors with their ``pivot`` and ``radius``, plus the pivots and bounds."""

    entries: DataFrame
    pivots: Broadcast
    extents: PivotBounds


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x); non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantise_component)


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    rows_per_pivot: int = 2048,
    max_pivots: int = 1024,
    sample_size: int = 16_384,
) -> PivotIndex:
    """Index each vector by its nearest pivot and its distance to that pivot.

    Up to ``max_pivots`` pivots are chosen using a sample of at most ``sample_size`` vectors. They
    affect pruning efficiency, never search results. Empty input returns an empty index.
    """
    require_at_least("rows_per_pivot", rows_per_pivot, 1)
    require_at_least("max_pivots", max_pivots, 1)
    require_at_least("sample_size", sample_size, 1)
    df = _prepare_vectors(vectors, id_col, vector_col)
    n_rows, n_dims = df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = df.orderBy(F.xxhash64("id"), "id").limit(sample_size).toArrow()["vector"]
    n_pivots = min(max_pivots, 1 + n_rows // rows_per_pivot)
    pivot_matrix = (
        choose_pivots(to_matrix(sample, n_dims), n_pivots)
        if n_rows
        else np.zeros((1, 1))
    )
    pivots = df.sparkSession.sparkContext.broadcast(pivot_matrix)

    def assign_pivots(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch, n_dims)
        distances = pivot_distances(matrix, pivots.value)
        fields = [
            distances.argmin(axis=1),
            distances.min(axis=1),
            squared_norms(matrix),
        ]
        return pa.StructArray.from_arrays(fields, ["pivot", "radius", "square"])

    key = nondeterministic_arrow_udf(
        assign_pivots, "pivot LONG, radius DOUBLE, square DOUBLE"
    )("vector")
    entries = materialize(
        df.withColumn("key", key).select("id", "vector", "key.*"), "pivot-index"
    )
    bounds = entries.groupBy("pivot").agg(
        F.min("radius"), F.max("radius"), F.max("square")
    )
    columns = bounds.toArrow().sort_by("pivot").columns
    return PivotIndex(
        entries, pivots, PivotBounds(*(column.to_numpy() for column in columns))
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``id_col``, ``score``.

    Ties are broken by smallest id; with fewer than ``k`` candidates, all are returned. Each query
    first probes its nearest pivot. The k-th score there becomes a pruning threshold, and other
    pivots are probed only if their upper bound reaches it. Each block holds at most about
    ``block_rows`` queries and as many vectors, so neither side is broadcast and a skewed pivot is
    split across tasks. Unclustered data allows little pruning and costs a full cross product.
    """
    require_at_least("k", k, 1)
    require_at_least("block_rows", block_rows, 1)
    pivots, bounds = index.pivots, index.extents

    def select_pivots(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
        """Return each query's nearest pivot, then any whose upper bound reaches its threshold."""
        matrix = to_matrix(batch, pivots.value.shape[1])
        distances = pivot_distances(matrix, pivots.value[bounds.pivot])
        max_scores = score_upper_bound(
            squared_norms(matrix)[:, None], distances, *bounds[1:]
        )
        order = distances.argsort(axis=1, kind="stable")
        probe_mask = (
            np.take_along_axis(max_scores, order, axis=1)
            >= thresholds.to_numpy()[:, None]
        )
        probe_mask[:, :1] = True
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, bounds.pivot[order[probe_mask]])

    def search(probes: DataFrame) -> DataFrame:
        candidates = _search_blocks(index, probes, k + skip_own_id, block_rows)
        return candidates.filter("id != query_id") if skip_own_id else candidates

    select_pivots_udf = nondeterministic_arrow_udf(select_pivots, "ARRAY<LONG>")
    query_df = _prepare_vectors(queries, id_col, vector_col).withColumnRenamed(
        "id", "query_id"
    )
    nearest_pivot = F.get(select_pivots_udf("vector", F.lit(float("inf"))), 0)
    query_df = materialize(query_df.withColumn("home", nearest_pivot), "queries")
    initial_probes = query_df.withColumns(
        {"floor": F.lit(NO_SCORE), "pivots": F.array("home")}
    )
    initial_hits = materialize(_keep_top_k(search(initial_probes), k), "nearest-scores")

    thresholds = initial_hits.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    with_threshold = query_df.join(thresholds, "query_id", "left")
    with_threshold = with_threshold.withColumn(
        "floor", F.coalesce("floor", F.lit(NO_SCORE))
    )
    other_pivots = F.array_remove(select_pivots_udf("vector", "floor"), F.col("home"))
    other_hits = search(
        materialize(with_threshold.withColumn("pivots", other_pivots), "routes")
    )
    top_hits = _keep_top_k(initial_hits.drop("rank").unionByName(other_hits), k)
    return top_hits.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _prepare_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = vectors.select(
        named(id_col).cast("long").alias("id"),
        named(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialize(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    # Spark applies this limit within each task before the shuffle.
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search_blocks(
    index: PivotIndex, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` hits from every vector bucket of each of its ``pivots``.

    Within a pivot, vectors are hashed into ``part`` buckets and queries into ``lane`` buckets.
    Each (``part``, ``lane``) pair forms one block.
    """
    pivots = index.pivots

    def search_block(probes: pa.Table, entries: pa.Table) -> pa.Table:
        scores = ids = np.empty((0, k), np.int64)
        if len(probes) and len(entries):
            pivot = pivots.value[[entries["pivot"][0].as_py()]]
            query_matrix, entry_matrix = (
                to_matrix(side["vector"], pivot.size) for side in (probes, entries)
            )
            rings = Rings(
                entries["id"].to_numpy(), entry_matrix, entries["radius"].to_numpy()
            )
            distances = pivot_distances(query_matrix, pivot)[:, 0]
            scores, ids = rings.search(
                query_matrix, distances, probes["floor"].to_numpy(), k
            )
        hits = np.nonzero(scores != NO_SCORE)
        query_ids = probes["query_id"].to_numpy()[hits[0]]
        return pa.table({"query_id": query_ids, "id": ids[hits], "score": scores[hits]})

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("pivot").agg(
            F.ceil(F.count("*") / block_rows).alias(output_col)
        )

    def assign_blocks(
        df: DataFrame, key_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        # ``bucket_counts`` has one row per pivot, so it is small enough to broadcast.
        salted = df.join(F.broadcast(bucket_counts), "pivot")
        salted = salted.withColumn(
            salt_col, F.pmod(F.xxhash64(key_col), F.col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return repartition_by_keys(replicated, _BLOCK_KEYS)

    probe_df = queries.select(
        "query_id", "vector", "floor", F.explode("pivots").alias("pivot")
    )
    bucket_counts = count_buckets(probe_df, "lane").join(
        count_buckets(index.entries, "part"), "pivot"
    )
    probe_blocks = assign_blocks(probe_df, "query_id", "lane", "part").groupBy(
        *_BLOCK_KEYS
    )
    entry_blocks = assign_blocks(
        index.entries.drop("square"), "id", "part", "lane"
    ).groupBy(*_BLOCK_KEYS)
    return probe_blocks.cogroup(entry_blocks).applyInArrow(
        search_block, "query_id LONG, id LONG, score LONG"
    )
