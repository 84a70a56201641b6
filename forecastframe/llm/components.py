"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``root``, given edges (``node``, ``parent``) that point to smaller nodes.

    Roots have no output row. Each iteration shortcuts a node's edge to its minimum parent to the
    grandparent, and rewires its other edges to connect the minimum parents of both endpoints (Liu
    and Tarjan 2019). The edge count never grows, path lengths halve, and iteration stops when no
    edge changes. Each iteration is materialized, so losing an executor recomputes only that one.
    Large components are never collected: minima are aggregated map-side, and the joins are plain
    equi-joins whose skewed keys are split by adaptive query execution.
    """
    edges = materialize(edges.distinct(), "links")
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("low")), "lowest"
        )
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("low").alias("above")
        )
        joined = edges.join(min_parents, "node").join(grandparents, "parent", "left")
        is_min_parent = F.col("parent") == F.col("low")
        src = F.when(is_min_parent, F.col("node")).otherwise(F.col("low"))
        dst = F.coalesce("above", "parent")
        grouped_edges = joined.filter(src != dst).groupBy(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
        changed = F.bool_or(~is_min_parent | F.col("above").isNotNull())
        edges = materialize(grouped_edges.agg(changed.alias("changed")), "links")
        if edges.filter("changed").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
