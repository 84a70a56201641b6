"""Weighted source mixing through hierarchical allocation of a token budget."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.llm.columns import (
    draw,
    named,
    pack_rows,
    text_or_empty,
    unpack_rows,
    word_count,
)
from forecastframe.llm.ranking import running_total
from forecastframe.operators.balance import salted_left_join
from forecastframe.workspace import materialize

# Each leaf row holds only a few numbers, so the broadcast stays below about 20 MB.
MAX_BROADCAST_LEAVES = 250_000


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree: a grouping column and the relative weights of sibling nodes.

    Each key in ``weights`` is either a column value as a string or a node's full path from the root
    as a tuple, which takes precedence. Unlisted nodes use ``default``. Weight 0 excludes a node.
    """

    column: str
    weights: Mapping[str | tuple | None, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        cases = []
        for key, weight in sorted(
            self.weights.items(), key=lambda e: not isinstance(e[0], tuple)
        ):
            suffix = key if isinstance(key, tuple) else (key,)
            target = F.array(*(F.lit(part).cast("string") for part in suffix))
            cases.append(
                F.when(
                    F.slice(path, -len(suffix), len(suffix)) == target, float(weight)
                )
            )
        return F.coalesce(*cases, F.lit(float(self.default)))


def mix(
    docs: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    *,
    max_epochs: int = 1,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample rows to fill each leaf's quota, one row per use, adding ``epoch`` and ``n_tokens``.

    ``leaf_quotas`` allocates the ``budget``. Each leaf's documents are repeated in a different
    seeded order per epoch, and the shortest prefix that reaches the quota is selected. Documents
    are never split, so a quota is exceeded by less than one document. ``tokens`` is a row's token
    count and defaults to the word count of its full ``text``. Only token counts are sorted, in
    range buckets, so leaves may be arbitrarily skewed. Texts are not shuffled unless there are too
    many leaves to broadcast.

    Null is treated as a regular node. Rows without tokens, such as null and empty texts, are never
    selected. Rows in a leaf that share an id, including null, count as one document: their token
    counts are summed before any shuffle, and they are selected or dropped together. Empty input
    returns an empty result.
    """
    _validate_arguments(levels, budget, max_epochs)
    path = F.array(*(named(level.column).cast("string") for level in levels))
    token_count = (
        word_count(text_or_empty("text")) if tokens is None else tokens.cast("long")
    )
    packed = pack_rows(
        docs,
        path=path,
        leaf=_leaf_key(path),
        identity=F.xxhash64(named(id_col)),
        n_tokens=F.greatest(token_count, F.lit(0)),
    )
    doc_sizes = packed.groupBy("path", "leaf", "identity").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    doc_sizes = materialize(doc_sizes.filter("n_tokens > 0"), "document-sizes")
    leaf_totals = doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
    quotas = leaf_quotas(leaf_totals, levels, budget, max_epochs).select(
        _leaf_key(F.col("path")).alias("leaf"),
        F.expr("quota DIV supply").cast("int").alias("whole_epochs"),
        (F.col("quota") % F.col("supply")).alias("rest"),
    )
    quotas = materialize(quotas, "leaf-quotas")
    can_broadcast = quotas.count() <= MAX_BROADCAST_LEAVES

    def join_on_leaf(df: DataFrame, leaves: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(leaves), "leaf", "left")
        return salted_left_join(df, leaves, ["leaf"], ["identity"])

    sort_key = draw(seed, F.col("whole_epochs"), F.col("identity"))
    partial_epoch = (
        join_on_leaf(doc_sizes, quotas).filter("rest > 0").withColumn("turn", sort_key)
    )
    ranked = running_total(partial_epoch, ["leaf"], "turn", [], F.col("n_tokens"))
    cutoffs = (
        ranked.filter("before < rest")
        .groupBy("leaf")
        .agg(F.max("turn").alias("last_turn"))
    )
    joined = join_on_leaf(
        packed, materialize(quotas.join(cutoffs, "leaf", "left"), "leaf-cuts")
    )

    n_copies = F.col("whole_epochs") + F.when(
        sort_key <= F.col("last_turn"), 1
    ).otherwise(0)
    epoch_tokens = F.array_repeat("n_tokens", F.when(F.col("n_tokens") > 0, n_copies))
    sampled = joined.select(
        "row", F.posexplode(epoch_tokens).alias("epoch", "n_tokens")
    )
    return unpack_rows(sampled, epoch=F.col("epoch"), n_tokens=F.col("n_tokens"))


def leaf_quotas(
    leaves: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    max_epochs: int = 1,
) -> DataFrame:
    """Add a token ``quota`` to each leaf, given its ``path`` of node names and token ``supply``.

    A leaf's capacity is its supply times ``max_epochs``, and a parent's is the sum over its
    children. Quotas are allocated top-down by weight, and any amount above a child's capacity is
    redistributed to its siblings. A shortfall therefore reaches an ancestor's siblings only when
    the whole subtree is exhausted. ``budget`` defaults to the total supply and is capped at the
    total capacity. Quotas are rounded to whole tokens.
    """
    _validate_arguments(levels, budget, max_epochs)
    leaves = materialize(leaves, "leaf-supplies")
    nodes = leaves.select(
        "path", "supply", (F.col("supply") * max_epochs).alias("capacity")
    )
    level_dfs = []
    for depth in reversed(range(len(levels))):
        weight = levels[depth].weight_of(F.col("path"))
        level_df = nodes.select(
            "path",
            "supply",
            F.slice("path", 1, depth).alias("parent"),
            weight.alias("weight"),
            F.when(weight > 0, F.col("capacity")).otherwise(0).alias("capacity"),
        )
        level_dfs.append(level_df)
        nodes = level_df.groupBy(F.col("parent").alias("path")).agg(
            F.sum("supply").alias("supply"), F.sum("capacity").alias("capacity")
        )

    allocated = nodes.withColumn(
        "quota", F.col("supply") if budget is None else F.lit(budget)
    )
    for level_df in reversed(level_dfs):
        parents = allocated.select(
            F.col("path").alias("parent"), F.col("quota").alias("budget")
        )
        allocated = _allocate_budget(level_df.join(parents, "parent"))
    return allocated.select(
        "path", "supply", F.round("quota").cast("long").alias("quota")
    )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate each child min(capacity, rate * weight), at the rate that uses its parent's budget.

    This is weighted water-filling: children saturate in order of capacity / weight. Assuming any
    prefix is saturated gives a lower bound on the rate for the rest, and the largest is exact.
    """
    siblings = Window.partitionBy("parent")
    sort_keys = [F.try_divide("capacity", "weight"), F.col("path")]
    preceding = siblings.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, -1)
    remaining = siblings.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    unallocated = F.col("budget") - F.zeroifnull(F.sum("capacity").over(preceding))
    rates = children.withColumn(
        "rate", F.try_divide(unallocated, F.sum("weight").over(remaining))
    )
    share = F.zeroifnull(F.max("rate").over(siblings)) * F.col("weight")
    return rates.select("path", "supply", F.least("capacity", share).alias("quota"))


def _leaf_key(path: Column) -> Column:
    # Array hashing skips nulls, so paths that differ only in null position would collide.
    return F.xxhash64(F.to_json(path))


def _validate_arguments(
    levels: Sequence[Level], budget: int | None, max_epochs: int
) -> None:
    require_at_least("the number of levels", len(levels), 1)
    require_at_least("max_epochs", max_epochs, 1)
    if budget is not None:
        require_at_least("budget", budget, 0)
