"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, with no pruning. The filter is partitioned by key
into shards of roughly equal size. The shard count grows with the corpus, so the error rate is
independent of corpus size. N-grams are identified by 63-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecastframe.arguments import require_at_least
from forecastframe.llm.columns import named, text_or_empty, values_of
from forecastframe.llm.kernels.bloom import (
    build_filter,
    expected_count,
    quantise_counts,
    read_levels,
)
from forecastframe.llm.kernels.ngrams import (
    Ngrams,
    group_by_shard,
    interpolate,
    shard_ids,
)
from forecastframe.llm.kernels.packing import pack_binary, run_bounds, unpack_binary
from forecastframe.operators.balance import task_count
from forecastframe.workspace import materialize

# Approximate number of bytes of text that a task converts to n-grams at a time.
BLOCK_BYTES = 2 << 20
_SHARD_SCHEMA = """shard LONG, filter BINARY, tokens BINARY, counts BINARY,
    n_tokens LONG, n_quantised DOUBLE"""
_SCORES_SCHEMA = "n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored as a materialized table with one row per shard, plus overall totals.

    Each row holds the shard's ``filter`` and, for the unigram baseline, its sorted ``tokens`` with
    their exact ``counts``. ``n_quantised`` is ``n_tokens`` computed from the quantised counts.
    """

    shards: DataFrame
    order: int
    n_shards: int
    n_tokens: int
    n_quantised: float
    n_distinct: int
    filter_bytes: int

    @property
    def n_bytes(self) -> int:
        """The in-memory size of the model in bytes."""
        return self.filter_bytes + 16 * self.n_distinct + 8 * self.n_shards


def train(
    docs: DataFrame,
    order: int = 2,
    *,
    text_col: str = "text",
    text_per_shard: int = 1 << 20,
) -> LanguageModel:
    """Count all n-grams up to ``order`` in the full texts and build the filter on the cluster.

    Tasks pre-aggregate one block of texts at a time and emit one packed row per shard they have
    keys for. Shuffled rows therefore never outnumber n-grams, and a hot key reaches its shard at
    most once per block. There is one shard per ``text_per_shard`` bytes of the corpus.

    Null texts are treated as empty (a single end token), and duplicate rows are counted each time.
    An empty DataFrame produces an empty model.
    """
    require_at_least("order", order, 1)
    require_at_least("text_per_shard", text_per_shard, 1)
    texts = docs.select(text_or_empty(text_col).cast("binary").alias("text"))
    n_shards = 1 + _total_text_length(texts) // text_per_shard
    partial_counts = texts.mapInArrow(
        partial(_count_blocks, order, n_shards),
        "shard LONG, keys BINARY, counts BINARY",
    )
    shard_rows = partial_counts.groupBy("shard").applyInArrow(
        _build_shard, _SHARD_SCHEMA
    )
    shards = materialize(shard_rows, "ngram-filter")
    size_cols = (
        "n_tokens",
        "n_quantised",
        F.expr("length(tokens) DIV 8"),
        F.length("filter"),
    )
    totals = shards.agg(
        *(F.zeroifnull(F.sum(size_col)) for size_col in size_cols)
    ).first()
    return LanguageModel(shards, order, n_shards, *totals)


def score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the full text under the interpolated n-gram model, with
    all counts read by repeatedly probing the filter. ``base_score`` is the log10 probability under
    exact add-one smoothed unigrams, and ``n_known`` counts the tokens seen in training.

    Models up to ``max_broadcast_bytes`` are broadcast to avoid a shuffle. Larger models stay
    distributed, and the lookup keys are shuffled to their shards. Both strategies read the same
    bits and produce identical scores.

    Null texts are scored as empty. Ids are passed through, so they may be null or duplicated;
    other columns are dropped. An empty DataFrame produces an empty result, and an empty model
    scores every text as 0.
    """
    texts = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text")
    )
    schema = StructType(
        [texts.schema["id"], *StructType.fromDDL(_SCORES_SCHEMA)]
    ).toNullable()
    score_fn = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(texts, model, schema).withColumnRenamed("id", id_col)


def _total_text_length(texts: DataFrame) -> int:
    return texts.agg(F.zeroifnull(F.sum(F.length("text") + 1))).first()[0]


def _split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, end - start) for start, end in pairwise(run_bounds(labels))
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        yield from _split_by_label(batch, np.cumsum(sizes) // BLOCK_BYTES)


def _count_blocks(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        keys, counts = Ngrams(values_of(block["text"]), order).counts()
        yield group_by_shard(keys, n_shards, counts=counts.astype(np.uint32))


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key, returning the sorted distinct keys and their totals.

    Buffered batches are merged once their keys outnumber the keys already merged.
    """

    def merge_counts(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*parts))
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        return distinct_keys, np.bincount(inverse, counts)

    parts, n_buffered = [], 0
    for batch in batches:
        if parts and n_buffered > 2 * len(parts[0][0]):
            parts = [merge_counts(parts)]
            n_buffered = len(parts[0][0])
        parts.append(
            (
                unpack_binary(batch["keys"], np.uint64),
                unpack_binary(batch["counts"], np.uint32),
            )
        )
        n_buffered += len(parts[-1][0])
    return merge_counts(parts)


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, counts = _sum_counts(batches)
    is_unigram = keys & np.uint64(1) == 0
    shard = {
        "shard": key[0].as_py(),
        "filter": build_filter(keys, counts).tobytes(),
        "tokens": keys[is_unigram].tobytes(),
        "counts": counts[is_unigram].astype(np.int64).tobytes(),
        "n_tokens": int(counts[is_unigram].sum()),
        "n_quantised": expected_count(quantise_counts(counts[is_unigram])).sum(),
    }
    yield pa.RecordBatch.from_pylist([shard])


def _score_by_broadcast(
    texts: DataFrame, model: LanguageModel, schema: StructType
) -> DataFrame:
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(_collect_shards(model))
    order = model.order
    n_shards = model.n_shards
    masses = _unigram_masses(model)

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, bounds, tokens, counts = broadcast_shards.value
        for block in _iter_blocks(batches):
            ngrams = Ngrams(values_of(block["text"]), order)
            keys, key_indices = ngrams.index()
            key_shards = shard_ids(keys, n_shards)
            levels = read_levels(
                filters, bounds[key_shards], bounds[key_shards + 1], keys
            )
            yield _compute_scores(
                block["id"],
                ngrams,
                key_indices,
                levels,
                _lookup_exact_counts(tokens, counts, keys),
                masses,
            )

    return texts.mapInArrow(score_blocks, schema)


def _collect_shards(model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Collect all shards into contiguous arrays on the driver, one partition at a time."""
    sizes = np.zeros((model.n_shards + 1, 2), np.int64)
    lengths = model.shards.selectExpr("shard", "length(filter)", "length(tokens) DIV 8")
    for shard, *size in lengths.collect():
        sizes[shard + 1] = size
    bounds, token_bounds = sizes.cumsum(axis=0).T
    filters = np.empty(model.filter_bytes, np.uint8)
    tokens = np.empty(model.n_distinct, np.uint64)
    counts = np.empty(model.n_distinct, np.int64)
    for row in model.shards.toLocalIterator():
        token_slice = slice(token_bounds[row.shard], token_bounds[row.shard + 1])
        filters[bounds[row.shard] : bounds[row.shard + 1]] = np.frombuffer(
            row.filter, np.uint8
        )
        tokens[token_slice] = np.frombuffer(row.tokens, np.uint64)
        counts[token_slice] = np.frombuffer(row.counts, np.int64)
    return filters, bounds, tokens, counts


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, schema: StructType
) -> DataFrame:
    """Shuffle each block's distinct keys to their shards for lookup, then score the block."""
    order = model.order
    n_shards = model.n_shards
    masses = _unigram_masses(model)
    n_blocks = max(
        task_count(texts.sparkSession), _total_text_length(texts) // BLOCK_BYTES
    )
    # When blocks far outnumber shards, replicate each shard to spread the lookup load.
    n_replicas = 1 + n_blocks // (16 * n_shards)

    def build_requests(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        keys, _ = Ngrams(values_of(block["text"]), order).index()
        keys_by_shard = group_by_shard(keys, n_shards)
        return pa.table(
            keys_by_shard.append_column("block", pa.repeat(key[0], len(keys_by_shard)))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = Ngrams(values_of(block["text"]), order)
        responses = responses.sort_by("shard")
        levels = unpack_binary(responses["levels"], np.uint8)
        exact_counts = unpack_binary(responses["exact"], np.int64)
        ids = block["id"].combine_chunks()
        return pa.table(
            _compute_scores(
                ids, ngrams, ngrams.index()[1], levels, exact_counts, masses
            )
        )

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard LONG, keys BINARY, block LONG"
    )
    replica_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
    shards = model.shards.select(
        "shard", "filter", "tokens", "counts", replica_ids.alias("copy")
    )
    responses = (
        requests.withColumn("copy", F.col("block") % n_replicas)
        .unionByName(shards, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        .mapInArrow(
            _lookup_shard_keys, "block LONG, shard LONG, levels BINARY, exact BINARY"
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _lookup_shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the filter levels and exact counts of the requested keys.

    Each shard's row must precede its requests. Requests are streamed, so memory stays bounded even
    if every block queries the same shard.
    """
    current_shard = None
    for run in (
        run
        for batch in batches
        for run in _split_by_label(batch, batch["shard"].to_numpy())
    ):
        if run["shard"][0].as_py() != current_shard:
            current_shard = run["shard"][0].as_py()
            bits = unpack_binary(run["filter"][:1], np.uint8)
            tokens = unpack_binary(run["tokens"][:1], np.uint64)
            counts = unpack_binary(run["counts"][:1], np.int64)
        requests = run.select(["block", "shard", "keys"]).drop_null()
        keys = unpack_binary(requests["keys"], np.uint64)
        bounds = (
            np.append(0, pc.binary_length(requests["keys"])).cumsum() // keys.itemsize
        )
        levels = read_levels(
            bits, np.zeros(len(keys), int), np.full(len(keys), len(bits)), keys
        )
        responses = requests.drop_columns("keys").append_column(
            "levels", pack_binary(levels, bounds)
        )
        yield responses.append_column(
            "exact", pack_binary(_lookup_exact_counts(tokens, counts, keys), bounds)
        )


def _compute_scores(
    ids: pa.Array,
    ngrams: Ngrams,
    key_indices: np.ndarray,
    levels: np.ndarray,
    exact_counts: np.ndarray,
    unigram_masses: tuple[float, float],
) -> pa.RecordBatch:
    unigram_counts, (exact_mass, quantised_mass) = (
        exact_counts[key_indices[0]],
        unigram_masses,
    )
    return pa.record_batch(
        {
            "id": ids,
            "n_tokens": ngrams.n_tokens,
            "n_known": ngrams.per_text(unigram_counts > 0),
            "base_score": ngrams.per_text(np.log10((unigram_counts + 1) / exact_mass)),
            "score": ngrams.per_text(
                np.log10(interpolate(levels, key_indices, quantised_mass))
            ),
        }
    )


def _unigram_masses(model: LanguageModel) -> tuple[float, float]:
    """Return the exact and quantised denominators for add-one smoothing.

    Each is the total token count, plus one per distinct token and one for the unknown token.
    """
    return (
        model.n_tokens + model.n_distinct + 1,
        model.n_quantised + model.n_distinct + 1,
    )


def _lookup_exact_counts(
    tokens: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the count of each key, or 0 if it is not in the sorted ``tokens``."""
    if not len(tokens):
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(tokens, keys), len(tokens) - 1)
    return np.where(tokens[indices] == keys, counts[indices], 0)
