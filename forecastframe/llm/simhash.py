"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and bit-sliced comparison."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecastframe.arguments import require_at_least
from forecastframe.llm.columns import (
    named,
    pack_rows,
    map_values,
    text_or_empty,
    unpack_rows,
)
from forecastframe.llm.components import connected_components
from forecastframe.llm.kernels.bit_planes import unpack_bits, link_ranges
from forecastframe.llm.kernels.stretches import iter_text_chunks
from forecastframe.operators.balance import repartition_by_keys, task_count
from forecastframe.workspace import materialize

SEED = 42
# Buckets are hash-partitioned into cells of about this many rows; tasks process one cell at a time.
CELL_ROWS = 100_000
# Shuffling one row costs about as much as this many fingerprint comparisons.
_COMPARISONS_PER_ROW = 2000


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 word shingle hashes.

    A-Z are lowercased and every occurrence of a shingle is counted. A text shorter than
    ``shingle_words`` forms a single shingle, and a text without words has fingerprint 0.
    """
    require_at_least("shingle_words", shingle_words, 1)
    return map_values(
        partial(_compute_fingerprint, shingle_words), text.cast("binary"), "LONG"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Texts are linked if their fingerprints are within Hamming distance ``radius``, and each
    connected component is labelled with its smallest id. No match is missed, and pairs are never
    materialized. Fingerprints are deduplicated before comparison.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Other columns
    are dropped, and empty input returns an empty result.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, radius, id_col, text_col
    )
    return fingerprints.join(
        materialize(representatives, "leaders"), "fingerprint"
    ).select(
        F.col("identity.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the full row with the smallest id from each group of ``near_duplicate_groups``.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    _, representatives = _find_representatives(
        docs, shingle_words, radius, id_col, text_col
    )
    keep_keys = representatives.filter("fingerprint = root").select(
        F.col("leader").alias("identity")
    )
    packed = pack_rows(docs, identity=_row_key(id_col, text_col))
    return unpack_rows(
        packed.join(keep_keys, "identity", "left_semi").dropDuplicates(["identity"])
    )


def link_fingerprints(
    distinct_df: DataFrame, radius: int, slice_rows: int = 8192
) -> DataFrame:
    """Return edges (``node``, ``parent``) spanning each component of near-duplicate fingerprints.

    The bits are split into blocks, and ``radius`` differing bits affect at most ``radius`` blocks.
    Near-duplicates therefore share a bucket for at least one block combination (Manku et al. 2007).
    To handle skew, buckets larger than ``slice_rows`` are split into slices, and each pair of
    slices forms a separate tile, bounding the work per task. ``distinct_df`` is read several times.
    """
    n_rows = distinct_df.count()
    masks = _bucket_masks(radius, n_rows)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = distinct_df.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    sizes = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_rows).alias("n_slices")
    )
    skewed = materialize(sizes.filter("n_slices > 1"), "crowded-buckets")
    n_copies = (
        skewed.agg(F.zeroifnull(F.sum(F.expr("n_slices * n_slices")))).first()[0]
        * slice_rows
    )
    n_cells = max(
        4 * task_count(distinct_df.sparkSession),
        (len(masks) * n_rows + n_copies) // CELL_ROWS,
    )

    n_slices = F.coalesce("n_slices", F.lit(1))
    slice_pairs = bucketed.join(skewed, "bucket", "left").select(
        "fingerprint",
        "bucket",
        F.pmod(F.xxhash64("fingerprint"), n_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("other"),
    )
    tiles = slice_pairs.select(
        "fingerprint",
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
        F.signum(F.col("own") - F.col("other")).cast("byte").alias("side"),
    )
    cells = repartition_by_keys(
        tiles.withColumn("cell", F.pmod("tile", F.lit(n_cells))), ["cell"]
    )
    return cells.groupBy("cell").applyInArrow(
        lambda cell: _link_tiles(cell, radius), "node LONG, parent LONG"
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the ``root`` and ``leader`` of each distinct fingerprint.

    ``leader`` is the smallest row key in the component. Both sides of every join on a potentially
    skewed key are materialized so that adaptive query execution can split that key across tasks.
    """
    require_at_least("radius", radius, 0)
    if radius > 63:
        raise ValueError(f"radius must be below 64; got {radius}")
    fingerprints = docs.select(
        _row_key(id_col, text_col).alias("identity"),
        fingerprint(text_or_empty(text_col), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("first")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct_df, radius))
    nodes = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = materialize(
        nodes.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    representatives = materialize(
        nodes.groupBy("root").agg(F.min("first").alias("leader")), "groups"
    )
    return fingerprints, nodes.drop("first").join(representatives, "root")


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to distinguish duplicate ids."""
    return F.struct(
        named(id_col).isNull().alias("unnamed"),
        named(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("digest"),
    )


def _compute_fingerprint(shingle_words: int, utf8: bytes | None) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(shingle_words, utf8 or b""):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        # A chunk has fewer than 2**16 words, so the uint16 sum cannot overflow.
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    majority = 2 * bit_counts > n_shingles
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def _iter_shingles(shingle_words: int, utf8: bytes) -> Iterator[Iterable[bytes]]:
    """For each chunk of the text, yield the shingles that end in that chunk."""
    overlap, n_words = [], 0
    for chunk in iter_text_chunks(utf8):
        words = overlap + chunk.lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        n_words += len(words) - len(overlap)
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if 0 < n_words < shingle_words:
        yield [b" ".join(overlap)]


def _bucket_masks(radius: int, n_rows: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match on at least one.

    More blocks mean more row replication but smaller buckets; the lowest-cost block count is used.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_rows = n_rows / 2 ** (64 * (n_blocks - radius) / n_blocks)
        return comb(n_blocks, radius) * (_COMPARISONS_PER_ROW + bucket_rows)

    n_blocks = min(range(radius + 1, 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_tiles(cell: pa.Table, radius: int) -> pa.Table:
    """Link near-duplicate fingerprints within each tile.

    In a single-slice tile (side 0), each row is compared with the following rows. In a two-slice
    tile, side -1 is compared with side 1.
    """
    cell = cell.sort_by([("tile", "ascending"), ("side", "ascending")])
    fingerprints, tile, side = (
        cell[name].to_numpy() for name in ("fingerprint", "tile", "side")
    )
    ends = np.searchsorted(tile, tile, side="right")
    indices = np.arange(len(fingerprints))
    right_starts = np.minimum.accumulate(
        np.where(side < 0, len(fingerprints), indices)[::-1]
    )[::-1]
    starts = np.select([side < 0, side == 0], [right_starts, indices + 1], ends)
    nodes, parents = link_ranges(fingerprints, starts, ends, radius)
    return pa.table({"node": nodes, "parent": parents})
