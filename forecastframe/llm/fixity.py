"""Audit replicas of WARC archives with Merkle trees (Merkle 1987).

The leaves of a file's tree are its records and any unreadable byte ranges between them, so every
stored byte belongs to a leaf. A node covers the children that start in a fixed offset range, so
a corrupted record boundary does not affect other branches.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecastframe.llm.warc import (
    BUFFER_BYTES,
    Archive,
    Extent,
    list_archives,
    open_archive,
)
from forecastframe.operators.balance import repartition_by_keys
from forecastframe.workspace import materialize, new_run_folder, store

# Size of the offset range covered by a node at level 1, 2, ...; the last level is the file's root.
LEVEL_SPANS = (1 << 16, 1 << 21, 1 << 26, 1 << 62)
ROOT_LEVEL = len(LEVEL_SPANS)
_LEAF_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
_LEAVES_PER_BATCH = 4096
_NODE_KEYS = ["file", "offset"]


def build_merkle_trees(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    split_bytes: int = 1 << 26,
) -> DataFrame:
    """Hash every archive under ``folder`` into a table of tree nodes, partitioned by ``level``.

    Pass ``path`` to persist the table as a manifest for later audits. Each task streams one split
    of ``split_bytes`` at a time, so large files are hashed in parallel, and each level is
    aggregated from the one below. Corrupt files are hashed as is. An empty file has no tree, just
    like a missing one, and a folder with no archives yields an empty table.
    """
    path = path or new_run_folder(spark, "merkle-trees")
    starts = F.expr(f"explode(sequence(0L, length - 1, {split_bytes})) AS start")
    splits = repartition_by_keys(
        list_archives(spark, folder).select("file", starts), ["file", "start"]
    )
    leaves = splits.mapInArrow(
        partial(_hash_splits, folder, split_bytes), from_arrow_schema(_LEAF_SCHEMA)
    )
    nodes = store(leaves, f"{path}/level=0")
    for level, span in enumerate(LEVEL_SPANS, start=1):
        nodes = store(_build_parent_nodes(nodes, level, span), f"{path}/level={level}")
    return spark.read.schema(
        from_arrow_schema(_LEAF_SCHEMA).add("level", "integer")
    ).parquet(path)


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Report the differences between the Merkle trees of ``replica`` and ``primary``.

    Roots are compared first. Lower levels are compared only under mismatched nodes, so the joins
    scale with the amount of corruption rather than archive size. A file whose roots match gets one
    row with ``finding`` set to intact. Other files get a row per mismatched leaf, with its
    ``offset``, both lengths, and the ``record_id`` and ``target_uri`` if either side is readable:

    - moved: the replica has the primary's bytes intact at a different offset;
    - altered, unreadable: it has different bytes at that offset, which do or do not form a record;
    - missing: nothing starts at that offset in the replica;
    - extra: the replica's bytes at that offset appear nowhere in the primary's mismatched ranges.

    If a file exists on only one side, each of its leaves is reported as missing or extra. Two empty
    inputs yield no rows.
    """
    roots = materialize(
        _join_level_nodes(primary, replica, ROOT_LEVEL, None), "compared-roots"
    )
    intact = roots.where(~_digests_differ()).select(
        "file", F.lit("intact").alias("finding")
    )
    mismatches = roots.where(_digests_differ())
    for level in reversed(range(ROOT_LEVEL)):
        if mismatches.isEmpty():
            break
        joined = _join_level_nodes(primary, replica, level, mismatches)
        mismatches = materialize(joined.where(_digests_differ()), "differing-nodes")
    return _classify_mismatches(mismatches).unionByName(
        intact, allowMissingColumns=True
    )


def _hash_splits(
    folder: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            with open_archive(folder, file) as archive:
                extents = archive.extents(start, start + split_bytes)
                leaves = (_build_leaf(file, archive, extent) for extent in extents)
                for leaf_batch in batched(leaves, _LEAVES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(leaf_batch, _LEAF_SCHEMA)


def _build_leaf(file: str, archive: Archive, extent: Extent) -> dict:
    offset, length, headers = extent
    digest = hashlib.sha256(b"0,")
    for start in range(offset, offset + length, BUFFER_BYTES):
        digest.update(archive.read(start, min(BUFFER_BYTES, offset + length - start)))
    header_values = (
        headers.get(key) for key in (b"warc-record-id", b"warc-target-uri")
    )
    decoded = (value and value.decode(errors="replace") for value in header_values)
    return dict(
        zip(
            _LEAF_SCHEMA.names,
            (file, offset, digest.digest(), length, bool(headers), *decoded),
        )
    )


def _build_parent_nodes(children: DataFrame, level: int, span: int) -> DataFrame:
    """Hash the level and child offsets and digests into parents; ``span`` bounds the fan-out."""
    child_entry = F.format_string("%020d:%s", "offset", F.hex("digest"))
    hash_input = F.concat_ws(
        ",", F.lit(str(level)), F.sort_array(F.collect_list(child_entry))
    )
    parent_offset = F.col("offset") - F.col("offset") % span
    digest = F.unhex(F.sha2(hash_input, 256))
    return children.groupBy("file", parent_offset.alias("offset")).agg(
        digest.alias("digest")
    )


def _join_level_nodes(
    primary: DataFrame, replica: DataFrame, level: int, parents: DataFrame | None
) -> DataFrame:
    """Full outer join one level's nodes under ``parents`` as ``ours`` (primary) and ``theirs``."""

    def select_nodes(trees: DataFrame, alias: str) -> DataFrame:
        metadata = F.struct("digest", "length", "readable", "record_id", "target_uri")
        nodes = trees.where(F.col("level") == level).select(
            *_NODE_KEYS, metadata.alias(alias)
        )
        if parents is None:
            return nodes
        with_parent = nodes.withColumn(
            "parent", F.col("offset") - F.col("offset") % LEVEL_SPANS[level]
        )
        parent_keys = parents.select("file", F.col("offset").alias("parent"))
        return with_parent.join(parent_keys, ["file", "parent"], "left_semi").drop(
            "parent"
        )

    return select_nodes(primary, "ours").join(
        select_nodes(replica, "theirs"), _NODE_KEYS, "full"
    )


def _digests_differ() -> Column:
    return ~F.col("ours.digest").eqNullSafe(F.col("theirs.digest"))


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    def with_match_flag(
        df: DataFrame, side: str, other_side: str, flag_col: str
    ) -> DataFrame:
        other_digests = leaves.select(
            "file", f"{other_side}.digest", F.lit(True).alias(flag_col)
        ).distinct()
        keyed = df.withColumn("digest", F.col(f"{side}.digest"))
        return keyed.join(other_digests, ["file", "digest"], "left").drop("digest")

    flagged = with_match_flag(
        with_match_flag(leaves, "ours", "theirs", "survives"), "theirs", "ours", "known"
    )
    finding_expr = """CASE
        WHEN ours IS NULL THEN if(known, NULL, 'extra')
        WHEN survives THEN 'moved'
        WHEN theirs IS NULL OR known THEN 'missing'
        ELSE if(theirs.readable, 'altered', 'unreadable') END"""
    # New bytes at a moved record's original offset are reported as a separate finding.
    extra_expr = "if(survives AND theirs IS NOT NULL AND known IS NULL, 'extra', NULL)"
    findings = flagged.withColumn(
        "finding", F.expr(f"explode(array({finding_expr}, {extra_expr}))")
    )
    metadata_expr = "if(finding = 'extra' OR NOT ours.readable, theirs, ours)"
    return findings.where("finding IS NOT NULL").selectExpr(
        "file",
        "finding",
        "offset",
        "ours.length AS primary_length",
        "theirs.length AS replica_length",
        f"{metadata_expr}.record_id AS record_id",
        f"{metadata_expr}.target_uri AS target_uri",
    )
