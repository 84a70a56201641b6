"""Tests for WARC fixity audits. All corruption is injected deliberately."""

import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from forecastframe.llm.fixity import ROOT_LEVEL, audit_replica, build_merkle_trees
from forecastframe.llm.warc import Archive, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support import make_df

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def make_record(record_id, size=3000):
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {size}\r\n\r\n"
    )
    return header.encode() + random.Random(record_id).randbytes(size) + b"\r\n\r\n"


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def offsets(records):
    return [0, *accumulate(map(len, records))]


UNCOMPRESSED_RECORDS = [make_record(record_id) for record_id in range(100)]
GZIPPED_RECORDS = [gzip.compress(data, mtime=0) for data in UNCOMPRESSED_RECORDS]


def build_trees_from_files(spark, directory, files):
    directory.mkdir()
    for name, records in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(b"".join(records))
    return build_merkle_trees(spark, str(directory), split_bytes=100_000)


@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_bit_flip_preserves_record_boundaries(compress):
    records = [compress(make_record(record_id, 40)) for record_id in range(3)]
    starts = offsets(records)
    for offset in range(starts[1], starts[2]):
        corrupted = pa.BufferReader(flip_bit(b"".join(records), offset))
        archive = Archive(corrupted, compressed=compress is not bytes)
        split_extents = [
            e for start in range(0, 999, 37) for e in archive.extents(start, start + 37)
        ]
        assert split_extents == list(archive.extents())
        assert [extent[:2] for extent in split_extents] == list(
            zip(starts, map(len, records))
        )


def test_audit_locates_every_corruption_type(spark, tmp_path):
    huge_records = [
        UNCOMPRESSED_RECORDS[0],
        make_record("huge", 5 << 20),
        UNCOMPRESSED_RECORDS[1],
    ]
    primary_files = {
        "a b/sound 100%.warc.gz": GZIPPED_RECORDS,
        "flip.warc": UNCOMPRESSED_RECORDS,
        "flip.warc.gz": GZIPPED_RECORDS,
        "cut.warc.gz": GZIPPED_RECORDS,
        "gap.warc.gz": GZIPPED_RECORDS[:3],
        "swap.warc": UNCOMPRESSED_RECORDS[:3],
        "huge.warc": huge_records,
        "lost.warc": UNCOMPRESSED_RECORDS[:1],
    }
    replica_files = primary_files | {
        "flip.warc": [
            *UNCOMPRESSED_RECORDS[:50],
            flip_bit(UNCOMPRESSED_RECORDS[50], 999),
            *UNCOMPRESSED_RECORDS[51:],
        ],
        "flip.warc.gz": [
            *GZIPPED_RECORDS[:70],
            flip_bit(GZIPPED_RECORDS[70], 999),
            *GZIPPED_RECORDS[71:],
            GZIPPED_RECORDS[0],
        ],
        "cut.warc.gz": [*GZIPPED_RECORDS[:98], GZIPPED_RECORDS[98][:100]],
        "gap.warc.gz": [GZIPPED_RECORDS[0], GZIPPED_RECORDS[2]],
        "swap.warc": [
            UNCOMPRESSED_RECORDS[0],
            UNCOMPRESSED_RECORDS[2],
            UNCOMPRESSED_RECORDS[1],
        ],
        "huge.warc": [
            huge_records[0],
            flip_bit(huge_records[1], 4 << 20),
            huge_records[2],
        ],
        "lost.warc": [],
        "new.warc": UNCOMPRESSED_RECORDS[5:6],
    }
    findings_df = audit_replica(
        build_trees_from_files(spark, tmp_path / "p 1", primary_files),
        build_trees_from_files(spark, tmp_path / "r", replica_files),
    )
    raw_offsets = offsets(UNCOMPRESSED_RECORDS)
    gzip_offsets = offsets(GZIPPED_RECORDS)
    assert sorted(
        findings_df.select("file", "finding", "offset", "record_id").collect()
    ) == [
        ("a b/sound 100%.warc.gz", "intact", None, None),
        ("cut.warc.gz", "missing", gzip_offsets[99], "<99>"),
        ("cut.warc.gz", "unreadable", gzip_offsets[98], "<98>"),
        ("flip.warc", "altered", raw_offsets[50], "<50>"),
        ("flip.warc.gz", "extra", gzip_offsets[100], "<0>"),
        ("flip.warc.gz", "unreadable", gzip_offsets[70], "<70>"),
        ("gap.warc.gz", "missing", gzip_offsets[1], "<1>"),
        ("gap.warc.gz", "moved", gzip_offsets[2], "<2>"),
        ("huge.warc", "altered", raw_offsets[1], "<huge>"),
        ("lost.warc", "missing", 0, "<0>"),
        ("new.warc", "extra", 0, "<5>"),
        ("swap.warc", "moved", raw_offsets[1], "<1>"),
        ("swap.warc", "moved", raw_offsets[2], "<2>"),
    ]


def test_audit_skips_matching_subtrees(spark, tmp_path):
    replica_files = {
        "one.warc": [flip_bit(UNCOMPRESSED_RECORDS[0], 999), *UNCOMPRESSED_RECORDS[1:]],
        "two.warc": UNCOMPRESSED_RECORDS,
    }
    primary_df = build_trees_from_files(
        spark, tmp_path / "primary", dict.fromkeys(replica_files, UNCOMPRESSED_RECORDS)
    )
    replica_df = build_trees_from_files(spark, tmp_path / "replica", replica_files)
    # Drop descendants of matching nodes; the audit would report them missing if it visited them.
    node_filter = (
        f"level = {ROOT_LEVEL} OR file = 'one.warc' AND (level > 0 OR offset < 65536)"
    )
    findings_df = audit_replica(primary_df, replica_df.filter(node_filter)).select(
        "file", "finding"
    )
    assert sorted(findings_df.collect()) == [
        ("one.warc", "altered"),
        ("two.warc", "intact"),
    ]


def test_edge_case_pages_are_archived_intact(spark, tmp_path):
    rows = [(None, None, text) for text in EDGE_CASE_TEXTS] + [
        (1, "http://a/é\r\nb", "WARC/1.1")
    ] * 2
    pages_df = with_colliding_columns(
        make_df(spark, rows, PAGE_SCHEMA), "file"
    ).coalesce(1)
    output_dir = tmp_path / "out"
    ((file, n_records),) = write_archives(pages_df, output_dir.as_uri(), NOON).collect()
    data = gzip.decompress((output_dir / file).read_bytes())
    extents = list(Archive(pa.BufferReader(data), compressed=False).extents())
    bodies = [
        data[start : start + size - 4].partition(b"\r\n\r\n")[2]
        for start, size, _ in extents
    ]
    assert n_records == len(rows) and bodies == [
        (row[2] or "").encode() for row in rows
    ]
    assert extents[-1].fields[b"warc-target-uri"] == b"http://a/%C3%A9%0D%0Ab"
    trees_df = build_merkle_trees(spark, output_dir.as_uri())
    assert [row.finding for row in audit_replica(trees_df, trees_df).collect()] == [
        "intact"
    ]
    with pytest.raises(ValueError):
        write_archives(pages_df, str(output_dir), NOON)


def test_empty_input_produces_empty_audit(spark, tmp_path):
    assert write_archives(
        make_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/out", NOON
    ).isEmpty()
    trees_df = build_merkle_trees(spark, f"{tmp_path}/out")
    assert audit_replica(trees_df, trees_df).isEmpty()
