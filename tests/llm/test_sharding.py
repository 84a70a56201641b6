import zlib
from collections import Counter

import pytest

from forecastframe.llm import plans
from forecastframe.llm.sharding import assign_shards
from forecastframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_colliding_columns_preserved,
    get_physical_plan,
    with_colliding_columns,
)
from tests.support import make_df, group_by_key, index_by_key

SIZES = {
    "hot": 700,
    "mid": 161,
    None: 90,
    "rare": 9,
    **{f"single{i}": 1 for i in range(43)},
}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return make_df(
        spark, [(i, "", None, source) for i, source in enumerate(sources)], SCHEMA
    )


def test_shards_are_stratified_by_source_with_contiguous_slots(docs):
    shards = group_by_key(assign_shards(docs, 8), "shard", "slot")
    assert sorted(shards) == list(range(8))
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(1003)
    )
    for rows in shards.values():
        assert [row.slot for row in rows] in (list(range(125)), list(range(126)))
        source_counts = Counter(row.source for row in rows)
        assert all(
            abs(source_counts[source] - size / 8) <= 1 + size / 200
            for source, size in SIZES.items()
        )
        assert abs(sum(row.source == "mid" for row in rows[:50]) - 8) <= 2
        hot_doc_ids = [row.doc_id for row in rows if row.source == "hot"]
        assert hot_doc_ids != sorted(hot_doc_ids)


def test_shard_assignment_depends_on_seed_not_partitioning(docs):
    def collect_assignments(df, seed):
        return set(
            assign_shards(df, 8, seed=seed).select("doc_id", "shard", "slot").collect()
        )

    assert (
        collect_assignments(docs, 1)
        == collect_assignments(docs.repartition(7), 1)
        != collect_assignments(docs, 2)
    )


def test_all_edge_case_rows_are_assigned_a_shard(spark):
    rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [
        (1, "twice", "en", "s")
    ] * 2
    sharded_df = assign_shards(
        with_colliding_columns(make_df(spark, rows, SCHEMA), "SHARD", "slot"), 20
    )
    assert_colliding_columns_preserved(sharded_df)
    actual = sharded_df.collect()
    assert Counter(row[:4] for row in actual) == Counter(rows)
    assert len({row.shard for row in actual}) == len(rows) and {
        row.slot for row in actual
    } == {0}
    assert assign_shards(make_df(spark, [], SCHEMA), 8).isEmpty()


def test_query_reports_size_and_checksum_without_python_udfs(spark, sample_dir):
    result_df = plans.interleaved_shards(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    rows_by_id = index_by_key(result_df, "doc_id")
    for doc in read_table(spark, sample_dir, "documents").collect():
        row = rows_by_id.pop(doc.doc_id)
        utf8 = (doc.text or "").encode()
        assert (row.size, row.text_crc32) == (len(utf8) + 1, zlib.crc32(utf8))
    assert not rows_by_id
