import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forecastframe.llm import plans
from forecastframe.llm.components import connected_components
from forecastframe.llm.kernels.bit_planes import find_close_pairs
from forecastframe.llm.simhash import (
    _bucket_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from forecastframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import make_df


def plain_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_components(fingerprints, radius):
    """Map each key to the smallest key in its connected component, comparing all pairs."""
    roots = {}
    for start in sorted(fingerprints):
        stack = [] if start in roots else [start]
        while stack:
            roots[key := stack.pop()] = start
            neighbours = (
                k
                for k in fingerprints
                if ((fingerprints[k] ^ fingerprints[key]) % 2**64).bit_count() <= radius
            )
            unvisited = [k for k in neighbours if k not in roots]
            roots |= dict.fromkeys(unvisited, start)
            stack += unvisited
    return roots


def generate_similar_fingerprints(count, bits=range(64)):
    """Generate fingerprints by randomly flipping a few of ``bits`` in an earlier fingerprint."""
    rng = random.Random(count)
    fingerprints = [2**63 + 12345]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 7)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20, 63])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = np.tile(generate_similar_fingerprints(150), 2)
    rng = np.random.default_rng(radius)
    starts = rng.integers(0, 200, 300)
    ends = rng.integers(50, 301, 300)
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, starts, ends, radius)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    candidate_pairs = [(i, j) for i in range(300) for j in range(starts[i], ends[i])]
    assert sorted(actual) == [
        pair for pair in candidate_pairs if distances[pair] <= radius
    ]


@pytest.mark.parametrize("n_rows", [0, 10**8, 10**11])
def test_similar_fingerprints_share_a_bucket_for_any_row_count(n_rows):
    masks = _bucket_masks(4, n_rows)
    for bits in combinations(range(48, 64), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("slice_rows", [40, 8192])
def test_bucket_slicing_preserves_connected_components(spark, slice_rows):
    fingerprints = set(
        generate_similar_fingerprints(
            700, [bit for bit in range(64) if bit % 5]
        ).tolist()
    )
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint LONG"
    )
    roots = dict(
        connected_components(
            link_fingerprints(fingerprints_df, 4, slice_rows)
        ).collect()
    )
    expected = brute_force_components({value: value for value in fingerprints}, 4)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    roots = connected_components(
        make_df(spark, edges, "node LONG, parent LONG")
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 200)]


def test_groups_match_brute_force_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and more",
        "ONE",
        "la  la\tla la",
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = brute_force_components(fingerprints, 4)
    actual = near_duplicate_groups(
        with_colliding_columns(documents(spark, texts), "fingerprint")
    ).collect()
    assert sorted((i, value % 2**64, group) for i, value, group in actual) == [
        (i, fingerprints[i], groups[i]) for i in fingerprints
    ]
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a + " fin"),
        (None, text_a),
        (None, text_b),
        (5, text_c),
    ]
    docs = make_df(
        spark, [(*row, None, None) for row in [*rows, (8, None), (9, "")]], SCHEMA
    )
    deduplicated_df = drop_near_duplicates(with_colliding_columns(docs, "fingerprint"))
    assert_colliding_columns_preserved(deduplicated_df, "fingerprint")
    actual = [row[:2] for row in deduplicated_df.collect()]
    assert len(actual) == 4 and set(actual) == {
        (5, text_a),
        (None, text_b),
        (5, text_c),
        (8, None),
    }


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: plain_fingerprint(doc.text) for doc in docs}
    groups = brute_force_components(fingerprints, 4)
    expected = [(i, f"{fingerprints[i]:016x}", groups[i]) for i in sorted(fingerprints)]
    assert sorted(plans.near_duplicates(spark, sample_dir).collect()) == expected
