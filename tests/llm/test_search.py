import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastframe.llm.kernels.annuli import NO_SCORE, Rings, pivot_distances
from forecastframe.llm.search import build_index, quantise, top_k
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df

SCHEMA = "vec_id LONG, vector ARRAY<LONG>"


def brute_force_top_k(vectors, queries, k, skip_own_id=True):
    results = []
    for query_id, query in queries.items():
        candidates = (i for i in vectors if i != query_id or not skip_own_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vectors[i])), i) for i in candidates
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def clusters(rng):
    return rng.normal(0, 200, (6, 8))[rng.integers(0, 6, 900)] + rng.normal(
        0, 15, (900, 8)
    )


def uneven_lengths(rng):
    return rng.normal(0, 30, (900, 3)) * rng.lognormal(0, 1, (900, 1))


def many_ties(rng):
    return np.where(rng.random((900, 1)) < 0.4, 1, rng.integers(-1, 2, (900, 4)))


@pytest.mark.parametrize("shape", [clusters, uneven_lengths, many_ties])
def test_top_k_matches_brute_force(spark, shape):
    vectors = dict(
        enumerate(shape(np.random.default_rng(0)).astype(int).tolist(), start=-200)
    )
    vectors_df = make_df(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, rows_per_pivot=100, sample_size=300)
    actual = top_k(
        index, vectors_df.filter("vec_id % 5 = 0"), 5, block_rows=64
    ).collect()
    assert sorted(actual) == brute_force_top_k(
        vectors, {i: v for i, v in vectors.items() if i % 5 == 0}, 5
    )


def test_ring_search_prunes_most_candidates_and_stays_exact():
    angles = np.random.default_rng(0).random(8000) * np.pi
    vectors = (100_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    radii = pivot_distances(vectors, np.array([[100_000.0, 0]]))[:, 0]
    rings = Rings(np.arange(8000), vectors, radii)
    _, ids = rings.search(vectors[:100], radii[:100], np.full(100, NO_SCORE), 5)
    assert (ids == np.argsort(-vectors[:100] @ vectors.T, kind="stable")[:, :5]).all()
    assert rings.n_scored < 0.1 * 100 * 8000


def test_top_k_handles_edge_case_vectors(spark):
    large = 2**30 + 1
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [0, 0, 5],
        4: [-3],
        5: [large, 1],
        6: [large, 2],
        9: [0, 2**55],
    }
    ignored_rows = [(1, [1, 2]), (1, [9, 9]), (7, None), (8, [1, None]), (None, [1])]
    vectors_df = with_colliding_columns(
        make_df(spark, [*valid_vectors.items(), *ignored_rows], SCHEMA), "pivot", "rank"
    )
    index = build_index(vectors_df, rows_per_pivot=2)
    assert sorted(top_k(index, vectors_df, 9).collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 9
    )
    higher_dim_queries = {1: [1, 1, 1, 7]}
    actual = top_k(
        index, make_df(spark, higher_dim_queries.items(), SCHEMA), 4, skip_own_id=False
    ).collect()
    assert sorted(actual) == brute_force_top_k(
        valid_vectors, higher_dim_queries, 4, skip_own_id=False
    )


def test_top_k_returns_no_rows_for_empty_index_or_queries(spark):
    empty_df = make_df(spark, [], SCHEMA)
    single_row_df = make_df(spark, [(1, [1])], SCHEMA)
    assert top_k(build_index(empty_df), single_row_df, 3).isEmpty()
    assert top_k(build_index(single_row_df), empty_df, 3).isEmpty()


def test_quantise_floors_values_and_maps_non_finite_to_null(spark):
    floats_df = make_df(
        spark, [([0.5, -0.001, float("nan"), float("inf"), None],)], "x ARRAY<FLOAT>"
    )
    assert floats_df.select(quantise(F.col("x"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
