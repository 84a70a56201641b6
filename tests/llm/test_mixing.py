from collections import Counter, defaultdict

import pytest

from forecastframe.llm import mixing, plans
from forecastframe.llm.mixing import Level, leaf_quotas, mix
from forecastframe.llm.ranking import running_total
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_colliding_columns_preserved,
    with_colliding_columns,
    split_words,
)
from tests.support import make_df

MIXTURE_HIERARCHY = [
    Level("domain"),
    Level("lang", {"en": 3, ("b", "en"): 1, "xx": 0}),
    Level("source"),
]
AVAILABLE_BY_STRATUM = {
    ("a", "en", "small"): 100,
    ("a", "en", "large"): 900,
    ("a", "de", None): 600,
    ("b", "en", "one"): 9000,
    ("b", "de", "two"): 9000,
    ("b", "xx", "barred"): 9000,
}
LEVELS = [Level("lang", {"en": 3}), Level("source")]


@pytest.mark.parametrize(
    "budget, expected",
    [
        (400, [75, 75, 50, 100, 100, 0]),
        # The small source is exhausted, and its shortfall is reallocated only to its sibling.
        (1600, [100, 500, 200, 400, 400, 0]),
        # Both sources are exhausted, so the shortfall goes to the domain's other language.
        (3000, [100, 900, 500, 750, 750, 0]),
        # Domain "b" gets more than half of the budget only once domain "a" is exhausted.
        (6000, [100, 900, 600, 2200, 2200, 0]),
        (10**12, [100, 900, 600, 9000, 9000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, budget, expected):
    available_df = make_df(
        spark, AVAILABLE_BY_STRATUM.items(), "path ARRAY<STRING>, supply LONG"
    )
    quotas = {
        tuple(row.path): row.quota
        for row in leaf_quotas(available_df, MIXTURE_HIERARCHY, budget).collect()
    }
    assert [quotas[path] for path in AVAILABLE_BY_STRATUM] == expected


@pytest.fixture(scope="module")
def docs(spark):
    strata = [("en", "hot")] * 400 + [("en", "scarce")] * 50 + [("de", "hot")] * 10
    rows = [(i, "word " * (1 + i % 9), *stratum) for i, stratum in enumerate(strata)]
    return make_df(spark, rows, SCHEMA)


def test_each_stratum_is_sampled_until_quota_is_met(docs):
    token_counts = Counter()
    epochs = defaultdict(list)
    for row in mix(docs, LEVELS, 1335, max_epochs=3).collect():
        token_counts[row.lang, row.source] += row.n_tokens
        epochs[row.doc_id].append(row.epoch)
    # German has 46 words, or 138 over three epochs; the English sources split the other 1197.
    assert token_counts["de", "hot"] == 138
    assert (
        599 <= token_counts["en", "hot"] < 608
        and 599 <= token_counts["en", "scarce"] < 608
    )
    assert {tuple(epochs[i]) for i in range(400)} == {(), (0,)}
    assert {tuple(epochs[i]) for i in range(400, 450)} == {(0, 1), (0, 1, 2)}


def test_sample_is_deterministic_per_seed_and_grows_with_budget(docs, monkeypatch):
    def sample_keys(df, budget=600, seed=0):
        return set(
            mix(df, LEVELS, budget, seed=seed).select("doc_id", "epoch").collect()
        )

    expected = sample_keys(docs)
    assert expected < sample_keys(docs, budget=900) and expected != sample_keys(
        docs, seed=1
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_LEAVES", 0)
    assert sample_keys(docs.repartition(5)) == expected


def test_rows_with_same_id_are_sorted_as_one_document(spark, docs, monkeypatch):
    sorted_row_counts = []

    def running_total_spy(df, *args):
        sorted_row_counts.append(df.count())
        return running_total(df, *args)

    monkeypatch.setattr(mixing, "running_total", running_total_spy)
    null_id_df = make_df(spark, [(None, "word", "en", "hot")] * 300, SCHEMA)
    mixed_df = mix(docs.union(null_id_df), [Level("source")], 1500)
    assert mixed_df.filter("doc_id IS NULL").count() in (0, 300)
    assert sorted_row_counts == [410 + 1]


def test_handles_edge_case_rows(spark):
    rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [
        (1, "twice", "en", None)
    ] * 2
    mixed_df = mix(
        with_colliding_columns(make_df(spark, rows, SCHEMA), "epoch", "n_tokens"),
        LEVELS,
    )
    assert_colliding_columns_preserved(mixed_df)
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(
        r for r in rows if split_words(r[1])
    )
    assert mix(make_df(spark, [], SCHEMA), LEVELS).isEmpty()
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})


def test_query_matches_domain_weights(spark, sample_dir):
    token_counts = dict(
        plans.source_mixture(spark, sample_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(plans.MIXTURE[0].weights, abs=0.02)
