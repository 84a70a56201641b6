import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from forecastframe.llm.kernels import bloom
from forecastframe.llm.kernels.ngrams import HALF_WEIGHT_COUNT, INTERPOLATION_WEIGHT
from forecastframe.llm.language_model import score, train
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, index_by_key

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    *(generate_text(i % 50, 200) for i in range(70)),
]
SCORING_TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(i, 200) for i in range(45, 55))]


def tokens_of(text):
    return (None, *split_words(text, lower=True), None)


def reference_scores(training_texts, text, order):
    """Score ``text`` from exact n-gram counts, using the model's quantisation and smoothing."""
    counts = Counter(
        tokens[end - length : end]
        for tokens in map(tokens_of, training_texts)
        for end in range(2, len(tokens) + 1)
        for length in range(1, min(order, end) + 1)
    )
    unigram_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def quantise_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0

    quantised_total = (
        sum(quantise_count(ngram) + 1 for ngram in counts if len(ngram) == 1) + 1
    )
    tokens, log_prob = tokens_of(text), 0
    for end in range(2, len(tokens) + 1):
        prob = (quantise_count(tokens[end - 1 : end]) + 1) / quantised_total
        for length in range(2, min(order, end) + 1):
            ngram = tokens[end - length : end]
            if context_count := quantise_count(ngram[:-1]):
                weight = (
                    INTERPOLATION_WEIGHT
                    * context_count
                    / (context_count + HALF_WEIGHT_COUNT)
                )
                prob = (
                    weight * quantise_count(ngram) / context_count + (1 - weight) * prob
                )
        log_prob += log10(prob)
    token_counts = [counts[token,] for token in tokens[1:]]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(log10((c + 1) / unigram_total) for c in token_counts),
        log_prob,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(
        documents(spark, TRAINING_TEXTS).repartition(3), order=3, text_per_shard=20_000
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 60_000, np.uint64)
    counts = np.append(rng.zipf(1.6, 30_000), np.zeros(30_000, int))
    bits = bloom.build_filter(keys[:30_000], counts[:30_000])
    levels = bloom.read_levels(
        bits, np.zeros(60_000, int), np.full(60_000, len(bits)), keys
    )
    errors = levels - np.array([int(count).bit_length() for count in counts])
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.03 and (errors > 1).mean() < 0.002
    )


def test_scores_match_exact_count_reference(spark, model):
    scored_df = score(documents(spark, SCORING_TEXTS), model)
    assert "Exchange" not in get_physical_plan(scored_df)
    for doc_id, row in index_by_key(scored_df, "doc_id").items():
        *expected_base, expected_score = reference_scores(
            TRAINING_TEXTS, SCORING_TEXTS[doc_id], 3
        )
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(
            expected_base, rel=1e-9
        )
        assert row.score == pytest.approx(expected_score, rel=0.02, abs=0.5)


def test_scores_match_with_and_without_broadcast(spark, model):
    docs_df = documents(spark, SCORING_TEXTS).union(
        make_df(spark, [(None, "la la", None, None)] * 2, SCHEMA)
    )
    docs_df = with_colliding_columns(docs_df, "n_tokens")
    assert model.n_shards > 3
    assert_same_rows(
        score(docs_df, model, max_broadcast_bytes=0), score(docs_df, model)
    )


def test_shards_and_lookups_can_span_arrow_batches(spark, model):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs_df = documents(spark, SCORING_TEXTS)
    expected = sorted(score(docs_df, model).collect())
    spark.conf.set(config_key, 2)
    try:
        small_batch_model = train(
            documents(spark, TRAINING_TEXTS), order=3, text_per_shard=20_000
        )
        assert (
            sorted(score(docs_df, small_batch_model, max_broadcast_bytes=0).collect())
            == expected
        )
    finally:
        spark.conf.unset(config_key)


def test_more_shards_than_keys(spark):
    sparse_model = train(documents(spark, ["la la " * 40, "one two"]), text_per_shard=1)
    docs_df = documents(spark, SCORING_TEXTS)
    assert sparse_model.shards.count() < sparse_model.n_shards / 10
    assert_same_rows(
        score(docs_df, sparse_model, max_broadcast_bytes=0),
        score(docs_df, sparse_model),
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [generate_text(i, 4) for i in range(60)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(61)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 80))
    scored_df = score(
        documents(spark, [texts[0], shuffled_text]), train(documents(spark, texts[1:]))
    )
    original_row, shuffled_row = scored_df.orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > original_row.base_score > shuffled_row.score


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_empty_tables(spark, model, limit):
    empty_df = documents(spark, [])
    assert score(empty_df, model, max_broadcast_bytes=limit).isEmpty()
    scored_df = score(
        documents(spark, ["two words"]), train(empty_df), max_broadcast_bytes=limit
    )
    assert scored_df.collect() == [(0, 3, 0, 0.0, 0.0)]
