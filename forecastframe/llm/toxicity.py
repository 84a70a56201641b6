"""Toxicity severity scoring with ordinal regression on bag-of-words features."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log1p, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.llm.columns import (
    draw,
    named,
    pack_rows,
    map_values,
    text_or_empty,
    unpack_rows,
)
from forecastframe.llm.kernels import ordinal
from forecastframe.llm.kernels.stretches import iter_text_chunks
from forecastframe.workspace import materialize

# Features are log-scaled word counts, normalised by the square root of the text length. The length
# is smoothed by adding this many words, so a single word cannot dominate a very short text.
LENGTH_PRIOR = 100
# Feature selection thresholds: the minimum z-score and odds ratio of a word's association with
# toxic examples.
MIN_EVIDENCE = 4.5
MIN_ODDS_RATIO = 2.0
_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    """Word weights shared by all grades, and the ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Materialize a seeded sample of up to ``max_examples`` labelled texts (``text``, ``grade``).

    Grade 0 is non-toxic and higher grades are more severe. Labels with a null id or a null or
    negative grade are ignored. Labels are deduplicated by id, keeping the highest grade.
    """
    require_at_least("max_examples", max_examples, 1)
    graded = labels.select(
        named(id_col).alias("id"), named(grade_col).cast("int").alias("grade")
    )
    deduplicated = (
        graded.filter("grade >= 0").groupBy("id").agg(F.max("grade").alias("grade"))
    )
    sampled = deduplicated.orderBy(draw(seed, F.col("id")), "id").limit(max_examples)
    texts = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text")
    )
    examples = texts.join(F.broadcast(sampled), "id").groupBy("id", "grade")
    return materialize(examples.agg(F.max("text").alias("text")), "graded-examples")


def fit_severity(
    examples: DataFrame,
    n_grades: int = 4,
    *,
    max_features: int = 20_000,
    penalty: float = 0.015,
) -> SeverityModel:
    """Fit a cumulative-link model with ``n_grades`` grades to the output of ``sample_examples``.

    Spark selects up to ``max_features`` words that are overrepresented in toxic examples, and only
    those features are collected to the driver for fitting. Grades are capped at ``n_grades - 1``.

    Binary labels carry no severity information. In that case, toxic examples are scored by an
    initial binary fit and binned by quantile into the grades above 0, so severity reflects the
    density of toxic words. With no toxic examples, the model classifies every text as non-toxic.
    """
    require_at_least("n_grades", n_grades, 2)
    require_at_least("max_features", max_features, 1)
    vocabulary = _select_vocabulary(examples, max_features)
    features, grades = _collect_training_data(examples, vocabulary)
    if n_grades > 2 and grades.max(initial=0) == 1:
        scores = features.times(ordinal.fit(features, grades, 2, penalty)[0])
        bin_edges = np.quantile(scores[grades > 0], np.linspace(0, 1, n_grades)[1:-1])
        grades = grades * (1 + np.searchsorted(bin_edges, scores))
    weights, thresholds = ordinal.fit(
        features, np.minimum(grades, n_grades - 1), n_grades, penalty
    )
    return SeverityModel(
        dict(zip(vocabulary, weights.tolist())), tuple(thresholds.tolist())
    )


def grade_severity(
    docs: DataFrame, model: SeverityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``toxic_chance`` and ``toxic``.

    A text is toxic if the probability of a grade above 0 exceeds 0.5. Scoring uses the full text
    and needs no shuffle. Rows are scored independently, so duplicates get the same result and empty
    input gives empty output. Null and empty texts are graded as texts with no vocabulary words.
    """
    weights = model.weights

    def score_text(utf8: bytes) -> float:
        return sum(
            weights[word] * value
            for word, value in _extract_features(utf8, weights).items()
        )

    scored = pack_rows(
        docs,
        score=map_values(score_text, text_or_empty(text_col).cast("binary"), "DOUBLE"),
    )
    p_above = [
        1 / (1 + F.exp(threshold - F.col("score"))) for threshold in model.thresholds
    ]
    grade = sum(
        (F.col("score") > threshold).cast("int") for threshold in model.thresholds
    )
    return unpack_rows(
        scored,
        severity=sum(p_above),
        grade=grade,
        toxic_chance=p_above[0],
        toxic=grade > 0,
    )


def _tokenize_chunks(utf8: bytes) -> Iterator[list[str]]:
    """Yield the lowercase tokens of each chunk of a text."""
    return (
        _WORD_PATTERN.findall(chunk.decode(errors="replace").lower())
        for chunk in iter_text_chunks(utf8)
    )


def _distinct_words(utf8: bytes) -> list[str]:
    return list(set(chain.from_iterable(_tokenize_chunks(utf8))))


def _extract_features(utf8: bytes, vocabulary: dict) -> dict[str, float]:
    word_counts, n_words = Counter(), 0
    for words in _tokenize_chunks(utf8):
        word_counts.update(filter(vocabulary.__contains__, words))
        n_words += len(words)
    length_norm = sqrt(1 + n_words / LENGTH_PRIOR)
    return {word: log1p(count) / length_norm for word, count in word_counts.items()}


def _select_vocabulary(examples: DataFrame, max_features: int) -> list[str]:
    """Select words that occur in more toxic examples than expected from the toxic share of all text."""
    is_toxic = F.col("grade") > 0
    text_length = F.length("text")
    prior = examples.agg(
        F.try_divide(F.sum(F.when(is_toxic, text_length)), F.sum(text_length))
    ).first()[0]
    if not prior or prior == 1:
        return []
    distinct_words = map_values(_distinct_words, F.col("text"), "ARRAY<STRING>")
    tokenized = examples.select("grade", distinct_words.alias("words"))
    by_word = tokenized.select("grade", F.explode("words").alias("word")).groupBy(
        "word"
    )
    doc_freqs = by_word.agg(
        F.count_if(is_toxic).alias("bad"), F.count_if(~is_toxic).alias("good")
    )
    scaled_toxic = F.col("bad") * (1 - prior)
    scaled_clean = F.col("good") * prior
    z_score = (scaled_toxic - scaled_clean) / F.sqrt(
        (F.col("bad") + F.col("good")) * prior * (1 - prior)
    )
    significant = doc_freqs.filter(
        (z_score >= MIN_EVIDENCE) & (scaled_toxic >= MIN_ODDS_RATIO * scaled_clean)
    )
    ranked = significant.orderBy(z_score.desc(), "word")
    return [row.word for row in ranked.limit(max_features).collect()]


def _collect_training_data(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[ordinal.Sparse, np.ndarray]:
    word_to_index = {word: index for index, word in enumerate(vocabulary)}

    def vectorize(utf8: bytes) -> list[tuple[int, float]]:
        return [
            (word_to_index[word], value)
            for word, value in _extract_features(utf8, word_to_index).items()
        ]

    sparse_vector = map_values(
        vectorize, F.col("text"), "ARRAY<STRUCT<number: INT, value: DOUBLE>>"
    )
    table = (
        examples.select("id", "grade", sparse_vector.alias("entries"))
        .toArrow()
        .sort_by("id")
    )
    entries = table["entries"].combine_chunks()
    coo_arrays = (entries.value_parent_indices(), *entries.flatten().flatten())
    shape = (len(table), len(vocabulary))
    return (
        ordinal.Sparse(*(array.to_numpy() for array in coo_arrays), shape),
        table["grade"].to_numpy(),
    )
