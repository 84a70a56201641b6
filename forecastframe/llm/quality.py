"""Quality filters, run as a short-circuiting cascade with cheap, selective rules first."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least, require_choice
from forecastframe.llm.columns import map_values, text_or_empty, with_struct_fields

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACES = b" \t\n\v\f\r"
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


class TextMeasures:
    """Quality metrics for one text, each computed lazily on first access."""

    def __init__(self, utf8: bytes):
        self.utf8 = utf8

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.utf8.translate(None, _SPACES).decode(errors="replace"))

    @cached_property
    def n_letters(self) -> int:
        """The number of ASCII letters and non-ASCII code points, so that every script counts."""
        return len(
            self.utf8.translate(None, _ASCII_NON_LETTERS).decode(errors="replace")
        )

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that are in ``SYMBOLS``."""
        return len(self.utf8) - len(self.utf8.translate(None, SYMBOLS))

    @cached_property
    def n_capital_words(self) -> int:
        """The number of all-caps words: at least one of A-Z and none of a-z."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a repeated 5-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return REPEAT_WINDOW + sum(
            min(b - a, REPEAT_WINDOW) for a, b in pairwise(starts)
        )


class Rule(NamedTuple):
    """A named predicate that returns True when a text should be rejected."""

    name: str
    rejects: Callable[[TextMeasures], bool]


class CascadeStep(NamedTuple):
    """A cascade rule with its estimated rejection rate and cost on the texts that reach it."""

    rule: Rule
    rejected_share: float
    seconds_per_text: float


RULES = (
    Rule(
        "repeated_passages", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
    Rule("too_few_words", lambda text: text.n_words < 10),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule("many_symbols", lambda text: 5 * text.n_symbols > text.n_words),
    Rule("few_letters", lambda text: 5 * text.n_letters < 2 * text.word_chars),
    Rule("capitals", lambda text: 2 * text.n_capital_words > text.n_words),
    Rule("exclamations", lambda text: 2 * text.utf8.count(b"!") > text.n_words),
    Rule("short_words", lambda text: text.word_chars < 2 * text.n_words),
    Rule("long_words", lambda text: text.word_chars > 20 * text.n_words),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    sample_size: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per second, measured on about ``sample_size`` texts.

    Executors time every rule on every sampled text, and the driver collects one row per distinct
    pass/fail pattern. Rules are chosen greedily on the texts that pass all earlier rules, so
    redundant rules move to the end. The order affects performance, never which rows are kept.
    """
    require_at_least("sample_size", sample_size, 1)
    rules = tuple(rules)

    def profile_rules(utf8: bytes) -> tuple[list[bool], list[float]]:
        rejections, durations = [], []
        for rule in rules:
            start_time = perf_counter()
            rejections.append(bool(rule.rejects(TextMeasures(utf8))))
            durations.append(perf_counter() - start_time)
        return rejections, durations

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select(text_or_empty(text_col).cast("binary").alias("utf8")).sample(
        fraction, seed
    )
    profile = map_values(
        profile_rules, F.col("utf8"), "verdicts ARRAY<BOOLEAN>, seconds ARRAY<DOUBLE>"
    )
    costs = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    grouped = with_struct_fields(sample, profile).groupBy("verdicts")
    patterns = grouped.agg(
        F.count("*").alias("texts"), costs.alias("seconds")
    ).collect()

    steps = []
    remaining_rules = dict(enumerate(rules))
    while remaining_rules:
        candidates = {
            i: _estimate_step(rule, i, patterns) for i, rule in remaining_rules.items()
        }
        best_index = max(candidates, key=lambda i: _step_priority(candidates[i]))
        steps.append(candidates[best_index])
        patterns = [pattern for pattern in patterns if not pattern.verdicts[best_index]]
        del remaining_rules[best_index]
    return steps


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    *,
    text_col: str = "text",
    measures: Sequence[str] = (),
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule) and any requested ``MEASURES``.

    Evaluation stops at the first rejection, and unused metrics are never computed. There is no
    shuffle. Each row is evaluated independently on its full text, so duplicate rows get the same
    result and empty input stays empty. Null text is treated as empty: all its metrics are 0, and
    the standard rules reject it for too few words.
    """
    for measure in measures:
        require_choice("measure", measure, MEASURES)
    rules = [step.rule for step in cascade]

    def evaluate(utf8: bytes) -> tuple:
        text = TextMeasures(utf8)
        rejected_by = next((rule.name for rule in rules if rule.rejects(text)), None)
        return (
            *(getattr(text, measure) for measure in measures),
            rejected_by is None,
            rejected_by,
        )

    fields = [
        *(f"{measure} LONG" for measure in measures),
        "kept BOOLEAN",
        "rejected_by STRING",
    ]
    return with_struct_fields(
        docs,
        map_values(evaluate, text_or_empty(text_col).cast("binary"), ", ".join(fields)),
    )


def _estimate_step(rule: Rule, rule_index: int, patterns: list) -> CascadeStep:
    n_texts = max(sum(pattern.texts for pattern in patterns), 1)
    n_rejected = sum(
        pattern.texts for pattern in patterns if pattern.verdicts[rule_index]
    )
    seconds = sum(pattern.seconds[rule_index] for pattern in patterns)
    return CascadeStep(rule, n_rejected / n_texts, seconds / n_texts)


def _step_priority(step: CascadeStep) -> tuple[float, float]:
    """Rank by rejections per second; among rules that reject nothing, prefer the cheaper one."""
    return (
        step.rejected_share / max(step.seconds_per_text, 1e-9),
        -step.seconds_per_text,
    )
