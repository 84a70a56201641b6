import time

from hypothesis import given
from hypothesis import strategies as st

from forecastframe.llm import plans
from forecastframe.llm.quality import (
    MEASURES,
    RULES,
    Rule,
    CascadeStep,
    TextMeasures,
    apply_cascade,
    plan_cascade,
)
from forecastframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import column, index_by_key

STEPS_IN_RULE_ORDER = [CascadeStep(rule, 0, 0) for rule in RULES]


def reference_metrics(text):
    words = split_words(text)
    lines = []
    ngram_starts = {}
    for line in (text or "").split("\n"):
        lines.append(line if split_words(line) else None)
    for start in range(len(words) - 4):
        ngram_starts.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_positions = {
        s + i
        for starts in ngram_starts.values()
        if starts[1:]
        for s in starts
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line is not None and lines.index(line) < i for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@given(st.text("aé|\u00a0  \n\r", max_size=80))
def test_metrics_match_reference(text):
    metrics = TextMeasures(text.encode())
    assert tuple(getattr(metrics, name) for name in MEASURES) == reference_metrics(text)


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    # Synthetic texts, keyed by the rule expected to reject them.
    words = generate_text(1, 60).split()
    cases = {
        None: generate_text(1, 60),
        "too_few_words": "Just a few words.",
        "repeated_passages": generate_text(1, 30) + " " + generate_text(1, 30),
        "repeated_lines": "\n".join(
            f"{generate_text(i, 9)}\nHome\nNext" for i in range(9)
        ),
        "many_symbols": " ".join(f"{word}##" for word in words),
        "few_letters": " ".join(str(1000 + 7 * i) for i in range(40)),
        "capitals": " ".join(words).upper(),
        "exclamations": "! ".join(words),
        "short_words": " ".join("abcdefghijklmnop"),
        "long_words": " ".join(word * 12 for word in words),
    }
    result_df = apply_cascade(
        documents(spark, list(cases.values())), STEPS_IN_RULE_ORDER
    )
    assert column(result_df, "rejected_by", "doc_id") == list(cases)


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def with_delay(seconds, predicate):
        return lambda text: time.sleep(seconds) or predicate(int(text.utf8))

    rules = [
        Rule("costly", with_delay(0.02, lambda number: number % 10 < 8)),
        Rule("redundant", with_delay(0.001, lambda number: number % 8 == 0)),
        Rule("cheap", with_delay(0.001, lambda number: number % 2 == 0)),
    ]
    steps = plan_cascade(documents(spark, [str(i) for i in range(40)]), rules)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.5),
        ("costly", 0.8),
        ("redundant", 0),
    ]


def test_cascade_short_circuits_on_rejection(spark):
    rules = [
        Rule("empty", lambda text: not text.words),
        Rule("ratio", lambda t: 1 / t.n_words > 1),
    ]
    result_df = apply_cascade(
        documents(spark, ["", "word"]), [CascadeStep(rule, 0, 0) for rule in rules]
    )
    assert column(result_df, "kept", "doc_id") == [False, True]
    assert get_physical_plan(result_df.filter("kept")).count("ArrowEvalPython") == 1


def test_cascade_handles_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    docs_df = with_colliding_columns(docs_df.union(docs_df), "kept", "n_words")
    result_df = apply_cascade(docs_df, plan_cascade(docs_df), measures=MEASURES)
    assert_colliding_columns_preserved(result_df)
    assert result_df.count() == 2 * len(EDGE_CASE_TEXTS)
    for row in result_df.distinct().collect():
        assert tuple(row[name] for name in MEASURES) == reference_metrics(row.text)
        assert row.kept == (row.text == EDGE_CASE_TEXTS[-1])
    empty_df = documents(spark, [])
    assert apply_cascade(empty_df, plan_cascade(empty_df)).isEmpty()


def test_query_matches_quality_labels(spark, sample_dir):
    rows_by_id = index_by_key(plans.quality_verdicts(spark, sample_dir), "doc_id")
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = read_table(spark, sample_dir, "labels").collect()
    base_passed_labels = [
        label for label in labels if not rows_by_id[label.doc_id].base_failed
    ]
    n_correct = sum(
        rows_by_id[label.doc_id].kept == label.quality for label in base_passed_labels
    )
    assert n_correct >= 0.99 * len(base_passed_labels)
