import random
from pathlib import Path

import numpy as np
import pytest

from forecastframe.llm.kernels import ordinal
from forecastframe.llm.toxicity import fit_severity, grade_severity, sample_examples
from forecastframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import column, make_df

# Synthetic toxic vocabulary, ordered from mild to severe.
TOXIC_WORDS_BY_SEVERITY = [
    [],
    ["dimwit", "oaf"],
    ["vermin", "wretch"],
    ["throttle", "perish"],
]
LABEL_SCHEMA = "doc_id LONG, severity INT"


def generate_text_with_severity(doc_id):
    return " ".join(
        [
            generate_text(doc_id, 80),
            *random.Random(doc_id).choices(
                TOXIC_WORDS_BY_SEVERITY[doc_id % 4] or [""], k=3
            ),
        ]
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [generate_text_with_severity(i) for i in range(600)])


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(i, i % 4) for i in range(500)] + [
        (1, 0),
        (None, 3),
        (0, None),
        (4, -1),
        (999, 2),
    ]
    return fit_severity(
        sample_examples(
            docs.union(docs), make_df(spark, labels, LABEL_SCHEMA), "severity"
        )
    )


def test_fit_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    grades = np.searchsorted(
        [-1, 0.5, 2.5], dense @ [2, -1, 0] + rng.logistic(size=20_000)
    )
    features = ordinal.Sparse(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights, thresholds = ordinal.fit(features, grades, 4, 0.01)
    assert weights == pytest.approx([2, -1, 0], abs=0.08)
    assert thresholds == pytest.approx([-1, 0.5, 2.5], abs=0.08)


def test_predicts_correct_grades_for_held_out_texts(docs, model):
    assert list(model.thresholds) == sorted(model.thresholds)
    for row in grade_severity(docs.filter("doc_id >= 500"), model).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.severity == pytest.approx(row.grade, abs=0.2)


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 30_000) + " perish throttle vermin" * 300] * 2,
    ]
    graded_df = grade_severity(
        with_colliding_columns(documents(spark, texts), "toxic", "grade"), model
    )
    assert_colliding_columns_preserved(graded_df)
    assert (
        column(graded_df, "toxic", "doc_id")
        == [False] * len(EDGE_CASE_TEXTS) + [True] * 2
    )
    assert grade_severity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, docs, labels):
    model = fit_severity(
        sample_examples(docs, make_df(spark, labels, LABEL_SCHEMA), "severity")
    )
    assert grade_severity(docs, model).filter("toxic").isEmpty()


def test_sample_is_capped_at_max_examples(spark, docs):
    labels_df = make_df(spark, [(i, i % 4) for i in range(500)], LABEL_SCHEMA)
    assert sample_examples(docs, labels_df, "severity", max_examples=70).count() == 70


def test_binary_labels_give_high_held_out_recall_and_precision(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "truth"
    )
    model = fit_severity(
        sample_examples(docs, labels_df.filter("doc_id % 4 > 0"), "truth")
    )
    rows = grade_severity(
        docs.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    ).collect()
    true_positives = sum(row.toxic and row.truth for row in rows)
    assert true_positives >= 0.85 * sum(row.truth for row in rows)
    assert true_positives >= 0.95 * sum(row.toxic for row in rows)
    assert {row.grade for row in rows} == {0, 1, 2, 3}
