import pytest

import corpus_pipeline
from forecastframe.workspace import materialize
from tests.llm.corpus import (
    SCHEMA,
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df

ADDED_BY_OPERATORS = (
    "kept",
    "toxic",
    "grade",
    "fingerprint",
    "domain",
    "epoch",
    "token_ids",
)
CLEAN_DOCS = {i: generate_text(i, 150) for i in range(80)} | {
    80: generate_text("long", 30_000)
}
# Synthetic low-quality and toxic documents.
LOW_QUALITY_DOCS = {
    100: None,
    101: "",
    102: "spam " * 50,
    103: generate_text(0, 50).upper(),
}
TOXIC_DOCS = {i: generate_text(i, 150) + " you vermin, wretch" for i in range(200, 230)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[80] + " appendix"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_dir):
    path = tmp_path_factory.mktemp("pipeline")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS
    rows = [
        (i, text, ["en", None][i % 2], ["src1", None, None][i % 3])
        for i, text in texts.items()
    ]
    docs_df = with_colliding_columns(
        make_df(spark, [*rows, rows[0]], SCHEMA), *ADDED_BY_OPERATORS
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = make_df(
        spark, [(i, int(i in TOXIC_DOCS)) for i in texts], "doc_id LONG, toxic INT"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, folder):
    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.schema == source_df.schema
        assert_colliding_columns_preserved(docs_df, *ADDED_BY_OPERATORS)
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [
        [0, *CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS],
        [0, *CLEAN_DOCS, *DUPLICATE_DOCS],
        [*CLEAN_DOCS],
    ]
    assert set(ids_by_stage[3]) <= set(CLEAN_DOCS) and len(set(ids_by_stage[3])) < len(
        ids_by_stage[3]
    )


def test_end_to_end_run_produces_token_ids(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(row.doc_id in CLEAN_DOCS and row.round_trip for row in rows)
    assert all(row.n_tokens == len(row.token_ids) >= 150 for row in rows)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input_and_null_rows(spark, folder, stage):
    assert stage(spark, make_df(spark, [], SCHEMA), folder).isEmpty()
    expected_count = {"drop_toxic": 2, "drop_near_duplicates": 1, "tokenize": 2}.get(
        stage.__name__, 0
    )
    assert (
        len(stage(spark, make_df(spark, [(None,) * 4] * 2, SCHEMA), folder).collect())
        == expected_count
    )
