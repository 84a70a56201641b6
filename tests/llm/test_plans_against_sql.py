"""Compare corpus queries with their SQL equivalents on the sample and edge-case datasets."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecastframe.llm import plans, plans_sql
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:10]]
    vectors = [
        [0.5, -1],
        None,
        [1, None],
        [float("nan"), 1],
        [0, 0],
        [0.5, -1],
        [-0.001, 3],
        [2, 2],
    ]
    embeddings = {
        "vec_id": range(0, 400, 50),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        directory / "documents.parquet",
    )
    pq.write_table(pa.table(embeddings), directory / "embeddings.parquet")
    return str(directory)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


def test_quality_verdicts(spark, corpus_dir):
    expected = run_sql(corpus_dir, plans_sql.QUALITY_VERDICTS)
    assert_same_rows(plans.quality_verdicts(spark, corpus_dir), expected)


def test_nearest_embeddings(spark, corpus_dir):
    expected = run_sql(corpus_dir, plans_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(plans.nearest_embeddings(spark, corpus_dir), expected)


def test_unigram_base_scores(spark, corpus_dir):
    doc_ids = run_sql(corpus_dir, "SELECT doc_id FROM documents")["doc_id"].to_pylist()
    training_ids = [i for i in doc_ids if zlib.crc32(str(i).encode()) % 7 != 2]
    expected = run_sql(
        corpus_dir,
        plans_sql.UNIGRAM_BASE_SCORES.replace("$training", str(training_ids)),
    )
    assert_same_rows(
        plans.language_model_scores(spark, corpus_dir).drop("score"), expected
    )
