"""Text corpus pipeline: filter, deduplicate, resample and tokenize raw documents.

Each stage takes a Spark session, the output of the previous stage, and the table directory.
All stages except the last preserve the input schema and pass extra columns through unchanged.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.llm import bpe, plans, quality, simhash, toxicity
from forecastframe.llm.columns import pack_rows, text_or_empty, unpack_rows
from forecastframe.sources.tables import read_table
from forecastframe.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those failing a quality rule; duplicates get the same result."""
    checked = quality.apply_cascade(
        _select_input_columns(docs, "text"), quality.plan_cascade(docs)
    )
    return unpack_rows(checked.filter("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the model trained on the labelled data in ``sf_dir``.

    Null and empty texts contain no toxic words, and duplicate rows get the same result.
    """
    scored = toxicity.grade_severity(
        _select_input_columns(docs, "text"), plans.severity_model(spark, sf_dir)
    )
    return unpack_rows(scored.filter("NOT toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster.

    Exact duplicates form one cluster, as do all texts without words.
    """
    return simhash.drop_near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy.

    A null language or source forms its own stratum. Texts without words are dropped, and rows
    with the same id and stratum are sampled the same number of times.
    """
    return unpack_rows(
        plans.mix_documents(
            _select_input_columns(docs, "doc_id", "text", "lang", "source")
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and whether decoding reproduces its text.

    Null and empty texts produce no tokens.
    """
    return bpe.round_trip(docs, plans.load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_input_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Pack each row and expose only an operator's inputs, so its outputs overwrite no column."""
    return pack_rows(docs, **{name: F.col(name) for name in names})
