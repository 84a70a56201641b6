"""Predefined queries that run each operator on a full table with production settings.

The data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic)
and ``embeddings`` (vec_id, embedding) as Parquet tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.llm import (
    bpe,
    language_model,
    mixing,
    quality,
    search,
    simhash,
    toxicity,
)
from forecastframe.llm.columns import text_or_empty
from forecastframe.llm.sharding import assign_shards
from forecastframe.sources.tables import read_table

N_SHARDS = 8
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOKENIZER_FILE = "byte_bpe_50k.json"

# Sources by domain; unlisted sources default to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "science": ("src10", "src11", "src12"),
}
MIXTURE = (
    mixing.Level("domain", {"web": 0.35, "books": 0.25, "news": 0.2, "science": 0.2}),
    mixing.Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05),
    mixing.Level("source"),
)
MAX_EPOCHS = 2


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, stratified by source.

    ``size`` is the text's UTF-8 byte length plus one. ``grown_shard`` is null because shard
    boundaries depend on all rows rather than on a key alone.
    """
    utf8 = text_or_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(utf8).cast("long") + 1).alias("size"),
        F.crc32(utf8).alias("text_crc32"),
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule cascade.

    ``base_failed`` flags documents that fail either baseline rule: fewer than ten words, or more
    than 20% of words in repeated passages.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = quality.apply_cascade(
        docs, quality.plan_cascade(docs), measures=quality.MEASURES
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.select(
        "doc_id", *quality.MEASURES, base_failed.alias("base_failed"), "kept"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model fit on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    held_out = fold.eqNullSafe(2)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture with the corpus's total word count, one row per document occurrence."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), grade and toxicity flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.grade_severity(docs, severity_model(spark, data_dir)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its component."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, load_vocabulary(), packed=True).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4 AS n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of each embedding whose id is divisible by 50."""
    vector = search.quantise(F.col("embedding"), 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_k(
        search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), 5
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Sample ``docs`` with the standard ``MIXTURE``; add ``domain``, ``epoch`` and ``n_tokens``."""
    cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAINS.items()
    ]
    with_domain = docs.withColumn("domain", F.coalesce(*cases, F.lit("web")))
    return mixing.mix(with_domain, MIXTURE, max_epochs=MAX_EPOCHS)


def severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit a severity model on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_severity(toxicity.sample_examples(docs, labels, "toxic"))


def load_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the standard tokenizer vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
