"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"]
# Column names that operators use internally, plus names that require quoting.
COLLIDING_COLUMNS = (
    "row",
    "result",
    "draw",
    "band",
    "weight",
    "before",
    "total",
    "fraction",
    "stratum",
    "key",
    "path",
    "leaf",
    "identity",
    "turn",
    "score",
    "id",
    "root",
    "block",
    "a.b",
    "odd`name",
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate lines of synthetic words with no repeated passages."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(line.capitalize() + "." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "ÉCOLE École école İSTANBUL ẞ",
    "no\u00a0break\u2003em\u0085next\x1cfile \x00nul",
    "数据 处理 🙂🙂 a\u0301",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a b c d e a b c d e f #*$%&|<>",
    "la " * 40,
    "x" * 70_000,
    generate_text("long", 40_000),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(
        spark, [(i, text, "en", f"s{i % 3}") for i, text in enumerate(texts)], SCHEMA
    )


def with_colliding_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add collision-prone columns to ``df``, each holding its own name as a literal."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_cols))
    )


def assert_colliding_columns_preserved(df: DataFrame, *extra_cols: str) -> None:
    """Assert that each column from ``with_colliding_columns`` appears once and is unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in (*COLLIDING_COLUMNS, *extra_cols)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
