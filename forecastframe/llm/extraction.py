"""Extract the main text of web pages by classifying blocks with a conditional random field.

A block is a visible run of text between block-level tags, with character references decoded and
whitespace collapsed to single spaces. Scripts, styles, controls and hidden elements are excluded.
"""

import re
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.llm.columns import draw, map_values, text_or_empty
from forecastframe.llm.kernels import chain
from forecastframe.llm.kernels.block_features import extract_block_features
from forecastframe.llm.kernels.dom import Page
from forecastframe.llm.kernels.ordinal import Sparse

# Maps feature names to weights.
Extractor = dict[str, float]

_PLAIN_TAGS = re.compile(r"h[1-6]|p|a|b|i|em|strong")
_EXAMPLE_SCHEMA = (
    "ARRAY<STRUCT<own: ARRAY<STRING>, step: ARRAY<STRING>, main: BOOLEAN>>"
)


def label_plain_articles(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Build training examples (``html`` and its main ``text``) from pages with unambiguous markup.

    A page qualifies if it has exactly one article element, which contains an ``h1`` and only
    plain headings and paragraphs.
    """

    def extract_plain_article(utf8: bytes) -> str | None:
        page = _parse_page(utf8)
        articles = [element for element in page.elements if element.tag == "article"]
        if len(articles) != 1:
            return None
        subtree = {articles[0]: None}
        subtree.update(
            (element, None) for element in page.elements if element.parent in subtree
        )
        descendants = list(subtree)[1:]
        is_plain = all(
            _PLAIN_TAGS.fullmatch(node.tag) and not node.names for node in descendants
        )
        if not is_plain or not any(node.tag == "h1" for node in descendants):
            return None
        return "\n".join(
            block.text for block in page.blocks[articles[0].first : articles[0].end]
        )

    text = map_values(
        extract_plain_article, text_or_empty(html_col).cast("binary"), "STRING"
    )
    return pages.select(
        text_or_empty(html_col).alias("html"), text.alias("text")
    ).dropna()


def fit_extractor(
    labelled: DataFrame, *, max_pages: int = 3000, penalty: float = 0.5, seed: int = 0
) -> Extractor:
    """Fit an extractor on a seeded sample of at most ``max_pages`` (``html``, ``text``) rows.

    ``text`` is the main text, one line per block. Executors parse the pages, align blocks with
    lines and extract features; only features and labels are collected to the driver. Rows with a
    null in either column are dropped. An extractor fitted on no examples extracts nothing.
    """
    require_at_least("max_pages", max_pages, 1)

    def build_example(row: dict) -> list[tuple]:
        page = _parse_page(row["html"])
        lines = row["text"].decode(errors="replace").split("\n")
        matcher = SequenceMatcher(
            None, [block.text for block in page.blocks], lines, autojunk=False
        )
        main_indices = {
            match.a + i
            for match in matcher.get_matching_blocks()
            for i in range(match.size)
        }
        return [
            (*features, i in main_indices)
            for i, features in enumerate(extract_block_features(page))
        ]

    pairs = labelled.select(
        F.col("html").cast("binary"), F.col("text").cast("binary")
    ).dropna()
    sample = pairs.orderBy(draw(seed, F.col("html"), F.col("text"))).limit(max_pages)
    examples = sample.select(
        map_values(build_example, F.struct("html", "text"), _EXAMPLE_SCHEMA)
    ).toArrow()
    pages = examples.column(0).combine_chunks()
    state_features, transition_features, labels = pages.flatten().flatten()
    positions = (
        np.arange(len(labels)) - pages.offsets.to_numpy()[pages.value_parent_indices()]
    )
    feature_names = pa.concat_arrays(
        [state_features.flatten(), transition_features.flatten()]
    ).unique()
    matrices = (
        _indicator_matrix(features, feature_names)
        for features in (state_features, transition_features)
    )
    weights = chain.fit(
        *matrices, positions, labels.to_numpy(zero_copy_only=False), penalty
    )
    return dict(zip(feature_names.to_pylist(), weights.tolist()))


def extract_main_text(
    pages: DataFrame,
    extractor: Extractor,
    *,
    html_col: str = "html",
    into: str = "text"
) -> DataFrame:
    """Add a column of the blocks Viterbi decoding labels as main text, one per line in page order.

    Pages are parsed in full, even if long, deeply nested or malformed. No shuffle is needed. Null
    and empty pages yield an empty string, duplicate rows yield identical text, and an empty input
    yields an empty DataFrame.
    """

    def score(features: list[str]) -> float:
        return sum(filter(None, map(extractor.get, features)))

    def extract_text(utf8: bytes) -> str:
        page = _parse_page(utf8)
        features = extract_block_features(page)
        labels = chain.viterbi(
            [score(state) for state, _ in features],
            [score(trans) for _, trans in features],
        )
        return "\n".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    return pages.withColumn(
        into, map_values(extract_text, text_or_empty(html_col).cast("binary"), "STRING")
    )


def _parse_page(utf8: bytes) -> Page:
    return Page(utf8.decode(errors="replace"))


def _indicator_matrix(features: pa.ListArray, feature_names: pa.Array) -> Sparse:
    rows = features.value_parent_indices().to_numpy()
    columns = pc.index_in(features.flatten(), feature_names).to_numpy().astype(np.intp)
    return Sparse(
        rows, columns, np.ones(len(rows)), (len(features), len(feature_names))
    )
