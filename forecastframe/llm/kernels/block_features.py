"""Leaf block features for the extractor, based on DOM ancestors, text and position in the page."""

import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from forecastframe.llm.kernels.dom import BLOCK_LEVEL, HEADINGS, Element, Page

# Keywords found in tags, classes, ids and roles, grouped by the kind of element they usually mark.
# They are only hints: the model learns how much weight to give each kind.
HINTS = {
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
    "advert": """ad ads adsense advert advertisement advertising adverts promo promoted promotion
        sponsor sponsored""",
    "notice": """alert announcement consent cookie cookies dialog disclaimer gdpr modal notice
        notification overlay paywall popup""",
    "form": "form login newsletter search share sharing signup social subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "banner header logo masthead topbar",
    "content": "article content entry main post story",
}
_KIND_BY_WORD = {word: kind for kind, words in HINTS.items() for word in words.split()}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" describe a state or topic rather than the element's role.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
# Prefixes and suffixes to strip from a keyword, as in "topnav" and "adbox".
_AFFIX = re.compile(
    r"^(?:top|main|page|site|sub|left|right)(?=..)|(?<=..)(?:area|bar|block|box|list|slot|wrap)$"
)


class Ancestry(NamedTuple):
    """Context inherited from ancestors: tags, the nearest boilerplate kind, and content markers."""

    tags: frozenset[str] = frozenset()
    furniture: str = ""
    in_content: bool = False
    last_named: int = 0


def extract_block_features(page: Page) -> list[tuple[list[str], list[str]]]:
    """Return each block's state features and its transition features from the previous block."""
    text_lengths = [len(block.text) * (1 - block.link_share) for block in page.blocks]
    ancestry_by_element = _compute_ancestries(page, text_lengths)
    ancestries = [ancestry_by_element[block.element] for block in page.blocks]
    prose_lengths = [
        0 if ancestry.furniture else length
        for length, ancestry in zip(text_lengths, ancestries)
    ]
    headline_index = _find_headline(page, ancestries)
    article = _find_article_element(page, headline_index, prose_lengths)
    body, dominant_signature = _find_body_element(
        page, ancestries, prose_lengths, article
    )
    has_content_marker = any(
        ancestry.in_content and length
        for length, ancestry in zip(prose_lengths, ancestries)
    )

    features = []
    prev_zone = ""
    prev_box = page.elements[0]
    for index, (block, ancestry) in enumerate(zip(page.blocks, ancestries)):
        box = block.element.box
        in_boilerplate = bool(ancestry.furniture)
        zone = f"{in_boilerplate:d}{body.holds(index):d}{bool(article and article.holds(index)):d}"
        position = (
            "unknown"
            if headline_index is None
            else (index > headline_index) - (index < headline_index)
        )
        matches_dominant = _structural_signature(block.element) == dominant_signature
        link_density_bin = int(block.link_share * 3)
        base_features = [
            f"tag={box.tag}",
            f"furniture={ancestry.furniture}",
            f"content={has_content_marker:d}{ancestry.in_content:d}",
            f"place={position}",
            f"links={link_density_bin}",
            f"usual={matches_dominant}",
            f"nesting={min(max(box.depth - body.depth, -1), 3)}{ancestry.last_named > body.depth}",
            f"parent={box.parent.tag if box.parent else ''}",
        ]
        state_features = [
            "any",
            f"zone={zone}",
            f"fenced={in_boilerplate}",
            f"words={min((block.text.count(' ') + 1).bit_length(), 7)}",
            f"sentence={block.text[-1] in '.!?。'}",
            f"copyright={'©' in block.text}",
            f"links={link_density_bin} tag={box.tag}",
            f"fenced={in_boilerplate} story={zone[2]} usual={matches_dominant}",
            *base_features,
            *(f"zone={zone} {feature}" for feature in base_features),
            *(f"under={tag}" for tag in sorted(ancestry.tags)),
        ]
        transition_features = [
            "step",
            f"step siblings={box.parent is prev_box.parent} zone={zone == prev_zone}",
        ]
        features.append((state_features, transition_features))
        prev_zone, prev_box = zone, box
    return features


def _compute_ancestries(
    page: Page, text_lengths: list[float]
) -> dict[Element, Ancestry]:
    """Compute the inherited context of each element.

    An element containing an ``h1`` and much of the page's text is treated as a layout wrapper,
    even if its name suggests boilerplate.
    """
    cumulative_lengths = [0, *accumulate(text_lengths)]
    cumulative_titles = [
        0,
        *accumulate(block.element.box.tag == "h1" for block in page.blocks),
    ]
    ancestry_by_element = {None: Ancestry()}
    for element in page.elements:
        tags, boilerplate_kind, in_content, last_named_depth = ancestry_by_element[
            element.parent
        ]
        kinds = _element_kinds(element)
        kind = next((kind for kind in HINTS if kind in kinds), "")
        has_title = cumulative_titles[element.end] > cumulative_titles[element.first]
        is_large = (
            3 * (cumulative_lengths[element.end] - cumulative_lengths[element.first])
            > cumulative_lengths[-1]
        )
        if kind == "content":
            in_content = True
        elif kind == "header":
            in_article = element.tag == "header" and "article" in tags
            is_article_header = (
                in_article or "content" in kinds or in_content and has_title
            )
            boilerplate_kind = boilerplate_kind if is_article_header else kind
        elif kind and not (element.tag in ("html", "body") or has_title and is_large):
            boilerplate_kind = kind
        if element.tag in BLOCK_LEVEL:
            tags = tags | {element.tag}
        last_named_depth = element.depth if element.names else last_named_depth
        ancestry_by_element[element] = Ancestry(
            tags, boilerplate_kind, in_content, last_named_depth
        )
    return ancestry_by_element


def _element_kinds(element: Element) -> set[str | None]:
    words = map(str.lower, _NAME_WORDS.findall(_MODIFIER.sub("", element.names)))
    kinds = {
        _KIND_BY_WORD.get(word) or _KIND_BY_WORD.get(_AFFIX.sub("", word))
        for word in words
    }
    return kinds | {_KIND_BY_WORD.get(element.tag)}


def _find_headline(page: Page, ancestries: list[Ancestry]) -> int | None:
    """Return the block index of the most likely article headline, or None if there is none."""

    def ranking_key(index: int) -> tuple:
        text, element, link_density = page.blocks[index]
        title_overlap = len(text) if text in page.title else 0
        return (
            link_density < 1,
            element.box.tag == "h1",
            ancestries[index].in_content,
            title_overlap,
            -index,
        )

    headings = (
        index
        for index, (text, element, _) in enumerate(page.blocks)
        if not ancestries[index].furniture
        and (
            element.box.tag == "h1"
            or element.box.tag in HEADINGS
            and text in page.title
        )
    )
    return max(headings, key=ranking_key, default=None)


def _find_article_element(
    page: Page, headline_index: int | None, prose_lengths: list[float]
) -> Element | None:
    """Return the lowest common ancestor of the headline and the next block of prose."""
    if headline_index is None:
        return None
    next_index = next(
        (i for i in range(headline_index + 1, len(prose_lengths)) if prose_lengths[i]),
        headline_index,
    )
    element = page.blocks[headline_index].element.box
    while not element.holds(next_index):
        element = element.parent
    return element


def _find_body_element(
    page: Page,
    ancestries: list[Ancestry],
    prose_lengths: list[float],
    article: Element | None,
) -> tuple[Element, tuple | None]:
    """Return the element whose children contain the most prose, and their dominant signature."""
    parent_scores = Counter({page.elements[0]: 0})
    signature_scores = Counter({None: 0})
    for index, block in enumerate(page.blocks):
        parent = block.element.box
        while parent.parent and parent.end - parent.first == 1:
            parent = parent.parent.box
        weight = (4 if ancestries[index].in_content else 1) * (
            20 if parent is article else 1
        )
        parent_scores[parent] += prose_lengths[index] * weight
    body = parent_scores.most_common(1)[0][0]
    for index in range(body.first, body.end):
        signature_scores[
            _structural_signature(page.blocks[index].element)
        ] += prose_lengths[index]
    return body, signature_scores.most_common(1)[0][0]


def _structural_signature(element: Element) -> tuple:
    box = element.box
    return box.tag, box.depth, bool(box.names), box.parent and box.parent.names
