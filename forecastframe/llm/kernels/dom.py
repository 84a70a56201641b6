"""Parse an HTML page into leaf blocks: the runs of visible text between block-level tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_LEVEL = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_LEVEL, {"p"}),
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS | {"p"}),
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,9})[0-9]*")
_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A DOM element spanning the block indices from ``first`` to ``end`` (exclusive)."""

    def __init__(
        self, tag: str, attributes: dict, parent: "Element | None", first_block: int
    ):
        self.tag = tag
        self.parent = parent
        self.first = first_block
        self.end = first_block
        self.names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).strip()
        self.depth = parent.depth + 1 if parent else 0
        self.box = self if tag in BLOCK_LEVEL or not parent else parent.box
        self.linked = (
            tag == "a" and "href" in attributes or bool(parent and parent.linked)
        )
        self.hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
            or bool(parent and parent.hidden)
        )

    def holds(self, block_index: int) -> bool:
        """Return whether this element contains the block at ``block_index``."""
        return self.first <= block_index < self.end


class Block(NamedTuple):
    """Whitespace-normalised text with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


class Page(HTMLParser):
    """A page's ``title``, ``blocks`` and ``elements``, in document order. Accepts any string."""

    def __init__(self, html: str):
        super().__init__()
        self.title, self.blocks = "", []
        self.elements = [Element("", {}, None, 0)]
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._start_block()
        self.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html.removeprefix("\ufeff")))
        # Drop an unterminated trailing tag or comment, as browsers do.
        if not _UNFINISHED_TAG.match(self.rawdata):
            self.close()
        self._end_block()
        self._close_from(0)
        self.title = " ".join(self.title.split())

    def handle_starttag(self, tag: str, attrs: list) -> None:
        visible = not self._open[-1].hidden
        if tag in BLOCK_LEVEL and visible:
            self._end_block()
            while self._open[-1].box.tag in _IMPLIED_END_TAGS[tag]:
                self._close_from(self._open[-1].box.depth)
        elif tag == "br" and visible:
            # A single <br> counts as whitespace; two in a row end the block.
            self._end_block() if self._after_break else self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self.elements.append(
                Element(tag, dict(attrs), self._open[-1], len(self.blocks))
            )
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_LEVEL and not self._open[-1].hidden:
            self._end_block()
        if self._open_tags[tag]:
            element = next(
                candidate for candidate in reversed(self._open) if candidate.tag == tag
            )
            if self._open[-1].box.depth >= element.depth and not element.hidden:
                self._end_block()
            self._close_from(element.depth)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.hidden:
            self.title += (
                data if current.tag == "title" and not current.parent.hidden else ""
            )
            return
        self._pieces.append(data)
        if text_length := len(data.strip()):
            self._owner = self._open[self._shallowest] if self._owner else current
            self._shallowest, self._after_break = self._owner.depth, False
            self._sizes[current.linked] += text_length

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class rejects most of them."""
        return self.parse_bogus_comment(i)

    def _start_block(self) -> None:
        self._pieces, self._sizes = [], [0, 0]
        self._owner, self._shallowest, self._after_break = None, 0, False

    def _end_block(self) -> None:
        if self._owner:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._owner, self._sizes[True] / sum(self._sizes))
            )
        self._start_block()

    def _close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1
        del self._open[depth:]
        self._shallowest = min(self._shallowest, depth - 1)
