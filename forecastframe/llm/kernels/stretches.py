"""Read long texts in chunks, since a text takes ten times the memory once split into words."""

import re
from collections.abc import Iterator

STRETCH_BYTES = 1 << 16
_SPACE = re.compile(rb"\s")


def iter_text_chunks(utf8: bytes) -> Iterator[bytes]:
    """Yield the text in chunks, split at the first ASCII whitespace after every ``STRETCH_BYTES``."""
    start = 0
    while space_match := _SPACE.search(utf8, start + STRETCH_BYTES):
        yield utf8[start : space_match.start()]
        start = space_match.start()
    yield utf8[start:]
