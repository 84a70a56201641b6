"""A streaming byte-level BPE encoder and decoder, each with a constant-size buffer."""

import codecs
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import regex

# Splits text into pieces (pre-tokens). BPE merges never cross piece boundaries.
PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
CHAR_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}
# Code points that became letters or numbers after Unicode 16. The tokenizers library uses that
# version and treats them as symbols, so this encoder does too.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
MAX_CACHED_PIECES = 200_000
MAX_CACHED_PIECE_LENGTH = 32
_NO_MERGE = 1 << 30
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    The token next to unread input is unstable. A merge (left, right) propagates instability from
    ``right`` to the preceding ``left``, and only later merges can propagate it further (Berglund
    and van der Merwe 2023). ``max_distance`` is how far before the end an unstable token can start.
    """
    max_distance = defaultdict(int)
    for left, right in merges:
        max_distance[left] = max_distance[left + right] = max(
            max_distance[left], len(left) + max_distance[right]
        )
    return max(max_distance.values(), default=0)


class Encoder(dict):
    """Encodes chunks of text as token ids, packed as native 32-bit integers.

    The dictionary itself is a bounded cache mapping short pieces to their packed ids.
    """

    def __init__(
        self,
        vocab: list[bytes],
        merges: list[tuple[bytes, bytes]],
        special_tokens: dict[str, int],
        lookahead: int,
    ):
        special_ids = set(special_tokens.values())
        token_to_id = {
            token: i for i, token in enumerate(vocab) if i not in special_ids
        }
        self._lengths = [len(token) for token in vocab]
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._ranks_after = [{} for _ in vocab]
        for rank, (left, right) in enumerate(merges):
            self._ranks_after[token_to_id[left]][token_to_id[right]] = rank
        self._results = [token_to_id[left + right] for left, right in merges]
        self._lookahead = lookahead
        self._specials = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._unsure = max(map(len, special_tokens), default=1) - 1
        self._cut = partial(
            regex.compile(PRETOKENIZER_PATTERN.format(**CHAR_CLASSES)).findall,
            concurrent=False,
        )
        spans = (
            [int(bound, 16) for bound in span.split("-")]
            for span in NEWER_CODE_POINTS.split()
        )
        self._as_signs = {
            code: "#" for bounds in spans for code in range(bounds[0], bounds[-1] + 1)
        }
        self._cut_basic_plane = _bmp_pattern(self._as_signs).findall

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield token ids as soon as they are stable. The ids do not depend on chunk boundaries."""
        pending, window = "", bytearray()
        for text, terminator in self._plain_stretches(chunks):
            pieces, pending = self._pieces(pending + text), ""
            if terminator is None and pieces:
                # The last piece may be incomplete, and may still join a preceding apostrophe.
                pending = pieces.pop()
                if len(pending) == 1 and pieces[-1:] == ["'"]:
                    pending = pieces.pop() + pending
            if window and pieces:
                yield self._finish(window, pieces.pop(0))
            yield b"".join(map(self.__getitem__, pieces))
            if len(pending) > MAX_CACHED_PIECE_LENGTH:
                # Two characters are enough for the pattern to resume the same kind of piece.
                yield self._advance(window, pending[:-2])
                pending = pending[-2:]
            if terminator:
                yield terminator

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > MAX_CACHED_PIECE_LENGTH:
            return self._finish(bytearray(), piece)
        if len(self) >= MAX_CACHED_PIECES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            for _ in range(MAX_CACHED_PIECES // 2):
                self.popitem()
        ids = self[piece] = array("i", self._merge(piece.encode())).tobytes()
        return ids

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _NON_BMP_CHAR.search(text):
            return self._cut_basic_plane(text)
        offsets = accumulate(
            map(len, self._cut(text.translate(self._as_signs))), initial=0
        )
        return [text[start:end] for start, end in pairwise(offsets)]

    def _plain_stretches(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split the input on special tokens, yielding (text, terminator) pairs.

        The terminator is the packed special token id, empty bytes at the end of the input, or None
        if the text may continue.
        """
        remainder = ""
        for chunk in chunks:
            text, start = remainder + chunk, 0
            safe_end = len(text) - self._unsure
            for match in self._special.finditer(text):
                if match.start() >= safe_end:
                    break
                yield text[start : match.start()], array(
                    "i", [self._specials[match[0]]]
                ).tobytes()
                start = match.end()
            split_index = max(start, safe_end)
            yield text[start:split_index], None
            remainder = text[split_index:]
        while match := self._special.search(remainder):
            yield remainder[: match.start()], array(
                "i", [self._specials[match[0]]]
            ).tobytes()
            remainder = remainder[match.end() :]
        yield remainder, b""

    def _advance(self, window: bytearray, text: str) -> bytes:
        """Feed part of a piece through ``window`` and return the token ids that became stable."""
        utf8 = text.encode()
        stable_ids = array("i")
        stride = self._lookahead + 1
        for start in range(0, len(utf8), stride):
            window += utf8[start : start + stride]
            for token_id in self._merge(window):
                if len(window) - self._lengths[token_id] < self._lookahead:
                    break
                stable_ids.append(token_id)
                del window[: self._lengths[token_id]]
        return stable_ids.tobytes()

    def _finish(self, window: bytearray, text: str) -> bytes:
        """Encode the end of a piece and flush ``window``."""
        ids = self._advance(window, text) + array("i", self._merge(window)).tobytes()
        window.clear()
        return ids

    def _merge(self, utf8: bytes) -> list[int]:
        """Apply BPE merges, lowest rank first, breaking ties by leftmost position."""
        merge_ranks = self._ranks_after
        byte_ids = self._byte_ids
        ids = [byte_ids[byte] for byte in utf8]
        ranks = [
            merge_ranks[left].get(right, _NO_MERGE) for left, right in pairwise(ids)
        ]
        ranks.append(_NO_MERGE)
        while (min_rank := min(ranks)) < _NO_MERGE:
            index = ranks.index(min_rank)
            del ids[index], ranks[index]
            ids[index] = merged_id = self._results[min_rank]
            if index:
                ranks[index - 1] = merge_ranks[ids[index - 1]].get(merged_id, _NO_MERGE)
            if index + 1 < len(ids):
                ranks[index] = merge_ranks[merged_id].get(ids[index + 1], _NO_MERGE)
        return ids


def decode(vocab: list[bytes], id_chunks: Iterable[Iterable[int]]) -> Iterator[str]:
    """Decode chunks of token ids to text, buffering only the bytes of an incomplete character.

    Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for ids in id_chunks:
        yield decoder.decode(b"".join(map(vocab.__getitem__, ids)))
    yield decoder.decode(b"", final=True)


def _bmp_pattern(symbol_overrides: dict[int, str]) -> re.Pattern:
    """Compile ``PRETOKENIZER_PATTERN`` for the Basic Multilingual Plane (code points below 65,536).

    Character classes are expanded to explicit ranges so that the faster ``re`` module can be used.
    """
    bmp_chars = "".join(map(chr, range(1 << 16))).translate(symbol_overrides)
    class_ranges = {
        name: "".join(
            f"{run[0]}-{run[-1]}" for run in regex.findall(f"{char_class}+", bmp_chars)
        )
        for name, char_class in CHAR_CLASSES.items()
    }
    return re.compile(PRETOKENIZER_PATTERN.format(**class_ranges))
