"""Encode text to token ids and decode it back using a byte-level BPE tokenizer's merge list."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from forecastframe.llm.columns import (
    named,
    map_values,
    map_values_with_setup,
    text_or_empty,
    with_struct_fields,
)
from forecastframe.llm.kernels.transducer import Encoder, decode, sufficient_lookahead

# Texts and id lists are passed to the transducers in chunks of this length.
CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, merges in rank order, and special token ids."""

    spellings: list[bytes]
    merges: list[tuple[bytes, bytes]]
    specials: dict[str, int]

    def __post_init__(self):
        known_tokens = {bytes([byte]) for byte in range(256)}
        for left, right in self.merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            known_tokens.add(left + right)
        if not known_tokens <= set(self.spellings):
            raise ValueError("every byte and every merged token needs an id")

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level BPE ``tokenizer.json``; other types raise ``ValueError``."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} does not describe plain byte-level BPE")
        alphabet = _byte_level_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        special_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        vocab = config["model"]["vocab"]
        bytes_by_id = {
            i: to_bytes(token)
            for token, i in vocab.items()
            if token not in special_tokens
        }
        bytes_by_id |= {i: token.encode() for token, i in special_tokens.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        return cls(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
            merges,
            special_tokens,
        )

    @property
    def lookahead(self) -> int:
        """The number of bytes the encoder must read past a token before emitting it."""
        return sufficient_lookahead(self.merges)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add a column with each text's token ids, without truncation, padding or added tokens.

    Special tokens that appear literally in a text are encoded as their ids. The encoder runs in
    linear time and constant memory beyond the row's text and ids, even for a single very long word.
    No shuffle is needed. Null and empty texts yield no ids, duplicate rows yield identical ids, and
    an empty input yields an empty DataFrame.
    """
    encoder_args = _broadcast_encoder_args(docs, vocabulary)
    text = text_or_empty(text_col).cast("binary")
    ids = map_values_with_setup(
        lambda: partial(_encode, Encoder(*encoder_args.value)), text, "ARRAY<INT>"
    )
    return docs.withColumn(into, ids)


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each id list, including special tokens.

    Null and empty lists decode to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)
    vocab_size = len(vocabulary.spellings)

    def decode_row(ids: list | None) -> str:
        valid_ids = [i for i in ids or () if i is not None and 0 <= i < vocab_size]
        return _decode(broadcast_tokens.value, np.array(valid_ids, int))

    return df.withColumn(into, map_values(decode_row, named(ids_col), "STRING"))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass; add ``token_ids`` and ``decoded``.

    If ``packed`` is set, the ids are serialized to bytes as little-endian unsigned 32-bit integers.
    """
    encoder_args = _broadcast_encoder_args(docs, vocabulary)
    text = text_or_empty(text_col).cast("binary")

    def encode_and_decode(encoder: Encoder, utf8: bytes) -> tuple:
        ids = _encode(encoder, utf8)
        return ids.astype("<u4").tobytes() if packed else ids, _decode(
            encoder_args.value[0], ids
        )

    schema = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, decoded STRING"
    result = map_values_with_setup(
        lambda: partial(encode_and_decode, Encoder(*encoder_args.value)), text, schema
    )
    return with_struct_fields(docs, result)


def _broadcast_encoder_args(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the ``Encoder`` arguments, whose size is bounded by the tokenizer file."""
    encoder_args = (
        vocabulary.spellings,
        vocabulary.merges,
        vocabulary.specials,
        vocabulary.lookahead,
    )
    return df.sparkSession.sparkContext.broadcast(encoder_args)


def _encode(encoder: Encoder, utf8: bytes) -> np.ndarray:
    return np.frombuffer(
        b"".join(encoder.encode(_chunks(utf8.decode(errors="replace")))), np.int32
    )


def _decode(token_bytes: list[bytes], ids: np.ndarray) -> str:
    return "".join(decode(token_bytes, (chunk.tolist() for chunk in _chunks(ids))))


def _chunks(sequence: str | np.ndarray) -> Iterator:
    return (
        sequence[start : start + CHUNK_SIZE]
        for start in range(0, len(sequence), CHUNK_SIZE)
    )


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from 256 up to unprintable bytes; files store printable bytes unchanged."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))


def _is_plain_byte_level(config: dict) -> bool:
    model = config.get("model") or {}
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            t.get(option)
            for t in config.get("added_tokens", [])
            for option in token_options
        )
    )
