import hashlib
import os
import random
import struct
from array import array
from itertools import islice, product, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecastframe.llm import plans
from forecastframe.llm.bpe import Vocabulary, decode_ids, encode_texts, round_trip
from forecastframe.llm.kernels.transducer import Encoder, decode
from forecastframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import column, make_df, index_by_key

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    *"'srevltmd a1é.\n\t\u00a0\x1c\x85数🙂",
    *(piece * 40 for piece in ("ab", " ", "'", "7", "\n", "=")),
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def make_encoder(vocabulary):
    return Encoder(
        vocabulary.spellings,
        vocabulary.merges,
        vocabulary.specials,
        vocabulary.lookahead,
    )


def encode_in_chunks(encoder, text, chunk_size):
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return array("i", b"".join(encoder.encode(chunks))).tolist()


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return plans.load_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return make_encoder(vocabulary)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, plans.TOKENIZER_FILE))


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.integers(1, 60)
)
def test_encoding_matches_reference_for_any_chunk_size(
    encoder, library, text, chunk_size
):
    assert (
        encode_in_chunks(encoder, text, chunk_size)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_across_unicode_planes(encoder, library):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x110000, 41)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        encode_in_chunks(encoder, text, 999)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_for_every_bmp_code_point(encoder, library):
    code_points = [*range(0xD800), *range(0xE000, 0x10000)]
    text = "".join(
        f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert (
        encode_in_chunks(encoder, text, 999)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_covers_chained_merges():
    # Each merge blocks the next, so the last letter of "abcdef" determines its first token.
    merges = [(b"e", b"f"), (b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    vocabulary = Vocabulary([*BYTES, *map(b"".join, merges)], merges, {})
    assert vocabulary.lookahead == 5
    for padding, chunk_size in product(range(40, 46), (1, 500)):
        ids = encode_in_chunks(
            make_encoder(vocabulary), "x" * padding + "abcdefabcde", chunk_size
        )
        assert [
            vocabulary.spellings[i] for i in ids[padding:]
        ] == b"ab cd ef a bc de".split()


@pytest.mark.parametrize("seed", range(20))
def test_streaming_matches_batch_encoding_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens[: rng.randint(3, len(tokens))], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    text = "".join(rng.choices("abc", k=1500))
    expected = b"".join(b"<%c>" % byte for byte in text.encode())
    for left, right in merges:
        expected = expected.replace(
            b"<%b><%b>" % (left, right), b"<%b%b>" % (left, right)
        )
    vocabulary = Vocabulary([*BYTES, *tokens[3:]], merges, {})
    ids = encode_in_chunks(make_encoder(vocabulary), text, 7)
    assert b"".join(b"<%b>" % vocabulary.spellings[i] for i in ids) == expected


def test_unbounded_word_is_encoded_incrementally(encoder, vocabulary):
    ids = array("i", b"".join(islice(encoder.encode(repeat("abc" * 100)), 100)))
    assert (
        sum(len(vocabulary.spellings[i]) for i in ids)
        > 50 * 300 - 3 * vocabulary.lookahead
    )


@settings(deadline=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50256), max_size=30))
def test_incremental_decoding_matches_reference(vocabulary, library, ids):
    text = "".join(decode(vocabulary.spellings, ([i] for i in ids)))
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "".join(filter(str.isalpha, generate_text(1, 9000))),
    ]
    encoded_df = encode_texts(
        with_colliding_columns(documents(spark, texts), "token_ids"), vocabulary
    )
    decoded_df = decode_ids(encoded_df, vocabulary, into="decoded")
    assert_colliding_columns_preserved(decoded_df)
    for row in (
        decoded_df.collect() + round_trip(documents(spark, texts), vocabulary).collect()
    ):
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert decode_ids(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decoding_handles_null_and_invalid_ids(spark, vocabulary):
    rows = enumerate([None, [], [64, None, -1, 10**6, 65], [127]])
    decoded_df = decode_ids(
        make_df(spark, rows, "pos INT, token_ids ARRAY<LONG>"), vocabulary
    )
    assert column(decoded_df, "text") == ["", "", "ab", "\ufffd"]


def test_rejects_unsupported_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError):
        Vocabulary.load(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    with pytest.raises(ValueError):
        Vocabulary([*BYTES, b"abc", b"ab"], [(b"ab", b"c"), (b"a", b"b")], {})


def test_query_digests_match_reference(spark, sample_dir, library):
    rows_by_id = index_by_key(plans.token_round_trip(spark, sample_dir), "doc_id")
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        packed_ids, utf8 = struct.pack(f"<{len(ids)}I", *ids), (doc.text or "").encode()
        digests = (hashlib.sha256(data).hexdigest() for data in (packed_ids, utf8))
        assert rows_by_id[doc.doc_id] == (doc.doc_id, len(ids), *digests)
