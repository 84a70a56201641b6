"""Tests that processing long texts in chunks preserves results and bounds memory usage."""

import tracemalloc
from functools import partial
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecastframe.llm.kernels import stretches
from forecastframe.llm.simhash import _compute_fingerprint
from forecastframe.llm.toxicity import _extract_features
from tests.llm.corpus import generate_text

VOCABULARY = dict.fromkeys(["a", "ab", "é", "aς"], 1.0)
FEATURE_EXTRACTORS = [
    partial(_compute_fingerprint, 1),
    partial(_compute_fingerprint, 4),
    partial(_extract_features, vocabulary=VOCABULARY),
]


@pytest.mark.parametrize("read", FEATURE_EXTRACTORS)
@given(text=st.text("aAbÉΣ.    \n", max_size=60), size=st.integers(1, 12))
def test_results_are_independent_of_chunk_size(read, text, size):
    expected = read(text.encode())
    with patch.object(stretches, "STRETCH_BYTES", size):
        assert b"".join(stretches.iter_text_chunks(text.encode())) == text.encode()
        assert read(text.encode()) == expected


@pytest.mark.parametrize("read", FEATURE_EXTRACTORS[1:])
def test_peak_memory_is_below_text_size(read):
    utf8 = (generate_text("long", 4000) + " ").encode() * 100
    tracemalloc.start()
    try:
        read(utf8)
        assert tracemalloc.get_traced_memory()[1] < len(utf8)
    finally:
        tracemalloc.stop()
