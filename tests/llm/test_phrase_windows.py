"""Test windowed parsing against full-text parsing. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feltmill.llm import fingerprints
from feltmill.llm.arrays import utf8_bytes
from feltmill.llm.fingerprints import compute_fingerprint_matrix
from feltmill.llm.phrases import parse, parse_in_windows

REPEATED_TEXT_STRATEGY = st.builds(
    str.__mul__,
    st.text("abcé ", max_size=12) | st.text(max_size=30),
    st.integers(1, 20),
)


def flatten_phrases(levels) -> list[tuple]:
    return sorted(
        phrase
        for level in levels
        for phrase in zip(*(column.tolist() for column in level))
    )


def random_letters(size: int) -> str:
    return (
        np.random.default_rng(size)
        .integers(ord("a"), ord("z"), size, np.uint8)
        .tobytes()
        .decode()
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(REPEATED_TEXT_STRATEGY, max_size=4).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 64),
)
def test_phrases_are_independent_of_window_size(texts, window):
    encoded = utf8_bytes(pa.array(texts, pa.string()))
    assert flatten_phrases(parse_in_windows(*encoded, window)) == flatten_phrases(
        parse(*encoded)
    )


@pytest.mark.parametrize("window", [97, 1000, 5000])
def test_fingerprints_are_independent_of_window_size(monkeypatch, window):
    texts = pa.array(
        [
            "",
            random_letters(20_000),
            "short",
            "a" * 10_000,
            "ab" * 5000,
            random_letters(5001),
            "",
        ]
    )
    expected = compute_fingerprint_matrix(texts)
    monkeypatch.setattr(fingerprints, "_PORTION_BYTES", window)
    assert np.array_equal(compute_fingerprint_matrix(texts), expected)


def test_fingerprint_peak_memory_does_not_grow_with_text_length():
    def measure_peak_memory(size: int) -> int:
        texts = pa.array([random_letters(size)])
        tracemalloc.start()
        try:
            compute_fingerprint_matrix(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(16 << 20) < 1.2 * measure_peak_memory(1 << 20)
