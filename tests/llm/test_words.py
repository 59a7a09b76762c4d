"""Tests that splitting text into words does not change the output of regex pre-tokenization."""

from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statefold.llm import words, workers
from statefold.llm.vocabulary import split_pieces

TEXTS = st.text("  \n\t\xa0 \x1c'strelv1!é°中😀", max_size=30) | st.text(max_size=30)


def bracket_pieces(texts: pa.Array) -> pa.Array:
    pieces_per_text = (split_pieces(text.decode()) for text in texts.to_pylist())
    return pa.array(
        ["".join(map("[{}]".format, pieces)) for pieces in pieces_per_text], pa.binary()
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.integers(1, 40), st.integers(1, 200))
def test_per_word_pretokenization_matches_full_text(texts, segment_bytes, slice_bytes):
    batch = pa.array(texts, pa.binary())
    with (
        patch.object(words, "_SEGMENT_BYTES", segment_bytes),
        patch.object(workers, "_SLICE_BYTES", slice_bytes),
    ):
        actual = words.encode_by_word(batch, bracket_pieces, lambda x: x)
    assert actual == [bracket_pieces(batch), batch]


def test_each_distinct_word_is_encoded_once():
    seen = []

    def encode(distinct_words: pa.Array) -> pa.Array:
        seen.extend(distinct_words.to_pylist())
        return distinct_words

    words.encode_by_word(pa.array([b"to be, to be", b"", b"to go to"]), encode)
    assert sorted(seen) == [b" be", b" go", b" to", b",", b"to"]
