"""Encode batches of texts word by word, so that each distinct word is encoded only once.

Word boundaries are positions where the byte-level BPE pre-tokenizer always splits, regardless of
context. A text's token ids are therefore the concatenated token ids of its words.
"""

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statefold.llm.workers import byte_slices

_LETTERS = string.ascii_letters.encode()
# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_STARTS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_SPACE_BEFORE_WORD = re.compile(b" [^%s]" % _SPACE_STARTS)
_SEGMENT_BYTES = 256 * 1024


def encode_by_word(
    texts: pa.Array, *encoders: Callable[[pa.Array], pa.Array]
) -> list[pa.Array]:
    """Apply each encoder to the distinct words and return the texts' token ids per encoder.

    Texts, words and ids are all binary arrays. Long texts are split into segments first, so working
    memory does not grow with text length.
    """
    segments = pa.array(
        [[*_iter_segments(text)] for text in texts.to_pylist()], pa.list_(pa.binary())
    )
    encoded = []
    for chunk in byte_slices(segments.values):
        words, offsets = _split_words(chunk)
        encoded.append(
            [
                concat_binary_ranges(
                    encode(words.dictionary).take(words.indices), offsets
                )
                for encode in encoders
            ]
        )
    return [
        concat_binary_ranges(pa.concat_arrays(ids), segments.offsets)
        for ids in zip(*encoded, strict=True)
    ]


def word_bounds(data: bytes) -> np.ndarray:
    """Return a mask of context-independent word boundaries over offsets 0 to ``len(data)``.

    A boundary falls before the last space preceding a word, and between an ASCII letter and a
    following ASCII non-letter.
    """
    byte_values = np.frombuffer(data, np.uint8)
    is_letter = _byte_membership_mask(data, _LETTERS)
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 128)
    is_boundary[:-2] |= (byte_values[:-1] == ord(" ")) & ~_byte_membership_mask(
        data, _SPACE_STARTS
    )[1:]
    return is_boundary


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate binary values and return the buffer with the offsets that delimit them."""
    offsets = np.cumulative_sum(
        pc.binary_length(values), dtype=np.int32, include_initial=True
    )
    return b"".join(values.to_pylist()), offsets


def concat_binary_ranges(values: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the binary ``values`` between each pair of consecutive ``offsets``."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), b"")


def _iter_segments(text: bytes) -> Iterator[bytes]:
    start = 0
    while boundary := _SPACE_BEFORE_WORD.search(text, start + _SEGMENT_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, dictionary-encoded, and the word offsets delimiting each text."""
    data, text_offsets = flatten_binary(texts)
    is_boundary = word_bounds(data)
    # A text's trailing space must not be treated as a prefix of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), word_offsets.searchsorted(text_offsets)


def _byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )
