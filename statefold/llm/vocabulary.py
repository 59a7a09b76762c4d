"""Byte-level BPE vocabularies and fast encoding of full texts into token ids.

Throughout this package, token ids are packed as little-endian unsigned 32-bit integers. Training
code memory-maps this format, and Spark can slice, concatenate and hash it without decoding.
"""

import base64
import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from statefold.llm.columns import encode_utf8
from statefold.llm.words import encode_by_word
from statefold.llm.workers import decode_utf8, batched_udf, binary_array_udf

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Byte-level BPE pre-tokenizer pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Python's regex engines use different Unicode versions from the tokenizer libraries.
_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")
# Words of at least this size use the full-text encoding path.
_LONG_WORD_BYTES = 100_000

type Ranks = dict[bytes, int]


def read_ranks(name: str, folder: str | Path | None = None) -> Ranks:
    """Read token ranks from a ``.tiktoken`` or tokenizers ``.json`` file, excluding special tokens.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. Executors do not need access
    to it.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    if path.suffix == ".json":
        return _read_tokenizer_ranks(path)
    lines = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_pieces(text: str) -> list[str]:
    """Split a text into ``SPLIT_PATTERN`` matches, which concatenate to the original text."""
    if text.isascii() and text.removeprefix(" ").isalpha():
        return [text]
    return [piece for piece, _ in _SPLITTER.pre_tokenize_str(text)]


def serialise_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


def token_ids(text: Column | str, ranks: Ranks) -> Column:
    """Encode a full text as token ids, treating null as empty and special tokens as plain text."""
    encoder = SparkSession.active().sparkContext.broadcast(_Encoder(ranks))
    return batched_udf(lambda data: encoder.value.encode(data), "binary")(
        encode_utf8(text)
    )


def token_counts(text: Column | str, vocabularies: list[Ranks]) -> Column:
    """Return an array with the number of ids :func:`token_ids` produces for each vocabulary.

    Each batch is split into words once for all vocabularies, trading memory for speed.
    """
    encoders = SparkSession.active().sparkContext.broadcast(
        list(map(_Encoder, vocabularies))
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        encoded = encode_by_word(
            texts, *[encoder.encode_words for encoder in encoders.value]
        )
        byte_lengths = np.column_stack([pc.binary_length(ids) for ids in encoded])
        return pa.array((byte_lengths // ID_BYTES).tolist(), pa.list_(pa.int64()))

    return binary_array_udf(count_batch_tokens, "array<long>")(encode_utf8(text))


class _Encoder:
    """A BPE encoder that is broadcast as ranks and compiled lazily, once per Python worker."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks

    def encode(self, data: bytes) -> bytes:
        text = decode_utf8(data)
        try:
            return self._ids(self._of_texts, text)
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million spaces.
            return b"".join(
                self._ids(self._of_pieces, piece) for piece in split_pieces(text)
            )

    def encode_words(self, words: pa.Array) -> pa.Array:
        encode_ordinary = self._of_texts.encode_ordinary

        def encode_word(word: bytes) -> bytes:
            is_long = len(word) >= _LONG_WORD_BYTES
            return (
                self.encode(word)
                if is_long
                else serialise_ids(encode_ordinary(decode_utf8(word)))
            )

        return pa.array(map(encode_word, words.to_pylist()), pa.binary())

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> bytes:
        return (
            encoding.encode_to_numpy(text, disallowed_special=())
            .astype(ID_TYPE)
            .tobytes()
        )

    @cached_property
    def _of_texts(self) -> tiktoken.Encoding:
        return self._compile(SPLIT_PATTERN)

    @cached_property
    def _of_pieces(self) -> tiktoken.Encoding:
        return self._compile("(?s).+")

    def _compile(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def _read_tokenizer_ranks(path: Path) -> Ranks:
    """Convert the tokenizer at ``path`` to ranks that encode identically, or raise ``ValueError``.

    The conversion is exact if ids follow merge order and each token's bytes merge into that token.
    """
    config = json.loads(path.read_bytes())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    special_tokens = {token["content"] for token in added_tokens if token["special"]}
    vocab = {
        token: token_id
        for token, token_id in dict(model["vocab"]).items()
        if token not in special_tokens
    }
    merge_ids = [
        vocab.get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", [])
    ]
    tokenize = Tokenizer.from_file(str(path)).model.tokenize
    if not (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and len(special_tokens) == len(added_tokens)
        and merge_ids == sorted(merge_ids)
        and all(len(tokenize(token)) == 1 for token in vocab)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The file stores printable bytes as is and remaps the rest to characters starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, start=256))
    return {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
