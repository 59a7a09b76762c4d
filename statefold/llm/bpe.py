"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
bytes. Each prefix of a pre-tokenised piece therefore has exactly one valid last token: the one
compatible with the last token of the preceding prefix. A *prefix table* stores that token for every
byte of a text, and token ids are recovered by backtracking through it. Entries do not depend on
later bytes of their piece, so appending adds entries, and an edit only invalidates entries from
the edit position to the end of the word.

Corpus encoding uses the same property: the distinct words in a batch are encoded in sorted order,
so each word reuses the entries for the prefix it shares with the previous word.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from statefold.llm.columns import encode_utf8
from statefold.llm.vocabulary import (
    ID_BYTES,
    ID_TYPE,
    Ranks,
    serialise_ids,
    split_pieces,
)
from statefold.llm.words import (
    encode_by_word,
    flatten_binary,
    concat_binary_ranges,
    word_bounds,
)
from statefold.llm.workers import decode_utf8, batched_udf, binary_array_udf

_PAIR_CACHE_SIZE = 2**19


class ByteBpe:
    """Column functions for tiktoken-compatible encoding, without special tokens.

    Token ids and prefix tables use the binary format from :mod:`statefold.llm.vocabulary`. Null
    text is treated as empty and yields no ids, and long texts are not truncated. Each result
    depends only on the row's text, so duplicate rows, empty input and other columns have no effect.
    """

    def __init__(self, spark: SparkSession, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._coder = spark.sparkContext.broadcast(PrefixCoder(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        return binary_array_udf(self._bound(PrefixCoder.encode), "binary")(
            encode_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, treating null as empty. An unknown id fails the job."""
        return binary_array_udf(self._bound(PrefixCoder.decode), "binary")(
            _coalesce_binary(ids)
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning its ``ids`` and ``decoded`` bytes."""
        round_trip_fn = self._bound(PrefixCoder.round_trip)
        return binary_array_udf(round_trip_fn, "ids binary, decoded binary")(
            encode_utf8(text)
        )

    def prefix_table(self, text: Column | str) -> Column:
        """Compute the last token of each byte prefix, to store for incremental re-encoding."""
        return self.revise(lit(""), lit(b""), text)

    def revise(
        self, text: Column | str, table: Column | str, new_text: Column | str
    ) -> Column:
        """Update the prefix table of ``text`` for ``new_text``, recomputing only near the edit."""
        revise_udf = batched_udf(self._bound(PrefixCoder.revise), "binary")
        return revise_udf(
            encode_utf8(text), _coalesce_binary(table), encode_utf8(new_text)
        )

    def ids_of(self, table: Column | str) -> Column:
        """Recover a text's token ids from its prefix table."""
        return batched_udf(self._bound(PrefixCoder.ids_of), "binary")(
            _coalesce_binary(table)
        )

    def _bound(self, method: Callable) -> Callable:
        broadcast_coder = self._coder
        return lambda *args: method(broadcast_coder.value, *args)


class PrefixCoder:
    """Executor-side implementation of :class:`ByteBpe`."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}

    def encode(self, texts: pa.Array) -> pa.Array:
        return encode_by_word(texts, self._encode_words)[0]

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(ids)
        tokens = self._tokens.take(np.frombuffer(data, ID_TYPE))
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary.")
        return concat_binary_ranges(tokens, offsets // ID_BYTES)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def ids_of(self, table: bytes) -> bytes:
        return self._read_back(np.frombuffer(table, ID_TYPE))

    def revise(self, old: bytes, old_table: bytes, new: bytes) -> bytes:
        old, new = decode_utf8(old).encode(), decode_utf8(new).encode()
        old_entries = np.frombuffer(old_table, ID_TYPE)
        if len(old_entries) != len(old):
            raise ValueError("The prefix table is not that of the text.")
        prefix_len = _common_prefix_length(old, new)
        suffix = new[
            len(new)
            - _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1]) :
        ]
        start = np.flatnonzero(word_bounds(new[:prefix_len])).max(initial=0)
        tail_len = len(suffix) - np.flatnonzero(word_bounds(suffix)).min(
            initial=len(suffix)
        )

        # Pieces with an unchanged start offset reuse entries before the edit and their last byte.
        old_ends = {
            pos: pos + len(piece)
            for pos, piece in _iter_pieces(old, start, len(old) - tail_len)
        }
        entries = []
        for pos, piece in _iter_pieces(new, start, len(new) - tail_len):
            reuse_end = min(prefix_len, old_ends.get(pos, pos), pos + len(piece)) - 1
            entries += self.extend(
                old_entries[pos : max(pos, reuse_end)].tolist(), piece
            )
            entries[-1] = self._ranks.get(piece, entries[-1])
        return (
            old_entries[:start].tobytes()
            + serialise_ids(entries)
            + old_entries[len(old) - tail_len :].tobytes()
        )

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a partial prefix table in place to cover all of ``piece``."""
        get_rank = self._ranks.get
        is_valid_pair = self._may_follow
        for end in range(len(table) + 1, len(piece) + 1):
            start = end - 1
            token = get_rank(piece[start:end])
            while token is None or not is_valid_pair(
                table[start - 1] if start else None, token
            ):
                start -= 1
                token = get_rank(piece[start:end])
            table.append(token)
        return table

    def _encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        sorted_ids = pa.array(
            self._word_ids(words.take(order).to_pylist()), pa.binary()
        )
        return sorted_ids.take(pc.sort_indices(order))

    def _word_ids(self, words: Iterable[bytes]) -> Iterator[bytes]:
        previous_piece, table = b"", []
        for word in words:
            ids = []
            for piece in map(str.encode, split_pieces(decode_utf8(word))):
                # Emit an in-vocabulary piece as one token, even if no merge sequence produces it.
                if piece in self._ranks:
                    ids.append(serialise_ids([self._ranks[piece]]))
                else:
                    del table[_common_prefix_length(previous_piece, piece) :]
                    ids.append(self._read_back(self.extend(table, piece)))
                    previous_piece = piece
            yield b"".join(ids)

    def _read_back(self, table: Sequence[int]) -> bytes:
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._bytes_of[ids[-1]])
        return serialise_ids(ids[::-1])

    def _is_valid_pair(self, first: int | None, second: int) -> bool:
        """Check whether merging two tokens' bytes, lowest rank first, reproduces those tokens."""
        data = self._bytes_of.get(first, b"") + self._bytes_of[second]
        boundary = len(data) - len(self._bytes_of[second])
        offsets = list(range(len(data) + 1))
        while boundary in offsets:
            ranks = [
                self._ranks.get(data[a:b], inf)
                for a, b in zip(offsets, offsets[2:], strict=False)
            ]
            min_rank = min(ranks, default=inf)
            if min_rank == inf:
                return set(offsets) == {0, boundary, len(data)}
            del offsets[ranks.index(min_rank) + 1]
        return False

    @cached_property
    def _may_follow(self) -> Callable[[int | None, int], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self._is_valid_pair)

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._bytes_of.get, range(max(self._bytes_of) + 1)), pa.binary()
        )


def _iter_pieces(data: bytes, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(byte offset, piece)`` for each piece between two word boundaries."""
    for piece in map(str.encode, split_pieces(data[start:end].decode())):
        yield start, piece
        start += len(piece)


def _common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _coalesce_binary(data: Column | str) -> Column:
    return coalesce(data, lit(b""))
