"""Tests for sequence packing against a chunk-by-chunk packer and the reference tokenizer."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statefold.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    shortest_pack_first,
)
from statefold.llm.queries import PACKING_VOCABULARY, SEQUENCE_TOKENS, pack_documents
from statefold.llm.vocabulary import read_ranks, token_ids
from tests.compare import index_by_key, to_records, to_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_prose,
    with_clashing_columns,
)
from tests.samples import frame

PIECE_SCHEMA = "doc_id long, start long, length long"


@pytest.fixture(scope="module")
def packing_ranks() -> dict[bytes, int]:
    return read_ranks(PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks: list[dict], capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its chunks are contiguous and fit the capacity."""
    lengths_by_id = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths_by_id[chunk["sequence_id"]]
        lengths_by_id[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(lengths_by_id) == list(range(len(lengths_by_id)))
        and max(lengths_by_id.values()) <= capacity
    )
    return [lengths_by_id[sequence_id] for sequence_id in sorted(lengths_by_id)]


@given(st.lists(st.integers(1, 16), max_size=80))
def test_plan_matches_naive_shortest_pack_first(lengths):
    packs: list[tuple[int, ...]] = []
    for length in sorted(lengths, reverse=True):
        packs.sort(key=lambda pack: (sum(pack), pack))
        has_capacity = packs and sum(packs[0]) + length <= 16
        packs.append((*packs.pop(0), length) if has_capacity else (length,))
    patterns = shortest_pack_first(Counter(lengths), 16)
    assert sorted(p.lengths for p in patterns for _ in range(p.sequences)) == sorted(
        packs
    )


def test_plan_size_is_bounded_for_a_trillion_chunks():
    rng = Random(10)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(shortest_pack_first(histogram, 1024)) <= 3 * 1024


def test_generated_documents_pack_losslessly_with_high_utilization(
    spark, corpus_dir, library_ids
):
    chunks = to_records(pack_documents(spark, corpus_dir))
    expected = []
    for document in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = np.array([*library_ids(document["text"]), 0], "<u4")
        for start in range(0, len(ids), SEQUENCE_TOKENS):
            chunk_tokens = ids[start : start + SEQUENCE_TOKENS]
            expected.append(
                (
                    document["doc_id"],
                    start,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                    len(ids),
                )
            )
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(expected)
    assert np.mean(sequence_lengths(chunks, SEQUENCE_TOKENS)) > 0.97 * SEQUENCE_TOKENS


def test_edge_case_documents_round_trip_through_sequences(
    any_spark, packing_ranks, library_ids
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(Random(11), 3000), *["a hot text"] * 300]
        )
    ]
    rows += [rows[5], (None, "no id"), (4, "a repeated id")]
    docs_df = with_clashing_columns(frame(any_spark, rows, DOCUMENT_SCHEMA))
    packed_df = pack_chunks(
        with_clashing_columns(chunk_documents(docs_df, packing_ranks, 24, end_id=0)), 24
    )

    chunks = to_records(packed_df)
    sequences = index_by_key(assemble_sequences(packed_df, 24, pad_id=7), "sequence_id")
    for sequence_id, length in enumerate(sequence_lengths(chunks, 24)):
        padding = [] if length.bit_count() == 1 else [7] * (24 - length)
        assert unpack_token_ids(sequences[sequence_id]["ids"])[length:] == padding
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for chunk in chunks:
        ids = unpack_token_ids(sequences[chunk["sequence_id"]]["ids"])[
            chunk["offset"] :
        ][: chunk["length"]]
        actual[chunk["doc_id"]].update(enumerate(ids, chunk["start"]))
    for doc_id, text in rows:
        expected[doc_id].update(enumerate([*library_ids(text), 0]))
    assert actual == expected


def test_encodes_a_million_consecutive_spaces(spark, packing_ranks, library_ids):
    text = "a" + " " * 1_100_000 + "b\n"
    [(ids,)] = to_tuples(
        documents(spark, [text]).select(token_ids("text", packing_ranks))
    )
    assert unpack_token_ids(ids) == library_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks("word_bpe_49k.json")


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_chunks(frame(spark, [(1, 0, 8), (2, 0, length)], PIECE_SCHEMA), 8)


def test_empty_input_returns_no_sequences(spark, packing_ranks):
    chunks_df = chunk_documents(documents(spark, []), packing_ranks, 8, end_id=0)
    assert assemble_sequences(pack_chunks(chunks_df, 8), 8, pad_id=0).collect() == []
