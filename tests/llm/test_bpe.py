"""Test prefix-table BPE against tiktoken, and incremental updates against full re-encoding."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit

from statefold.llm.bpe import ByteBpe, PrefixCoder
from statefold.llm.queries import encode_documents
from statefold.llm.vocabulary import SPLIT_PATTERN
from tests.compare import to_records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_prose,
    store,
    with_clashing_columns,
)

TEXTS = st.text(" \n\t\xa0\u2003\x1c'strelv1!é°中😀", max_size=25) | st.text(
    max_size=25
)


@pytest.fixture(scope="module")
def coder(ranks) -> PrefixCoder:
    return PrefixCoder(ranks)


def test_encode_documents_matches_tiktoken(
    spark, corpus_dir, tmp_path, library_encoding
):
    corpus_texts = pq.read_table(f"{corpus_dir}/documents.parquet")["text"].to_pylist()
    long_texts = [generate_prose(Random(8), 120_000), "ab" * 50_000, " " * 20_000 + "x"]
    texts = [*EDGE_CASE_TEXTS * 2, *long_texts, *corpus_texts]
    data_dir = store(tmp_path, documents=with_clashing_columns(documents(spark, texts)))

    def compute_expected(text: str) -> tuple[int, str, str]:
        ids = np.array(library_encoding.encode_ordinary(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    assert sorted(to_tuples(encode_documents(spark, data_dir))) == [
        (doc_id, *compute_expected(text or "")) for doc_id, text in enumerate(texts)
    ]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(coder, library_encoding, texts):
    rows = coder.round_trip(pa.array(texts, pa.binary())).to_pylist()
    assert [unpack_token_ids(row["ids"]) for row in rows] == [
        *map(library_encoding.encode_ordinary, texts)
    ]
    assert [row["decoded"].decode() for row in rows] == texts


def test_trailing_spaces_merge_regardless_of_next_text():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"  ": 256}
    ids = PrefixCoder(ranks).encode(pa.array([b"a  ", b"b", b"", b"  ", b"", b"c"]))
    assert [*map(unpack_token_ids, ids.to_pylist())] == [
        [97, 256],
        [98],
        [],
        [256],
        [],
        [99],
    ]


@settings(max_examples=150, deadline=None)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    text=st.text("abc ", max_size=40),
    appended=st.text("abc", max_size=4),
)
def test_handles_arbitrary_rank_order_and_unreachable_tokens(tokens, text, appended):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    prefix_coder = PrefixCoder(ranks)
    for prefix in (text, *tokens[:3]):
        [ids] = prefix_coder.encode(pa.array([prefix], pa.binary())).to_pylist()
        assert unpack_token_ids(ids) == reference.encode_ordinary(prefix)
        table = prefix_coder.revise(b"", b"", prefix.encode())
        updated_table = prefix_coder.revise(
            prefix.encode(), table, (prefix + appended).encode()
        )
        assert unpack_token_ids(
            prefix_coder.ids_of(updated_table)
        ) == reference.encode_ordinary(prefix + appended)


@settings(max_examples=500, deadline=None)
@given(head=TEXTS, removed=TEXTS, added=TEXTS, tail=TEXTS)
def test_incremental_update_matches_full_rebuild(
    coder, library_encoding, head, removed, added, tail
):
    old = (head + removed + tail).encode()
    new = (head + added + tail).encode()
    updated_table = coder.revise(old, coder.revise(b"", b"", old), new)
    assert updated_table == coder.revise(b"", b"", new)
    assert unpack_token_ids(
        coder.ids_of(updated_table)
    ) == library_encoding.encode_ordinary(new.decode())


def test_recomputes_only_entries_near_edit(coder, monkeypatch):
    text = (generate_prose(Random(9), 2000) + "ab" * 500).encode()
    table = coder.revise(b"", b"", text)
    original_extend = coder.extend
    computed_counts = []

    def counting_extend(entries: list[int], piece: bytes) -> list[int]:
        computed_counts.append(len(piece) - len(entries))
        return original_extend(entries, piece)

    monkeypatch.setattr(coder, "extend", counting_extend)
    coder.revise(text, table, text + b"cd")
    assert sum(computed_counts) == 3
    coder.revise(text, table, text[:5000] + b"edit" + text[5003:])
    assert sum(computed_counts) < 30


def test_column_functions_append_and_decode(spark, ranks):
    bpe = ByteBpe(spark, ranks)
    extended_text = concat_ws("", "text", lit("s more"))
    df = documents(spark, EDGE_CASE_TEXTS).withColumn("table", bpe.prefix_table("text"))
    ids = bpe.ids_of(bpe.revise("text", "table", extended_text))
    result_df = df.select(
        extended_text.alias("text"),
        ids.alias("ids"),
        bpe.encode(extended_text).alias("fresh"),
    )
    for row in to_records(result_df.withColumn("decoded", bpe.decode("ids"))):
        assert (row["ids"], row["decoded"]) == (row["fresh"], row["text"].encode())


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe(spark, {b"a": 0})


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        encode_documents(
            spark, store(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )
