"""Tests for exact deduplication against a reference that groups by the full text."""

from itertools import product

import pytest

from statefold.llm import groups
from statefold.llm.columns import encode_utf8
from statefold.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from statefold.llm.groups import document_key, select_retained_documents
from statefold.llm.queries import (
    GROUP_EXACT_COPIES_SQL,
    group_exact_duplicates,
    read_table,
)
from tests.compare import assert_same, physical_plan, measure_shuffle_bytes, to_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    store,
    with_clashing_columns,
)
from tests.samples import frame


def test_generated_documents_match_reference_sql(spark, corpus_dir):
    expected = run_sql(GROUP_EXACT_COPIES_SQL, corpus_dir, "documents")
    assert_same(group_exact_duplicates(spark, corpus_dir), expected)


def test_edge_case_documents_match_reference_sql(large_scale_spark, tmp_path):
    long_text = "é long text " * 200_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        long_text + "a",
        long_text + "b",
        long_text + "a",
        *["hot"] * 50,
        "HOT",
    ]
    rows = [
        *enumerate(texts),
        (4, "x"),
        (4, "own"),
        (16, long_text + "a"),
        (None, "x"),
        (None, "alone"),
    ]
    rows += [(99, "twice")] * 2
    docs_df = with_clashing_columns(frame(large_scale_spark, rows, DOCUMENT_SCHEMA))
    data_dir = store(tmp_path, documents=docs_df)
    expected = run_sql(GROUP_EXACT_COPIES_SQL, data_dir, "documents")
    assert_same(group_exact_duplicates(large_scale_spark, data_dir), expected)


@pytest.mark.parametrize("chunk_bytes", [3, 1024])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    polynomial = PolynomialHash(chunk_bytes=chunk_bytes)
    encoded_df = (
        documents(spark, EDGE_CASE_TEXTS)
        .select("doc_id", encode_utf8("text"))
        .toDF("key", "data")
    )
    fingerprints_df = compute_fingerprints(encoded_df, polynomial).select(
        "key", "fingerprint.value"
    )
    assert dict(to_tuples(fingerprints_df)) == {
        key: sum(
            byte * polynomial.base**i for i, byte in enumerate((text or "").encode())
        )
        % polynomial.prime
        for key, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = ["".join(letters) for letters in product("ac", repeat=4)] * 2 + ["eeee"]
    actual_df = find_exact_duplicates(
        documents(spark, texts), polynomial=PolynomialHash(prime=2, chunk_bytes=2)
    )
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    assert sorted(to_tuples(actual_df)) == [
        (
            doc_id,
            max_id_by_text[text],
            texts.count(text),
            doc_id == max_id_by_text[text],
        )
        for doc_id, text in enumerate(texts)
    ]


def test_dedup_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, "c"),
        (4, None),
        (0, ""),
    ]
    docs_df = with_clashing_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    expected_df = frame(
        spark, [(2, "a"), (3, "b"), (None, "c"), (4, None)], DOCUMENT_SCHEMA
    )
    assert_same(drop_exact_duplicates(docs_df), with_clashing_columns(expected_df))


def test_dropping_rows_limits_shuffle_count_and_size(large_scale_spark, corpus_dir):
    docs_df = read_table(large_scale_spark, corpus_dir, "documents")
    key = document_key("doc_id", "text")
    keep_flags_df = docs_df.select(
        key.alias("key"), (docs_df.doc_id % 20 > 0).alias("kept")
    )
    retained_df = select_retained_documents(docs_df, key, keep_flags_df)
    assert physical_plan(retained_df).count("Exchange hashpartitioning(") == 2
    assert (
        measure_shuffle_bytes(retained_df)
        < measure_shuffle_bytes(docs_df.repartition("doc_id")) / 4
    )
    assert_same(retained_df, docs_df.where("doc_id % 20 > 0"))


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(groups, "_SCREEN_WORDS", 1)
    texts = [f"text {i % 400}" for i in range(700)]
    deduplicated_df = drop_exact_duplicates(documents(spark, texts))
    assert sorted(to_tuples(deduplicated_df.select("doc_id"))) == [
        (doc_id,) for doc_id in range(300, 700)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
