"""Tests for incremental token totals against a full recomputation over the current documents."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from statefold.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tests.compare import to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.samples import frame

TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer_version string, tokens long, bytes long"
)
SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture
def rollup(spark, tmp_path) -> TokenRollup:
    return TokenRollup(spark, str(tmp_path / "totals"))


def make_web_counts(spark, *token_counts: int | None):
    return frame(
        spark,
        [("web", "en", "v1", count, count) for count in token_counts],
        TOKEN_COUNT_SCHEMA,
    )


def test_totals_reflect_inserts_updates_and_deletes(
    spark, rollup, ranks, library_encoding
):
    def make_counts_df(rows: list[tuple]):
        docs_df = with_clashing_columns(
            frame(spark, rows, "source string, lang string, text string")
        )
        return count_tokens(docs_df, {"bpe": ranks, "bytes": SINGLE_BYTE_VOCAB})

    def recompute_totals(rows: list[tuple]) -> set[tuple]:
        encoders = {"bpe": library_encoding.encode_ordinary, "bytes": str.encode}
        doc_counts = Counter()
        token_counts = Counter()
        byte_counts = Counter()
        for source, lang, text in rows:
            for version, encode in encoders.items():
                doc_counts[source, lang, version] += 1
                token_counts[source, lang, version] += len(encode(text or ""))
                byte_counts[source, lang, version] += len((text or "").encode())
        return {
            (*key, doc_counts[key], token_counts[key], byte_counts[key])
            for key in doc_counts
        }

    unchanged = [("web", None, text) for text in EDGE_CASE_TEXTS * 2] + [
        (None, "en", "long " * 200_000)
    ]
    before_update = [("web", None, "a draft")]
    after_update = [("web", "en", "its final text")]
    deleted = [("mirror", "de", "ein Text"), ("web", None, "x")]
    batches = [
        (
            insert_deltas(make_counts_df(unchanged + before_update + deleted)),
            unchanged + before_update + deleted,
        ),
        (
            update_deltas(make_counts_df(before_update), make_counts_df(after_update)),
            unchanged + after_update + deleted,
        ),
        (delete_deltas(make_counts_df(deleted)), unchanged + after_update),
        (insert_deltas(make_counts_df([])), unchanged + after_update),
    ]
    for batch_id, (deltas_df, current_rows) in enumerate(batches):
        assert rollup.commit(deltas_df, batch_id)
        assert set(to_tuples(rollup.totals())) == recompute_totals(current_rows)


def test_commit_is_idempotent(spark, rollup):
    deltas_df = insert_deltas(make_web_counts(spark, 5, None))
    applied = [rollup.commit(deltas_df, batch_id) for batch_id in (0, 0, 1, 0, 1)]
    assert applied == [True, False, True, False, False]
    assert to_tuples(rollup.totals()) == [("web", "en", "v1", 4, 10, 10)]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, rollup):
    rollup.commit(insert_deltas(make_web_counts(spark, 5, 7)), 0)
    with pytest.raises(SparkRuntimeException, match="never inserted"):
        rollup.commit(delete_deltas(make_web_counts(spark, 13)), 1)
    assert rollup.last_batch() == 0
    assert rollup.commit(delete_deltas(make_web_counts(spark, 7)), 1)
    assert to_tuples(rollup.totals()) == [("web", "en", "v1", 1, 5, 5)]


def test_rejects_out_of_order_batch(spark, rollup):
    with pytest.raises(ValueError, match="Batch 0 has not been committed"):
        rollup.commit(insert_deltas(make_web_counts(spark, 5)), 1)


def test_new_and_empty_rollups_have_no_totals(spark, rollup):
    assert rollup.totals().collect() == []
    assert rollup.commit(insert_deltas(make_web_counts(spark)), 0)
    assert rollup.totals().collect() == []
