"""Tests for SimHash against a bit-by-bit reference and brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from statefold.llm.queries import group_near_duplicates
from statefold.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    simhash,
    simhash_groups,
)
from tests.compare import assert_same, to_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    label_connected_components,
    generate_prose,
    store,
    with_clashing_columns,
)
from tests.samples import frame


def reference_simhash(text: str | None, width: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_brute_force(spark, tmp_path):
    rng = Random(2)
    originals = [generate_prose(rng, 400) for _ in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals * 2,
        *[text + generate_prose(rng, 2) for text in originals * 12],
    ]
    fingerprints = list(map(reference_simhash, texts))
    component_ids = label_connected_components(
        np.array(
            [[(a ^ b).bit_count() <= 2 for a in fingerprints] for b in fingerprints]
        )
    )
    assert len(set(component_ids)) < len(set(fingerprints))

    data_dir = store(tmp_path, documents=with_clashing_columns(documents(spark, texts)))
    assert sorted(to_tuples(group_near_duplicates(spark, data_dir))) == [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_long_texts_are_not_truncated(spark, width):
    rng = Random(3)
    texts = [generate_prose(rng, 60).replace(" ", " " * 70_000), "a" * 2_000_000 + " B"]
    actual_df = documents(spark, texts).select("doc_id", simhash("text", width))
    expected = [reference_simhash(text, width) for text in texts]
    assert [value % 2**64 for _, value in sorted(to_tuples(actual_df))] == expected


@pytest.mark.parametrize(
    ("session", "distance"), [("spark", 3), ("large_scale_spark", 2)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(request, session, distance):
    rng = Random(4)
    bit_flips = [
        rng.sample([0, 63, *range(5, 30)], rng.randint(0, 5)) for _ in range(400)
    ]
    fingerprints = {sum(1 << bit for bit in bits) - 2**63 for bits in bit_flips}
    fingerprints_df = frame(
        request.getfixturevalue(session), zip(fingerprints), "fingerprint long"
    )
    pairs = combinations(sorted(fingerprints), 2)
    assert set(
        to_tuples(find_hamming_pairs(fingerprints_df, distance, bucket_limit=64))
    ) == {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}


def test_dedup_keeps_one_full_row_per_group(spark):
    retained_rows = [
        (1, "a b c d"),
        (3, None),
        (None, "e f g"),
        (None, "h i j"),
        (1, "k l m"),
    ]
    duplicate_rows = [(1, "a b c d"), (2, "A  b c\nd"), (None, "a b c d"), (4, " ")]
    docs_df = with_clashing_columns(
        frame(spark, retained_rows + duplicate_rows, DOCUMENT_SCHEMA)
    )
    assert_same(
        drop_near_duplicates(docs_df),
        with_clashing_columns(frame(spark, retained_rows, DOCUMENT_SCHEMA)),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
