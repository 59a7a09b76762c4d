"""SimHash near-duplicate detection (Charikar, 2002) with pigeonhole blocking (Manku et al., 2007).

Two fingerprints within Hamming distance k match on at least one of any k + 1 disjoint bit blocks.
Distinct fingerprints are therefore assigned to one bucket per block and compared only within a
bucket. Oversized buckets are split recursively by applying the same principle to the bits that
vary among their members. This keeps buckets small for any corpus without missing a matching pair.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
)
from xxhash import xxh64_intdigest

from statefold.functions.values import build_struct
from statefold.llm.columns import let, encode_utf8
from statefold.llm.groups import (
    document_key,
    select_retained_documents,
    with_component_id,
)
from statefold.llm.workers import batched_udf
from statefold.operators.joins import lookup_join
from statefold.staging import stage

_BITS = 64
_SEED = 42
_BUCKET_KEYS = ["mask", "bits"]
_SEGMENT_BYTES = 1024**2
_SPACE = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    The text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has a fingerprint of zero.
    """
    return batched_udf(partial(_fingerprint, width=shingle_words), "long")(
        encode_utf8(text)
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 256
) -> DataFrame:
    """Find pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    The result may contain duplicate pairs. ``bucket_limit`` only controls when a bucket is split.
    """
    if not 1 <= 2**max_distance <= bucket_limit:
        raise ValueError("bucket_limit must be at least 2 ** max_distance.")
    num_blocks = max_distance + 1
    masks = [
        _as_long(np.arange(_BITS) % num_blocks == block) for block in range(num_blocks)
    ]
    entries = _assign_buckets(
        fingerprints.withColumn("masks", lit(masks).cast("array<long>"))
    )
    finalised = []
    while (
        oversized := stage(_find_oversized_buckets(entries, bucket_limit, num_blocks))
    ).row_count:
        joined = stage(
            lookup_join(
                entries,
                oversized,
                _BUCKET_KEYS,
                salt_by=["fingerprint"],
                counts=oversized.frame,
            )
        ).frame
        finalised.append(joined.where("count IS NULL").select(entries.columns))
        entries = _assign_buckets(joined.where("count IS NOT NULL")).distinct()

    bucketed = reduce(DataFrame.union, finalised, entries)
    a, b = (bucketed.withColumnRenamed("fingerprint", side) for side in "ab")
    within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return (
        a.join(b.hint("merge"), _BUCKET_KEYS)
        .where("a < b")
        .where(within_distance)
        .select("a", "b")
    )


def simhash_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are connected components. Two documents are linked if their fingerprints, computed on
    the untruncated text, differ in at most ``max_distance`` bits, so all null and blank texts share
    a group. Duplicate rows get the same result, and a group with only null ids has a null
    ``component_id``. Other columns are ignored regardless of name. Empty input gives empty output.
    """
    fingerprint = simhash(text_column, shingle_words)
    members = stage(
        documents.select(col(id_column).alias("id"), fingerprint.alias("node"))
    )
    distinct = stage(members.frame.select(col("node").alias("fingerprint")).distinct())
    grouped = with_component_id(
        members.frame, find_hamming_pairs(distinct.frame, max_distance)
    )
    for staged in (members, distinct):
        staged.release()
    return grouped.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) per :func:`simhash_groups` group."""
    key = document_key(id_column, text_column)
    sort_key = build_struct(lacks_id=col(id_column).isNull(), key=key)
    keyed = documents.select(sort_key.alias("doc_id"), col(text_column).alias("text"))
    groups = simhash_groups(
        keyed, shingle_words=shingle_words, max_distance=max_distance
    )
    keep_flags = groups.selectExpr("doc_id.key", "doc_id = component_id AS kept")
    return select_retained_documents(documents, key, keep_flags)


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    """Assign each fingerprint to one bucket per mask in ``masks``."""
    exploded = fingerprints.select("fingerprint", explode("masks").alias("mask"))
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _find_oversized_buckets(
    entries: DataFrame, limit: int, num_blocks: int
) -> DataFrame:
    """Find buckets with more than ``limit`` fingerprints and the ``masks`` that split them."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    return (
        entries.groupBy(*_BUCKET_KEYS)
        .agg(count("*").alias("count"), varying_mask.alias("varying"))
        .where(col("count") > limit)
        .select(
            *_BUCKET_KEYS,
            "count",
            _build_block_masks(col("varying"), num_blocks).alias("masks"),
        )
    )


def _build_block_masks(varying_mask: Column, num_blocks: int) -> Column:
    """Assign varying bits to blocks round-robin. Each mask also includes all constant bits."""

    def build_mask(bits: Column, block: int) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % num_blocks == block)
        return aggregate(
            block_bits, bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    single_bits = expr(
        f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))"
    )
    varying_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)
    return let(
        varying_bits,
        lambda bits: array(*[build_mask(bits, block) for block in range(num_blocks)]),
    )


def _fingerprint(text: bytes, width: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    for shingles in _shingles(text, width):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.int32)
        )
        shingle_count += len(hashes)
    return _as_long(2 * bit_counts > shingle_count)


def _as_long(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits), signed=True)


def _shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles one segment at a time to limit memory use on long texts."""
    words, start, word_count = [], 0, 0
    while start < len(text):
        space_match = _SPACE.search(text, start + _SEGMENT_BYTES)
        end = space_match.end() if space_match else len(text)
        new_words = text[start:end].lower().split()
        words = words[max(0, len(words) - width + 1) :] + new_words
        start = end
        word_count = word_count + len(new_words)
        yield map(
            b" ".join, zip(*[words[offset:] for offset in range(width)], strict=False)
        )
    if 0 < word_count < width:
        yield iter([b" ".join(words)])
