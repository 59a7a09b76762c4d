"""Exact deduplication using polynomial fingerprints with byte-level verification.

A text's fingerprint is its length and the polynomial ``sum(byte[i] * base**i) mod prime`` (Karp
and Rabin, 1987). Since ``H(a + b) = H(a) + base**len(a) * H(b)``, the chunks of a large document
are hashed in parallel and their shifted hashes are summed. Fingerprints only identify candidates:
a document is a duplicate only if all of its chunks match those of the canonical document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from statefold.llm.columns import byte_chunks, encode_utf8
from statefold.llm.groups import (
    document_key,
    select_retained_documents,
    split_by_bloom_filter,
)
from statefold.llm.workers import batched_udf
from statefold.operators.joins import lookup_join
from statefold.staging import StagedResult, stage

# Split powers into three limbs so that a chunk's dot products are exact in double precision.
_LIMB_BITS = 21
_LIMB_SHIFTS = (0, _LIMB_BITS, 2 * _LIMB_BITS)
_MAX_CHUNK_BYTES = 2 ** (53 - 8 - _LIMB_BITS)


@dataclass(frozen=True)
class PolynomialHash:
    """A polynomial hash function. Fingerprints are independent of ``chunk_bytes``."""

    base: int = 0x1B873593CC9E2D51
    prime: int = 2**61 - 1
    chunk_bytes: int = 64 * 1024

    def __post_init__(self) -> None:
        if not (0 < self.chunk_bytes <= _MAX_CHUNK_BYTES and 1 < self.prime < 2**63):
            raise ValueError(
                f"Chunks hold 1 to {_MAX_CHUNK_BYTES} bytes, and primes 63 bits."
            )

    def term(self, chunk: bytes, index: int = 0) -> int:
        """Return the contribution of the chunk at ``index`` to the text's fingerprint."""
        sums = _power_limbs(self)[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        value = sum(
            int(limb) << shift for limb, shift in zip(sums, _LIMB_SHIFTS, strict=True)
        )
        return value * pow(self.base, index * self.chunk_bytes, self.prime) % self.prime


def compute_fingerprints(
    texts: DataFrame, polynomial: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Replace the binary ``data`` column with its ``fingerprint``.

    Rows with the same ``key`` must have the same data. The first chunk of each text is hashed in
    its input partition; the remaining chunks are distributed across the cluster.
    """
    hash_chunk = batched_udf(polynomial.term, "long")
    chunk_bytes = polynomial.chunk_bytes

    def to_decimal(column: Column) -> Column:
        return column.cast("decimal(38, 0)")

    tail_hashes = stage(
        texts.where(length("data") > chunk_bytes)
        .select(
            "key",
            posexplode(byte_chunks(col("data"), chunk_bytes)).alias("index", "chunk"),
        )
        .where("index > 0")
        .distinct()
        .groupBy("key")
        .agg(F.sum(to_decimal(hash_chunk(col("chunk"), col("index")))).alias("tail"))
    )
    head_hash = hash_chunk(substring("data", 1, chunk_bytes))
    head_hashes = texts.withColumns({"size": length("data"), "head": head_hash}).drop(
        "data"
    )
    full_hash = (to_decimal(col("head")) + coalesce("tail", lit(0))) % polynomial.prime
    return (
        head_hashes.join(tail_hashes.frame, "key", "left")
        .withColumn(
            "fingerprint", struct("size", full_hash.cast("long").alias("value"))
        )
        .drop("size", "head", "tail")
    )


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    carry: Sequence[Column | str] = (),
    polynomial: PolynomialHash = PolynomialHash(),
) -> DataFrame:
    """Return each row's id, canonical ``keep_id``, ``group_size``, ``kept`` and ``carry`` columns.

    Texts of any length are compared byte for byte, and null text is treated as empty. The largest
    id in each group is retained, with null ids ordered lowest. Repeated rows are each counted and
    get the same result. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    key = document_key(id_column, text_column)
    texts = documents.select(
        key.alias("key"),
        encode_utf8(text_column).alias("data"),
        struct(id_column, *carry).alias("row"),
    )
    hashed = stage(compute_fingerprints(texts, polynomial)).frame
    candidates = _with_canonical_key(
        hashed.select("key", col("fingerprint").alias("group"))
    )
    matches = stage(
        candidates.groupBy("key", "keeper").agg(count("*").alias("copies"))
    ).frame
    verified = _resolve_hash_collisions(
        matches, texts.drop("row"), polynomial.chunk_bytes
    )

    sizes = stage(verified.groupBy("keeper").agg(F.sum("copies").alias("count")))
    duplicates = lookup_join(
        verified, sizes, ["keeper"], salt_by=["key"], counts=sizes.frame
    )
    canonical_key = coalesce("keeper", "key")
    _, *carry_columns = hashed.schema["row"].dataType.names
    return hashed.join(duplicates, "key", "left").select(
        col("key.id").alias(id_column),
        canonical_key["id"].alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (canonical_key == col("key")).alias("kept"),
        *[col("row")[name].alias(name) for name in carry_columns],
    )


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one full row for each document retained by :func:`find_exact_duplicates`."""
    key = document_key(id_column, text_column)
    dedup_results = find_exact_duplicates(
        documents, id_column, text_column, carry=[key.alias("key")]
    )
    return select_retained_documents(documents, key, dedup_results)


def _with_canonical_key(members: DataFrame) -> DataFrame:
    """Add the largest key of each ``group`` as ``keeper``, dropping single-row groups."""
    groups = stage(
        members.groupBy("group")
        .agg(F.max("key").alias("keeper"), count("*").alias("count"))
        .where("count > 1")
    )
    joined = lookup_join(
        members, groups, ["group"], "inner", salt_by=["key"], counts=groups.frame
    )
    return joined.drop("group", "count")


def _resolve_hash_collisions(
    matches: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Refine ``(key, keeper, copies)`` matches until every text equals its canonical text.

    Texts with the same first difference from a canonical text may still equal each other, so they
    are regrouped for the next pass. Without fingerprint collisions, only one pass is needed.
    """
    exploded_chunks = posexplode(byte_chunks(col("data"), chunk_bytes)).alias(
        "index", "chunk"
    )
    candidates, _ = split_by_bloom_filter(texts, matches)
    chunks = stage(
        candidates.join(matches, "key").select("key", "keeper", exploded_chunks)
    )
    while (mismatches := stage(_first_differences(chunks))).row_count:
        regrouped = matches.join(mismatches.frame, "key").select(
            "key", "copies", struct("keeper", "difference").alias("group")
        )
        new_matches = stage(_with_canonical_key(regrouped)).frame
        matches = stage(
            matches.join(mismatches.frame, "key", "anti").unionByName(new_matches)
        ).frame
        pending_chunks = chunks.frame.drop("keeper").join(
            new_matches.drop("copies"), "key"
        )
        previous_chunks = chunks
        chunks = stage(pending_chunks)
        previous_chunks.release()
    chunks.release()
    return matches


def _first_differences(chunks: StagedResult) -> DataFrame:
    """Return the index and hash of each text's first chunk that differs from the canonical text.

    Only individual chunks are joined and compared, never reassembled texts.
    """
    join_keys = ["keeper", "index"]
    is_canonical = col("key") == col("keeper")
    originals = chunks.frame.where(is_canonical).select(
        *join_keys, col("chunk").alias("original")
    )
    candidates = chunks.frame.where(~is_canonical)
    joined = lookup_join(
        candidates, chunks.narrowed(originals.distinct()), join_keys, salt_by=["key"]
    )
    difference = struct("index", xxhash64("chunk").alias("content"))
    return (
        joined.where("chunk <> original")
        .groupBy("key")
        .agg(F.min(difference).alias("difference"))
    )


@lru_cache(maxsize=4)
def _power_limbs(polynomial: PolynomialHash) -> np.ndarray:
    """Return the powers of the base for each byte offset in a chunk, with one row per limb."""
    factors = repeat(polynomial.base, polynomial.chunk_bytes - 1)
    products = accumulate(
        factors, lambda power, base: power * base % polynomial.prime, initial=1
    )
    powers = np.fromiter(products, np.int64)
    return np.array(
        [(powers >> shift) % 2**_LIMB_BITS for shift in _LIMB_SHIFTS], np.float64
    )
