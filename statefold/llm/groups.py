"""Helpers for grouping duplicates into connected components and selecting the rows to retain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from statefold.functions.values import build_struct
from statefold.llm.columns import encode_utf8
from statefold.operators.components import with_component
from statefold.operators.joins import lookup_join
from statefold.staging import stage

_SCREEN_WORDS = 2**21


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key from the ``id`` and a text hash that disambiguates duplicate or null ids."""
    return build_struct(id=col(id_column), variant=xxhash64(encode_utf8(text_column)))


def with_component_id(members: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``(id, node)`` member with the minimum id in its connected component.

    ``links`` holds the ``(a, b)`` edges between nodes. Members with the same node are already
    connected, so duplicates need no edges. Members with a null node are isolated. The result is
    backed by staged data, so neither input is read after this call.
    """
    initial = members.withColumn("component", col("node"))
    labelled = stage(with_component(initial, "component", links, salt_by=["id"])).frame
    groups = stage(
        labelled.groupBy("component")
        .agg(F.min("id").alias("least_id"), count("*").alias("count"))
        .where("count > 1")
    )
    min_ids = groups.renamed("component", "least_id")
    joined = lookup_join(
        labelled, min_ids, ["component"], salt_by=["id"], counts=groups.frame
    )
    return joined.select(
        *members.columns, coalesce("least_id", "id").alias("component_id")
    )


def select_retained_documents(
    documents: DataFrame, key: Column, dedup_results: DataFrame
) -> DataFrame:
    """Return one full row of ``documents`` for each retained ``key``.

    ``dedup_results`` must have ``key`` and ``kept`` for every row. Rows that are neither dropped
    nor repeated skip the shuffle, except for false positives from :func:`split_by_bloom_filter`.
    """
    duplicate_keys = stage(
        dedup_results.groupBy("key", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    ).frame
    # Key types must match even in nullability, or the join adds a cast and reshuffles the texts.
    join_key = key.cast(duplicate_keys.schema["key"].dataType)
    keyed = documents.select(join_key.alias("key"), struct("*").alias("row"))
    candidates, passthrough = split_by_bloom_filter(keyed, duplicate_keys)
    deduped = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.where("NOT kept"), "key", "anti"
    )
    return passthrough.union(deduped).select("row.*")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys`` and the rest.

    Each key sets one bit in a Bloom filter of at most ``_SCREEN_WORDS`` words, which bounds the
    broadcast size. False positives increase as the filter fills, but there are no false negatives.
    """
    word_index = pmod(shiftright(xxhash64("key"), 6), _SCREEN_WORDS)
    bit_mask = expr("shiftleft(1L, int(pmod(xxhash64(key), 64)))")
    words = stage(
        keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    bloom_filter = broadcast(words.frame)
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return df.join(bloom_filter, is_set, "semi"), df.join(bloom_filter, is_set, "anti")
