"""Near-duplicate vector detection using a pivot-permutation index (Amato and Savino, 2008).

Similar vectors tend to share their nearest reference points (pivots). A vector's signature is its
nearest pivots in order, and it is added to the inverted lists of the first few. Two vectors in the
same list are candidates if their signatures share enough pivots, and are linked if their cosine
similarity, computed in double precision, meets the threshold.

Pivots are seeded random directions, so no training is needed, heavy duplication cannot bias them,
and the probability of finding a pair depends only on its cosine similarity. Pairs are never
materialised as rows: identical vectors are indexed once, long lists are split into tiles, and each
tile emits only a link count per vector and one edge that keeps its component connected. The lists
store only signatures; full vectors are joined only into tiles where they have a candidate.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from statefold.functions.values import hash_columns
from statefold.llm.groups import with_component_id
from statefold.llm.workers import SLICE_ROWS, distribute_library, slice_batches
from statefold.operators.joins import lookup_join
from statefold.staging import stage

_INVERTED_LIST_KEYS = ["label", "dimensions", "pivot"]
_TILE_KEYS = [*_INVERTED_LIST_KEYS, "tile"]
_NODE_BYTES = 16
_TRIAL_BATCHES = 8


@dataclass(frozen=True)
class PivotIndex:
    """Index settings for pivot signatures, inverted lists and candidate generation."""

    described_by: int = 16
    listed_under: int = 8
    min_shared: int = 4
    # Target recall for pairs whose cosine similarity is exactly at the threshold.
    min_recall: float = 0.99
    max_pivot_bytes: int = 64 * 1024**2
    tile_rows: int = 1024
    seed: int = 0

    def describe(self, vectors: np.ndarray, pivot_count: int) -> np.ndarray:
        """Return each vector's signature: the indices of its nearest pivots, nearest first."""
        pivots = _generate_pivots(vectors.shape[1], pivot_count, self.seed)
        distances = -_l2_normalise(vectors).astype(np.float32) @ pivots.T
        nearest = np.argpartition(distances, self.described_by - 1)[
            :, : self.described_by
        ]
        order = np.take_along_axis(distances, nearest, 1).argsort(kind="stable")
        return np.take_along_axis(nearest, order, 1).astype(np.int32)

    def pivot_count(self, dimensions: int, vector_count: int, threshold: float) -> int:
        """Choose a pivot count that balances indexing and comparison cost, subject to recall.

        More pivots shorten the inverted lists but reduce recall, especially in low dimensions.
        Recall is estimated on random pairs whose cosine similarity equals the threshold.
        """
        balanced_count = self.listed_under * math.isqrt(vector_count)
        count = (
            min(balanced_count, self.max_pivot_bytes // (4 * dimensions))
            if dimensions > 1
            else 0
        )
        while count > self.described_by:
            if self._trial_recall(dimensions, count, threshold) >= self.min_recall:
                return count
            count //= 2
        return self.described_by

    def _trial_recall(
        self, dimensions: int, pivot_count: int, similarity: float
    ) -> float:
        rng = np.random.default_rng([self.seed, pivot_count])
        hits = []
        for _ in range(_TRIAL_BATCHES):
            a, noise = map(_l2_normalise, rng.normal(size=(2, SLICE_ROWS, dimensions)))
            orthogonal = _l2_normalise(noise - a * (a * noise).sum(1, keepdims=True))
            b = similarity * a + math.sqrt(1 - similarity**2) * orthogonal
            pivots_a = self.describe(a, pivot_count)
            pivots_b = self.describe(b, pivot_count)
            matches = pivots_a[:, :, None] == pivots_b[:, None, :]
            shares_list = matches[:, : self.listed_under, : self.listed_under].any(
                (1, 2)
            )
            hits.append(shares_list & (matches.sum((1, 2)) >= self.min_shared))
        return np.mean(hits)


def embedding_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    *,
    threshold: float = 0.93,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component. Rows are compared only if
    their vectors have the same dimension and, given a ``label_column``, the same non-null label.
    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Identical valid vectors always link, including duplicate rows. A row with a null id is kept only
    if its component has no non-null id. Other columns are ignored; empty input gives empty output.
    """
    label = col(label_column) if label_column else lit(0)
    vector = col(vector_column)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    members = stage(
        vectors.select(
            col(id_column).alias("id"),
            when(
                is_valid, substring(hash_columns(label, vector), 1, _NODE_BYTES)
            ).alias("node"),
            label.alias("label"),
            vector.alias("vector"),
        )
    )
    nodes = stage(
        _build_vector_nodes(members.frame.where("node IS NOT NULL"), threshold, index)
    )
    matches = stage(_search_tiles(nodes.frame, threshold, index))

    duplicates = nodes.frame.where("count > 1")
    link_counts = stage(
        matches.frame.select("node", "links")
        .union(duplicates.select("node", col("count") - 1))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    row_nodes = members.frame.select("id", "node")
    row_links = lookup_join(
        row_nodes, link_counts, ["node"], salt_by=["id"], counts=duplicates
    )
    components = with_component_id(
        row_links, matches.frame.selectExpr("node AS a", "leader AS b")
    )
    for staged in (members, nodes, matches, link_counts):
        staged.release()
    return components.select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _build_vector_nodes(
    members: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Deduplicate vectors, adding each one's row ``count`` and nearest ``pivots``."""
    with_dimensions = members.withColumn("dimensions", size("vector"))
    # Collects only one row per distinct vector dimension to the driver.
    pivot_counts = {
        dimensions: index.pivot_count(dimensions, count, threshold)
        for dimensions, count in with_dimensions.groupBy("dimensions").count().collect()
    }
    nodes = with_dimensions.groupBy("node", "label", "dimensions", "vector").count()
    return nodes.withColumn(
        "pivots", _nearest_pivots(col("vector"), pivot_counts, index)
    )


def _nearest_pivots(
    vector: Column, pivot_counts: Mapping[int, int], index: PivotIndex
) -> Column:
    distribute_library()

    @arrow_udf("array<int>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            lengths = batch.value_lengths().to_numpy()
            pivots = np.empty((len(batch), index.described_by), np.int32)
            for length in np.unique(lengths):
                mask = lengths == length
                pivots[mask] = index.describe(
                    _to_matrix(batch.filter(mask)), pivot_counts[length]
                )
            yield pa.array(list(pivots), pa.list_(pa.int32()))

    return compute_signatures(vector)


def _search_tiles(nodes: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Return each tile's linked nodes with their ``links`` count and component root, ``leader``."""
    list_pivot = explode(F.slice("pivots", 1, index.listed_under))
    postings = nodes.drop("vector", "count").withColumn("pivot", list_pivot)
    long_lists = stage(
        postings.groupBy(*_INVERTED_LIST_KEYS)
        .count()
        .where(col("count") > index.tile_rows)
    )
    with_list_size = lookup_join(
        postings,
        long_lists.renamed(*_INVERTED_LIST_KEYS, "list_size"),
        _INVERTED_LIST_KEYS,
        salt_by=["node"],
        counts=long_lists.frame,
    )
    n_blocks = coalesce(ceil(col("list_size") / index.tile_rows), lit(1))
    tiled = (
        with_list_size.withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile", least("block", "partner") * n_blocks + greatest("block", "partner")
        )
    )
    candidate_schema = tiled.select("node", "pivot", "tile", "block", "partner").schema

    def find_candidates(tile: pa.Table) -> pa.Table:
        endpoints = np.concatenate(_candidate_pairs(tile, index))
        return tile.select(candidate_schema.names).take(
            np.flatnonzero(np.bincount(endpoints))
        )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold, index)

    candidates = tiled.groupBy(*_TILE_KEYS).applyInArrow(
        find_candidates, candidate_schema
    )
    with_vectors = candidates.join(nodes.hint("merge"), "node")
    return with_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        verify, "node binary, links long, leader binary"
    )


def _verify_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    a, b = _candidate_pairs(tile, index)
    vectors = _to_matrix(tile["vector"].combine_chunks())
    counts = tile["count"].to_numpy()
    (rows, row_idx), (columns, col_idx) = (
        np.unique(side, return_inverse=True) for side in (a, b)
    )
    similarities = _l2_normalise(vectors[rows]) @ _l2_normalise(vectors[columns]).T
    is_link = similarities[row_idx, col_idx] >= threshold
    a, b = a[is_link], b[is_link]

    link_counts = np.bincount(a, counts[b], len(tile)) + np.bincount(
        b, counts[a], len(tile)
    )
    linked_idx = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked_idx),
            "links": link_counts[linked_idx].astype(np.int64),
            "leader": nodes.take(_component_roots(len(tile), a, b)[linked_idx]),
        }
    )


def _candidate_pairs(
    tile: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs that share enough pivots and do not co-occur in a lower pivot's list."""
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    pivots = _to_matrix(tile["pivots"].combine_chunks())
    unique_pivots, local_ids = np.unique(pivots, return_inverse=True)
    local_ids = local_ids.reshape(pivots.shape)

    def count_shared(mask: np.ndarray) -> np.ndarray:
        """Count the leading pivots each row pair shares, including only those set in ``mask``."""
        leading_ids = local_ids[:, : mask.shape[1]]
        incidence = np.zeros((len(unique_pivots), len(right)), np.uint8)
        incidence[leading_ids[right], np.arange(len(right))[:, None]] = mask[right]
        return incidence[leading_ids[left]].sum(1, np.uint16)

    is_lower = pivots[:, : index.listed_under] < tile["pivot"][0].as_py()
    is_candidate = (count_shared(np.ones_like(pivots)) >= index.min_shared) & (
        count_shared(is_lower) == 0
    )
    a, b = np.nonzero(
        np.triu(is_candidate, 1) if block[0] == partner[0] else is_candidate
    )
    return left[a], right[b]


def _component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each of ``count`` rows to the smallest index in its component, given edges ``(a, b)``."""
    parent = np.arange(count)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return parent


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _generate_pivots(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Generate seeded unit pivots. They are identical on every executor, so need no broadcast."""
    points = np.random.default_rng(seed).standard_normal(
        (count, dimensions), np.float32
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)
