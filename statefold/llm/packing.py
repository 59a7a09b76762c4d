"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan is computed from the histogram of chunk lengths (Krell et al., 2021), so planning time is
independent of corpus size. It specifies how many sequences use each pattern of lengths. Spark then
ranks the chunks within each length, and a chunk's rank determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substring,
    when,
)

from statefold.llm.columns import byte_chunks
from statefold.llm.vocabulary import ID_BYTES, Ranks, token_ids
from statefold.operators.timeline import Timeline, row_number_scan

_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "repeats",
    "first_sequence",
    "before",
)
_SLOT_SCHEMA = pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64()))


class PackingPattern(NamedTuple):
    """Chunk ``lengths`` totalling ``filled`` tokens, and the number of ``sequences`` using them."""

    filled: int
    lengths: tuple[int, ...]
    sequences: int


def chunk_documents(
    documents: DataFrame,
    ranks: Ranks,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns the id, the chunk's ``start`` and ``length``, ``doc_tokens`` and the chunk's ``ids``.
    Null or empty text produces only ``end_id``. Each row is a separate document, even if its id is
    null or duplicated. Other columns are ignored. Empty input returns no rows.
    """
    ids = concat(
        token_ids(text_column, ranks), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    encoded = documents.select(col(id_column).alias("id"), ids.alias("whole"))
    chunks = encoded.select(
        "id",
        expr(f"length(whole) DIV {ID_BYTES}").alias("doc_tokens"),
        byte_chunks(col("whole"), capacity * ID_BYTES).alias("pieces"),
    )
    return chunks.select("id", "doc_tokens", posexplode_outer("pieces")).select(
        col("id").alias(id_column),
        (col("pos").cast("long") * capacity).alias("start"),
        expr(f"length(col) DIV {ID_BYTES}").alias("length"),
        "doc_tokens",
        col("col").alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the shortest packs with enough remaining capacity.

    Identical packs are processed together as one pattern. Each length adds at most three patterns:
    one from splitting an existing pattern, and two for chunks that fit in no existing pack.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must be 1 to {capacity} tokens long.")
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].filled + length <= capacity:
            shortest = heappop(packs)
            assigned = min(shortest.sequences, remaining)
            heappush(
                packs,
                PackingPattern(
                    shortest.filled + length, (*shortest.lengths, length), assigned
                ),
            )
            if assigned < shortest.sequences:
                heappush(
                    packs, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        # Only a new pack has room, so fill it with as many chunks of this length as fit.
        max_repeats = capacity // length
        for repeats, sequences in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and sequences:
                heappush(
                    packs,
                    PackingPattern(repeats * length, (length,) * repeats, sequences),
                )
    return sorted(packs, reverse=True)


def pack_chunks(
    chunks: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Chunks of the same ``length`` are ranked by ``order_by``, nulls first; ties get distinct
    positions. Raises ``ValueError`` if a length is null or exceeds ``capacity``. Existing columns
    with either output name are replaced and all others are preserved. Empty input returns no rows.
    """
    rows = chunks.drop("sequence_id", "offset").select(
        "length", struct(*order_by).alias("turn"), struct("*").alias("piece")
    )
    # Lengths are skewed: one task cannot rank all full chunks or those of a heavily duplicated text.
    by_length = Timeline.of(rows, ["length"], ["turn"])
    # There are only `capacity` valid lengths, so one extra row is enough to detect an invalid one.
    histogram = dict(by_length.rows().groupBy("length").count().take(capacity + 1))
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )

    ranked = by_length.annotate(rank=row_number_scan()).rows()
    join_condition = expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    # Safe to broadcast for any corpus: at most 3 * capacity patterns of sqrt(2 * capacity) slots.
    return ranked.join(broadcast(slots), join_condition).select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) DIV repeats").alias("sequence_id"),
        expr("before + (rank - first_rank) % repeats * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and the ``piece_lengths`` for attention masks.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    num_tokens = col("filled")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens).cast("int")
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little") * capacity)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"), F.sum("length").alias("filled"))
        .select(
            "sequence_id",
            concat(ids, substring(padding, 1, pad_length * ID_BYTES)).alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map each run of equal lengths in a pattern to the range of chunk ranks assigned to it."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * pattern.sequences
            values = (
                length,
                first_rank,
                assigned_counts[length],
                repeats,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(_SLOT_FIELDS, values, strict=True)))
            offset += repeats * length
        first_sequence += pattern.sequences
    return pa.Table.from_pylist(slots, _SLOT_SCHEMA)
