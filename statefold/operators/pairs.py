"""Fuzzy matching and pair generation without a full cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

from statefold.operators.columns import with_suffix
from statefold.operators.skew import task_count

_BLOCK_ROWS = 64


def find_single_edit_pairs(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Find row pairs that match on ``within`` and whose strings have an edit distance of 1.

    ``df`` must have one row per distinct ``(within, text_col)``, identified by ``id_col``, and is
    read several times. Output columns are suffixed with ``_a`` and ``_b``.

    Each string is indexed by itself and by each of its single-character deletions (the deletion
    neighbourhood of Bocek, Hunt and Stiller, 2007). Two strings are one edit apart if and only if
    they share a variant, with one unmodified or both deletions at the same position. The cost thus
    depends on the number of similar strings, not on the size of each ``within`` group.
    """
    delete_pos, text = col("cut"), col(text_col)
    variant = concat(left(text, delete_pos - 1), substr(text, delete_pos + 1))

    def matches_next_char(pos: Column) -> Column:
        return (pos > 0) & (substring(text, pos, 1) == substring(text, pos + 1, 1))

    # Deletions in a run of one character give the same variant. Emit it once to match any position.
    variants = (
        df.withColumn("cut", explode(sequence(lit(0), length(text))))
        .where(~matches_next_char(delete_pos))
        .select(
            id_col,
            when(matches_next_char(delete_pos - 1), 0)
            .otherwise(delete_pos)
            .alias("cut"),
            xxhash64(*within, variant).alias("pattern"),
        )
    )
    id_a, id_b = f"{id_col}_a", f"{id_col}_b"
    join_on = [
        col("pattern_a") == col("pattern_b"),
        col(id_a) < col(id_b),
        expr("cut_a = cut_b OR cut_a = 0 OR cut_b = 0"),
    ]
    # Force a sort-merge join: Spark might broadcast the variants based on their pre-explode size.
    candidates = with_suffix(variants, "a").join(
        with_suffix(variants, "b").hint("merge"), join_on
    )
    pairs = (
        candidates.select(id_a, id_b)
        .distinct()
        .join(with_suffix(df, "a"), id_a)
        .join(with_suffix(df, "b"), id_b)
    )
    # Verify each candidate pair against the actual values to rule out hash collisions.
    for name in within:
        pairs = pairs.where(col(f"{name}_a") == col(f"{name}_b"))
    return pairs.where(levenshtein(f"{text_col}_a", f"{text_col}_b", 1) == 1)


def expand_member_pairs(links: DataFrame, members: DataFrame, id_col: str) -> DataFrame:
    """Expand links between groups into unique pairs of their members.

    ``links`` has ``group_a, size_a, group_b, size_b`` and may link a group to itself. ``members``
    has ``group``, the group's ``size`` and a unique ``id_col``; its columns are returned with the
    suffixes ``_a`` and ``_b``. Only pairs in the result are generated. Large groups are split into
    blocks and block pairs are spread across the cluster, so no single task expands a large group.
    """

    def count_blocks(size_col: str) -> Column:
        return ceil(col(size_col) / _BLOCK_ROWS)

    same_group = col("group_a") == col("group_b")
    start_block = when(same_group, col("block_a")).otherwise(0)
    block_pairs = (
        links.withColumn(
            "block_a", explode(sequence(lit(0), count_blocks("size_a") - 1))
        )
        .repartition(task_count(links.sparkSession), "group_a", "block_a")
        .withColumn(
            "block_b", explode(sequence(start_block, count_blocks("size_b") - 1))
        )
        .drop("size_a", "size_b")
    )
    blocks = members.withColumn(
        "block", pmod(xxhash64(id_col), count_blocks("size"))
    ).drop("size")
    # Spark coalesces partitions by input size, which ignores the fan-out of the final join.
    # Use one string join key: with two, a constant group is optimised out, undoing the partitioning.
    join_key = concat(
        col("block_b").cast("string"), lit(":"), col("group_b").cast("string")
    )
    members_b = with_suffix(blocks, "b").withColumn("_target", join_key)
    pairs = (
        block_pairs.join(with_suffix(blocks, "a").hint("merge"), ["group_a", "block_a"])
        .withColumn("_target", join_key)
        .drop("group_b", "block_b")
        .repartition(task_count(links.sparkSession), "_target")
        .join(members_b.hint("merge"), "_target")
    )
    same_block = same_group & (col("block_a") == col("block_b"))
    is_canonical_pair = ~same_block | (col(f"{id_col}_a") < col(f"{id_col}_b"))
    return pairs.where(is_canonical_pair).drop("_target", "block_a", "block_b")
