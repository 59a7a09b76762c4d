"""Deduplicate a DataFrame to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from statefold.functions.values import alias_columns


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls lowest), plus any per-key ``aggregates``.

    ``carry`` lists the other columns to keep, by default all. They also act as tie-breakers, so the
    result does not depend on input order. Using an aggregate instead of a window allows partial
    aggregation: each task shuffles one row per key, however many rows the key has.
    """
    if carry is None:
        carry = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(struct(*order_by, *carry)).alias("_winner")
    grouped = df.groupBy(*keys).agg(latest_row, *alias_columns(aggregates))
    return grouped.select(*keys, "_winner.*", *aggregates)
