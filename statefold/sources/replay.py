"""Replay a stored feed as incoming files to backfill or test a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

_SPLIT_ACCURACY = 100


def split_into_deliveries(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``feed`` into ``num_batches`` roughly equal batches in ``received_at`` order."""
    fractions = [i / num_batches for i in range(1, num_batches)]
    boundaries = []
    if fractions:
        quantiles = percentile_approx(
            unix_micros("received_at"), fractions, _SPLIT_ACCURACY
        )
        boundaries = feed.agg(quantiles).first()[0] or []

    received_at = col("received_at")
    batches = []
    remaining_df = feed
    for micros in boundaries:
        boundary = timestamp_micros(lit(micros))
        batches.append(
            remaining_df.where(received_at.isNull() | (received_at <= boundary))
        )
        remaining_df = feed.where(received_at > boundary)
    return [*batches, remaining_df]
