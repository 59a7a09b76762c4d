"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exp,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
)


def coalesce_text(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce_text(text).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def byte_chunks(data: Column, chunk_size: int) -> Column:
    """Split binary data into chunks of up to ``chunk_size`` bytes; one empty chunk if empty."""

    def split_chunks(payload: Column) -> Column:
        starts = sequence(lit(1), greatest(length(payload), lit(1)), lit(chunk_size))
        return transform(starts, lambda start: substring(payload, start, chunk_size))

    return let(data, split_chunks)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers.

    Appending to the result would copy it once per element. Instead, this runs O(log n) passes,
    doubling the stride on each pass (Hillis and Steele, 1986).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_step)

    return let(values, scan)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
