"""Order-dependent operators, built on timelines so that a skewed key can span multiple tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from statefold.functions.times import shift_timestamp
from statefold.functions.values import build_struct
from statefold.operators.timeline import (
    Timeline,
    last_non_null,
    aggregate_over_key,
    running_sum,
)


def as_of_join(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    ``right`` must have at most one row per key and timestamp. Unmatched left rows get nulls.
    """
    right_cols = [name for name in right.columns if name not in keys]
    versions = right.where(col(right_time).isNotNull()).select(
        *keys,
        col(right_time).alias("_time"),
        lit(-1).alias("_turn"),
        struct(*right_cols).alias("_version"),
    )
    # A unique ID per left row allows even a large run of duplicates to be split into slices.
    probes = left.withColumns(
        {"_time": col(left_time), "_turn": monotonically_increasing_id()}
    )
    unioned = probes.unionByName(versions, allowMissingColumns=True)
    timeline = Timeline.of(unioned, keys, ["_time", "_turn"]).annotate(
        _then=last_non_null("_version")
    )
    return timeline.rows().where("_turn >= 0").select(*left.columns, "_then.*")


def trailing_count(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta, output_col: str
) -> DataFrame:
    """For each distinct key and timestamp t, count the key's rows in ``(t - width, t]``.

    Each row increments a running sum at its timestamp and decrements it ``width`` later, so the
    cost is independent of the number of rows in a window.
    """
    increment = build_struct(_time=col(time_col), _delta=1)
    decrement = build_struct(_time=shift_timestamp(time_col, width), _delta=-1)
    deltas = (
        df.select(*keys, inline(array(increment, decrement)))
        .groupBy(*keys, col("_time").alias(time_col))
        .agg(F.sum("_delta").alias("_net"), (F.max("_delta") > 0).alias("_occurs"))
    )
    counts = Timeline.of(deltas, keys, [time_col]).annotate(
        **{output_col: running_sum(col("_net"))}
    )
    return counts.rows().where("_occurs").select(*keys, time_col, output_col)


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute the median of ``column`` per key, averaging the two middle values for even counts.

    Avoids Spark's ``median``, which holds all distinct values of a group in one task's memory.
    """
    frequency = col("count")
    value_counts = df.where(col(column).isNotNull()).groupBy(*keys, column).count()
    ranked = Timeline.of(value_counts, keys, [column]).annotate(
        _reached=running_sum(frequency), _total=aggregate_over_key(F.sum, frequency)
    )
    middle_values = ranked.rows().where(
        "_total BETWEEN 2 * (_reached - count) AND 2 * _reached"
    )
    return middle_values.groupBy(*keys).agg(avg(column).alias(output_col))
