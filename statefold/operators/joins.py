"""Joins that handle key skew on the larger side."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from statefold.functions.times import time_bucket
from statefold.functions.values import any_of
from statefold.operators.skew import IS_HEAVY, find_heavy_keys
from statefold.staging import StagedResult, stage

# Bins cover this span from 1970. Times outside it are clamped to the first or last bin.
_BINNED_SPAN = timedelta(days=100 * 365)
_BIN_WIDTH = timedelta(days=16)


def lookup_join(
    facts: DataFrame,
    lookup: StagedResult,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    *,
    salt_by: Sequence[str] = (),
    counts: DataFrame | None = None,
    heavy: DataFrame | None = None,
    keep_shares: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join against a lookup table with few rows per key.

    ``lookup`` is broadcast if its measured size allows. Otherwise each heavy key's fact rows are
    salted into buckets by the ``salt_by`` columns, such as an id, and only that key's lookup rows
    are replicated to each bucket. Without ``salt_by``, fact rows are assigned ids and staged first.
    ``counts`` holds the fact row ``count`` per key, and ``heavy`` is the corresponding output of
    ``find_heavy_keys``. If neither is given, ``facts`` is scanned twice.

    For salted joins, ``keep_shares`` retains ``_is_heavy`` and ``_salt``. An aggregation whose
    grouping keys include ``on`` and ``_salt`` then needs no additional shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is inner or left, not {how!r}.")
    if lookup.fits_broadcast:
        return _equi_join(facts, broadcast(lookup.frame), on, how, condition)

    if not salt_by:
        # Materialise the generated ids so that salting is deterministic across task retries.
        facts = stage(facts.withColumn("_salt", monotonically_increasing_id())).frame
    if heavy is None:
        heavy = find_heavy_keys(
            facts.groupBy(*on).count() if counts is None else counts, on
        )
    num_buckets = coalesce("_shares", lit(1))
    salt_hash = xxhash64(*(salt_by or ["_salt"]))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(broadcast(heavy), struct(*on) == col("_heavy_key"), "left")
        salt_cols = {IS_HEAVY: col("_shares").isNotNull(), "_salt": salt}
        return flagged.withColumns(salt_cols).drop("_heavy_key", "_shares")

    # Null join keys never match, so those rows can go to any partition.
    has_null_key = any_of(col(key).isNull() for key in on)
    salted_facts = add_salt(
        facts, when(has_null_key, salt_hash).otherwise(pmod(salt_hash, num_buckets))
    )
    replicated_lookup = add_salt(
        lookup.frame, explode(sequence(lit(0), num_buckets - 1))
    ).drop(IS_HEAVY)
    joined = _equi_join(
        salted_facts, replicated_lookup.hint("merge"), [*on, "_salt"], how, condition
    )
    return joined if keep_shares else joined.drop(IS_HEAVY, "_salt")


def interval_join(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start: str,
    end: str,
    how: str = "inner",
    bin_width: timedelta = _BIN_WIDTH,
) -> DataFrame:
    """Join each point to the closed intervals that contain its ``time_col``.

    Intervals are exploded into the time bins they overlap, which turns the range join into an
    equi-join: each point is compared only with the intervals in its bin.
    """
    binned_intervals = stage(_explode_interval_bins(intervals, start, end, bin_width))
    binned_points = points.withColumn("_bin", _bin_index(time_col, bin_width))
    in_interval = col(time_col).between(col(start), col(end))
    return lookup_join(
        binned_points, binned_intervals, ["_bin"], how, in_interval
    ).drop("_bin")


def with_intervals(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start: str,
    end: str,
    bin_width: timedelta = _BIN_WIDTH,
) -> DataFrame:
    """Add a sorted array of the ``intervals`` that contain each point's ``time_col``.

    Unlike :func:`interval_join`, this returns one row per point. Use it for wide rows and for
    interval sets that do not grow with the data, such as a schedule.
    """
    interval_array = sort_array(collect_list(struct(*intervals.columns))).alias(
        "intervals"
    )
    binned_intervals = stage(
        _explode_interval_bins(intervals, start, end, bin_width)
        .groupBy("_bin")
        .agg(interval_array)
    )
    joined = lookup_join(
        points.withColumn("_bin", _bin_index(time_col, bin_width)),
        binned_intervals,
        ["_bin"],
    )
    matching_intervals = F.filter(
        "intervals",
        lambda interval: col(time_col).between(interval[start], interval[end]),
    )
    return joined.withColumn("intervals", coalesce(matching_intervals, array())).drop(
        "_bin"
    )


def _explode_interval_bins(
    intervals: DataFrame, start: str, end: str, width: timedelta
) -> DataFrame:
    """Explode each interval into one row per time ``_bin`` that it overlaps."""
    bins = sequence(_bin_index(start, width), _bin_index(end, width))
    return intervals.where(col(start) <= col(end)).withColumn("_bin", explode(bins))


def _bin_index(time_col: str, width: timedelta) -> Column:
    return least(
        greatest(time_bucket(time_col, width), lit(0)), lit(_BINNED_SPAN // width)
    )


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in on}
    join_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
