"""Skew-resistant window functions.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which stalls a job when one account
dominates the log. A :class:`Timeline` range-partitions each heavy key into consecutive slices and
evaluates the window per slice. State carried between slices, such as the last value or the
preceding row count, comes from a table with one summary row per slice. Results are identical to
those of a plain window, and non-heavy keys are not split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from statefold.operators.columns import with_columns_once
from statefold.operators.skew import (
    IS_HEAVY,
    SAMPLED_PER_SHARE,
    sample_shares,
    share_count,
)
from statefold.staging import StagedResult, stage

# Slice boundaries and summaries have few rows, but their values can be arbitrarily large.
MAX_BROADCAST_BYTES = 64 * 1024**2


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into per-slice and cross-slice steps."""

    # Computes a row's local value, given the window over its slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into a summary for the other slices, given the sort key.
    summary: Callable[[Column], Column]
    # Computes a slice's inherited value, given the summaries and the window over the key's slices.
    across: Callable[[Column, WindowSpec], Column]
    # Combines the local value with the inherited value, which may be null.
    combine: Callable[[Column, Column], Column]


def lag_scan(column: str) -> WindowScan:
    """Return a scan for ``column`` in the previous row; null for a key's first row."""
    return _offset_scan(column, lag, max_by)


def lead_scan(column: str) -> WindowScan:
    """Return a scan for ``column`` in the next row; null for a key's last row."""
    return _offset_scan(column, lead, min_by)


def last_non_null(column: str) -> WindowScan:
    """Return a scan for the last non-null value of ``column`` before the current row."""

    def last_preceding(value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(_cumulative_window(window, -1))

    return WindowScan(
        within=lambda window: last_preceding(col(column), window),
        summary=lambda sort_key: max_by(
            column, when(col(column).isNotNull(), sort_key)
        ),
        across=last_preceding,
        combine=coalesce,
    )


def running_sum(value: Column) -> WindowScan:
    """Return a scan that sums ``value`` through the current row, treating nulls as zero."""
    amount = coalesce(value, lit(0))
    return WindowScan(
        within=lambda window: F.sum(amount).over(_cumulative_window(window, 0)),
        summary=lambda sort_key: F.sum(amount),
        across=lambda total, window: F.sum(total).over(_cumulative_window(window, -1)),
        combine=lambda local, inherited: local + coalesce(inherited, lit(0)),
    )


def row_number_scan() -> WindowScan:
    """Return a scan for the 1-based row number within each key, as a bigint."""
    return running_sum(lit(1))


def aggregate_over_key(agg_fn: Callable[[Column], Column], value: Column) -> WindowScan:
    """Return a scan for ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over all rows of a key."""

    def aggregate_partition(values: Column, window: WindowSpec) -> Column:
        return agg_fn(values).over(
            _cumulative_window(window, Window.unboundedFollowing)
        )

    return WindowScan(
        within=lambda window: aggregate_partition(value, window),
        summary=lambda sort_key: agg_fn(value),
        across=aggregate_partition,
        combine=lambda local, inherited: coalesce(inherited, local),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Chained operations shuffle the rows only once."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Build a timeline sorted ascending, nulls first; ``order_by`` must be unique within a key.

        Null is treated as a regular key, and with no ``keys`` all rows form one sequence. ``df`` is
        staged because both the slices and their summaries read it. If ``_is_heavy`` already flags
        rows with heavy keys, only those rows are read for the boundaries and summaries.
        """
        if not keys:
            return cls.of(df.withColumn("_all", lit(True)), ["_all"], order_by)
        if IS_HEAVY in df.columns:
            staged = stage(df, IS_HEAVY)
            can_split = col(IS_HEAVY)
        else:
            staged, can_split = stage(df), lit(True)
        candidates = staged.narrowed(staged.frame.where(can_split))
        key_hash = xxhash64(*keys)
        sort_key = struct(*order_by)
        # Data small enough to broadcast is small enough to sort in a single task.
        bounds = (
            None
            if staged.fits_broadcast
            else _sample_slice_boundaries(candidates, key_hash, sort_key)
        )
        if bounds is None or not bounds.row_count:
            unsplit = staged.frame.withColumns(
                {"_slice": lit(0), "_is_cut": lit(False)}
            )
            return cls(unsplit, tuple(keys), tuple(order_by), has_cuts=False)

        joined = staged.frame.join(
            broadcast(bounds.frame), key_hash == col("_key_hash"), "left"
        )
        sliced = _with_slice(joined, sort_key).select(
            *df.columns,
            "_slice",
            (can_split & col("_key_hash").isNotNull()).alias("_is_cut"),
        )
        return cls(sliced, tuple(keys), tuple(order_by), has_cuts=True)

    def annotate(self, **scans: WindowScan) -> Self:
        """Add a column for each scan."""
        # Partitioning by ``_is_cut`` lets Spark skip unsplit keys when computing summaries.
        slice_window = Window.partitionBy(*self.keys, "_is_cut", "_slice").orderBy(
            *self.order
        )
        local = {name: scan.within(slice_window) for name, scan in scans.items()}
        if not self.has_cuts:
            results = {
                name: scan.combine(local[name], lit(None))
                for name, scan in scans.items()
            }
            return self.with_columns(**results)
        annotated = self.sliced.withColumns(local)
        # Struct equality is null-safe on fields, so null keys match in the join.
        same_slice = (struct(*self.keys) == col("_key")) & (
            col("_slice") == col("_heir")
        )
        inherited = stage(self._inherited(scans))
        # Slices are evenly sized, so the sort-merge fallback is not skewed either.
        join_hint = (
            "broadcast" if inherited.byte_count <= MAX_BROADCAST_BYTES else "merge"
        )
        joined = annotated.join(inherited.frame.hint(join_hint), same_slice, "left")
        results = {
            name: scan.combine(col(name), col(f"_inherited_{name}"))
            for name, scan in scans.items()
        }
        return replace(
            self, sliced=joined.withColumns(results).select(annotated.columns)
        )

    def with_columns(self, **columns: Column) -> Self:
        """Add non-window columns for use in later scans."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def where(self, condition: Column) -> Self:
        """Filter by ``condition``; later scans see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far, dropping internal columns."""
        return self.sliced.drop("_slice", "_is_cut", "_all", IS_HEAVY)

    def _inherited(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute inherited values per slice of each split key: at most two rows per boundary."""
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.where("_is_cut")
            .groupBy(*self.keys, "_is_cut", col("_slice").alias("_heir"))
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        )
        key_window = Window.partitionBy(*self.keys, "_is_cut").orderBy("_heir")
        inherited = [
            scan.across(col(name), key_window).alias(f"_inherited_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select(struct(*self.keys).alias("_key"), "_heir", *inherited)


def _sample_slice_boundaries(
    staged: StagedResult, key_hash: Column, sort_key: Column
) -> StagedResult:
    """Sample the boundaries that split each heavy key into slices of about one share.

    Only the sample is sorted and aggregated, and its size does not grow with the data. If the
    boundaries are too large to broadcast, fewer are used, which only makes the slices larger.
    """
    ranked_sample = (
        sample_shares(staged)
        .select(key_hash.alias("_key_hash"), sort_key.alias("place"))
        .withColumn(
            "n", row_number().over(Window.partitionBy("_key_hash").orderBy("place"))
        )
    )
    stride = SAMPLED_PER_SHARE
    while True:
        by_key = ranked_sample.where(col("n") % stride == 0).groupBy("_key_hash")
        bounds = stage(by_key.agg(sort_array(collect_list("place")).alias("_cuts")))
        if bounds.byte_count <= MAX_BROADCAST_BYTES:
            return bounds
        bounds.release()
        stride *= 2


def _with_slice(df: DataFrame, sort_key: Column) -> DataFrame:
    """Count the boundaries at or before each row with a binary search unrolled into projections."""
    slice_index = col("_passed")
    df = df.withColumn("_passed", lit(0))
    for bit in reversed(range((share_count(df.sparkSession) - 1).bit_length())):
        stride = 1 << bit
        reaches_boundary = get("_cuts", slice_index + (stride - 1)) <= sort_key
        df = df.withColumn(
            "_passed", slice_index + when(reaches_boundary, stride).otherwise(0)
        )
    return with_columns_once(df.drop("_cuts"), _slice=slice_index)


def _offset_scan(column: str, offset_fn: Callable, summary_fn: Callable) -> WindowScan:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(col(column).alias("value"))
    return WindowScan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: summary_fn(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, inherited: coalesce(local, inherited)["value"],
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
