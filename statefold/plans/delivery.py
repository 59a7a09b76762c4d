"""Event feed monitoring: coverage, late arrivals, outages, volume anomalies and corrupt records."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    percentile,
    when,
)

from statefold.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    elapsed_time,
    shift_timestamp,
    time_bucket,
    utc_day,
)
from statefold.functions.values import alias_columns, build_struct
from statefold.operators.joins import interval_join
from statefold.plans.backlog import run_intervals
from statefold.plans.calendar import daily_event_counts
from statefold.plans.events import filter_timestamped_events, with_event_time
from statefold.sources.json_lines import is_blank_line, with_envelope
from statefold.staging import stage


def coverage_by_day(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each event day's events that were seen by a run, arrived late, or matched no run."""
    spans = _aggregate_by_disjoint_span(
        _get_requested_intervals(runs), last_run_at=F.max("started_at")
    )
    events_with_spans = interval_join(
        _select_event_times(events), "event_time", spans, "first_at", "last_at", "left"
    )
    last_run_at = col("last_run_at")
    return events_with_spans.groupBy(utc_day("event_time").alias("event_day")).agg(
        count_if(last_run_at >= col("received_at")).alias("seen_count"),
        count_if(last_run_at < col("received_at")).alias("late_count"),
        count_if(last_run_at.isNull()).alias("uncovered_count"),
    )


def count_missed_events_by_lookback(
    events: DataFrame, runs: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """Count the events all runs would miss if extended back by each value in ``lookback_days``."""
    lookbacks = sorted({0, *lookback_days})
    starts = [
        build_struct(days=days, start_at=shift_timestamp("start_at", -days * DAY))
        for days in lookbacks
    ]
    extended_intervals = _get_requested_intervals(runs).select(
        "started_at", "end_at", inline(array(*starts))
    )
    last_runs = [
        F.max(when(col("days") == days, col("started_at"))) for days in lookbacks
    ]
    spans = _aggregate_by_disjoint_span(extended_intervals, last_runs=array(*last_runs))

    missed_counts = [
        F.count("*") - count_if(col("last_runs")[index] >= col("received_at"))
        for index in range(len(lookbacks))
    ]
    outcomes = [
        build_struct(
            lookback_days=days,
            missed_count=count,
            recovered_count=missed_counts[0] - count,
        )
        for days, count in zip(lookbacks, missed_counts, strict=True)
    ]
    events_with_spans = interval_join(
        _select_event_times(events), "event_time", spans, "first_at", "last_at", "left"
    )
    return events_with_spans.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def find_delivery_outages(events: DataFrame, longer_than: timedelta) -> DataFrame:
    """Find delivery gaps and count the events that occurred during each but arrived after it.

    A gap exceeding ``longer_than`` cannot fit inside a time bucket of that width, so only each
    bucket's first and last arrival need sorting: a few rows per day, regardless of event volume.
    """
    buckets = events.groupBy(time_bucket("received_at", longer_than).alias("slot")).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    candidate_gaps = buckets.select(
        lag("last_at").over(Window.orderBy("slot")).alias("gap_start"),
        col("first_at").alias("gap_end"),
    )
    gaps = stage(
        candidate_gaps.where(col("gap_end") > shift_timestamp("gap_start", longer_than))
    ).frame
    backlog_counts = (
        interval_join(
            _select_event_times(events), "event_time", gaps, "gap_start", "gap_end"
        )
        .where(
            "event_time > gap_start AND event_time < gap_end AND received_at >= gap_end"
        )
        .groupBy("gap_start")
        .count()
    )
    return gaps.join(backlog_counts, "gap_start", "left").select(
        "gap_start",
        "gap_end",
        floor(elapsed_time("gap_start", "gap_end", SECOND)).alias("gap_seconds"),
        coalesce("count", lit(0)).alias("backlog_count"),
    )


def detect_volume_anomalies(
    events: DataFrame,
    first_day: date,
    last_day: date,
    baseline_days: int = 28,
    factor: float = 2,
) -> DataFrame:
    """Return daily counts by status, flagging those off the rolling median by over ``factor``x."""
    counts = daily_event_counts(
        events, first_day - timedelta(days=baseline_days), last_day
    )
    # Each window partition has only one row per day.
    baseline_window = (
        Window.partitionBy("status").orderBy("day").rowsBetween(-baseline_days, -1)
    )
    count = col("event_count")
    baseline = col("baseline")
    alert = when(count > baseline * factor, "spike").when(
        count < baseline / factor, "drop"
    )
    return (
        counts.withColumn("baseline", percentile(count, 0.5).over(baseline_window))
        .where(col("day") >= first_day)
        .withColumn("alert", when(baseline > 0, alert))
        .withColumnRenamed("day", "event_day")
    )


def count_lines_by_file(lines: DataFrame) -> DataFrame:
    """Count each file's lines that are blank, corrupt, missing a valid timestamp, or usable."""
    is_object = col("is_object")
    event_time = col("event_time")
    return (
        with_event_time(with_envelope(lines))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            count_if(is_blank_line()).alias("blank_count"),
            count_if(~is_object & ~is_blank_line()).alias("corrupt_count"),
            count_if(is_object & event_time.isNull()).alias("untimed_count"),
            F.count(event_time).alias("timed_count"),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
        )
    )


def _select_event_times(events: DataFrame) -> DataFrame:
    return filter_timestamped_events(events).select("event_time", "received_at")


def _get_requested_intervals(runs: DataFrame) -> DataFrame:
    return run_intervals(runs).where("start_at <= end_at")


def _aggregate_by_disjoint_span(
    intervals: DataFrame, **aggregates: Column
) -> DataFrame:
    """Split intervals into disjoint spans and aggregate over the intervals covering each span.

    Resolving overlapping requests first ensures that each event joins to at most one span.
    """
    boundaries = explode(array("start_at", shift_timestamp("end_at", MICROSECOND)))
    # The unpartitioned window is safe: it has two rows per request, regardless of event volume.
    next_boundary = lead("first_at").over(Window.orderBy("first_at"))
    spans = (
        intervals.select(boundaries.alias("first_at"))
        .distinct()
        .withColumn("last_at", shift_timestamp(next_boundary, -MICROSECOND))
    )
    return (
        interval_join(spans, "first_at", intervals, "start_at", "end_at")
        .groupBy("first_at", "last_at")
        .agg(*alias_columns(aggregates))
    )
