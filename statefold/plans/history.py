"""Reconstruct and report on the change history that the consumer table does not retain."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    when,
)

from statefold.functions.contacts import normalise_email
from statefold.functions.status import (
    DISABLED,
    ENABLED,
    status_from_rank,
    status_from_reason,
    status_rank,
)
from statefold.functions.times import (
    DAY,
    SECOND,
    elapsed_time,
    timestamp_literal,
    months_apart,
    utc_day,
    utc_month,
)
from statefold.functions.values import build_struct
from statefold.operators.ordered import as_of_join, exact_median, trailing_count
from statefold.operators.timeline import Timeline, lead_scan, row_number_scan, lag_scan
from statefold.plans.calendar import daily_totals
from statefold.plans.events import (
    filter_attributable_events,
    filter_status_events,
    with_payload,
)
from statefold.staging import stage


def get_status_changes(events: DataFrame) -> DataFrame:
    """Return each consumer's transitions from ``old_status`` to ``status`` at ``valid_from``.

    ``old_status`` is null for a consumer's first status. Events that repeat a status are ignored.
    """
    return _changes(events).rows().select("id", "valid_from", "old_status", "status")


def build_status_periods(events: DataFrame) -> DataFrame:
    """Build each consumer's SCD Type 2 status periods, covering ``[valid_from, valid_to)``.

    The current period is open-ended: its ``valid_to`` and ``next_status`` are null.
    """
    periods = _changes(events).annotate(
        period_no=row_number_scan(),
        valid_to=lead_scan("valid_from"),
        next_status=lead_scan("status"),
    )
    columns = ["id", "period_no", "status", "valid_from", "valid_to", "next_status"]
    return periods.rows().select(columns)


def email_changes(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return each consumer's email changes, dating the stored email at its ``updated_at``."""
    event_emails = with_payload(filter_attributable_events(events), "email").select(
        "id", "event_time", "email"
    )
    observations = (
        event_emails.union(stored.select("id", "updated_at", "email"))
        .withColumn("email", normalise_email(col("email")))
        .where("email IS NOT NULL")
        .groupBy("id", col("event_time").alias("changed_at"))
        .agg(F.max("email").alias("new_email"))
    )
    timeline = Timeline.of(observations, ["id"], ["changed_at"])
    with_old_email = timeline.annotate(old_email=lag_scan("new_email")).rows()
    return with_old_email.where("old_email <> new_email").select(
        "id", "changed_at", "old_email", "new_email"
    )


def get_status_as_of_non_status_events(
    events: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each non-status event to the consumer's status as of the event time."""
    non_status_events = filter_attributable_events(events).where(
        status_from_reason(col("reason")).isNull()
    )
    status_history = changes.selectExpr(
        "id", "status AS status_then", "valid_from AS status_since"
    )
    return as_of_join(
        non_status_events.select("id", "reason", "event_time"),
        "event_time",
        status_history,
        "status_since",
        ["id"],
    )


def count_daily_statuses(
    changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count entries, exits and end-of-day consumers per day and status.

    Only the changes are counted; end-of-day totals come from a running sum over one row per day.
    """
    previous_day = first_day - DAY
    entry_and_exit = array(
        build_struct(status=col("status"), entered_count=1, left_count=0),
        build_struct(status=col("old_status"), entered_count=0, left_count=1),
    )
    day = greatest(utc_day("valid_from"), lit(previous_day)).alias("day")
    deltas = changes.select(day, inline(entry_and_exit)).where("status IS NOT NULL")
    cumulative_window = Window.partitionBy("status").orderBy("day")
    return (
        daily_totals(deltas, previous_day, last_day)
        .withColumn(
            "consumer_count",
            F.sum(expr("entered_count - left_count")).over(cumulative_window),
        )
        .where(col("day") >= first_day)
        .withColumnRenamed("day", "calendar_day")
    )


def summarize_transitions(periods: DataFrame) -> DataFrame:
    """Return the frequency of each status transition and the median time in the prior status."""
    transition_keys = ["from_status", "to_status"]
    transitions = stage(
        periods.where("valid_to IS NOT NULL").select(
            "id",
            col("status").alias("from_status"),
            col("next_status").alias("to_status"),
            elapsed_time("valid_from", "valid_to", SECOND).alias("seconds"),
        )
    ).frame
    counts = transitions.groupBy(*transition_keys).agg(
        count("*").alias("transition_count"),
        count_distinct("id").alias("consumer_count"),
    )
    # This window processes only one row per status pair.
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_status"))
    shares = counts.withColumn("share", col("transition_count") / outgoing_total)
    return shares.join(
        exact_median(transitions, transition_keys, "seconds", "median_seconds"),
        transition_keys,
    )


def compute_cohort_retention(
    changes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute how many consumers are enabled at each month end, by month first enabled."""
    enabled_delta = when(col("status") == ENABLED, 1).when(
        col("old_status") == ENABLED, -1
    )
    # Pre-aggregate to at most one row per consumer per month, however often the status changes.
    by_consumer = (
        changes.select(
            "id", utc_month("valid_from").alias("month"), enabled_delta.alias("change")
        )
        .where(col("change").isNotNull() & (col("month") <= last_month))
        .groupBy("id", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("id")))
    )
    by_cohort = (
        by_consumer.where(col("cohort_month") >= first_month)
        .groupBy("cohort_month", months_apart("cohort_month", "month").alias("age"))
        .agg(count("*").alias("consumers"), F.sum("change").alias("change"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    max_age = months_apart("cohort_month", lit(last_month))
    running_totals = by_cohort.select(
        "cohort_month",
        "age",
        coalesce(lead("age").over(cohort_window) - 1, max_age).alias("holds_until"),
        first("consumers").over(cohort_window).alias("cohort_size"),
        F.sum("change").over(cohort_window).alias("enabled_count"),
    )
    return running_totals.select(
        "cohort_month",
        explode(sequence("age", "holds_until")).alias("months_since"),
        "cohort_size",
        "enabled_count",
        (col("enabled_count") / col("cohort_size")).alias("retention"),
    )


def compute_reactivation_curve(periods: DataFrame, now: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of time to reactivation for disabled consumers.

    Periods that are still open or end in closure are right-censored: they count as at risk for
    their observed duration.
    """
    cutoff = timestamp_literal(now)
    duration_days = floor(
        elapsed_time("valid_from", least("valid_to", cutoff), DAY)
    ).cast("int")
    is_reactivated = (col("next_status") == ENABLED) & (col("valid_to") < cutoff)
    by_duration = (
        periods.where((col("status") == DISABLED) & (col("valid_from") < cutoff))
        .groupBy(duration_days.alias("spell_days"))
        .agg(count("*").alias("spells"), count_if(is_reactivated).alias("reactivated"))
    )
    # The unpartitioned windows are safe: one row per duration in days, regardless of period count.
    at_risk = F.sum("spells").over(Window.orderBy(desc("spell_days")))
    survival = product(expr("1 - reactivated / at_risk")).over(
        Window.orderBy("spell_days")
    )
    return (
        by_duration.select("spell_days", at_risk.alias("at_risk"), "reactivated")
        .where("reactivated > 0")
        .withColumn("still_disabled", survival)
    )


def find_flapping_consumers(
    changes: DataFrame, window_duration: timedelta = DAY, min_transitions: int = 3
) -> DataFrame:
    """Find consumers with at least ``min_transitions`` status changes in ``window_duration``."""
    transitions = changes.where("old_status IS NOT NULL")
    rolling_counts = trailing_count(
        transitions, ["id"], "valid_from", window_duration, "recent_flips"
    )
    peak_at = F.min(struct(-col("recent_flips"), "valid_from"))["valid_from"]
    return (
        rolling_counts.groupBy("id")
        .agg(
            F.max("recent_flips").alias("peak_flips"),
            peak_at.alias("peak_at"),
            count("*").alias("total_flips"),
        )
        .where(col("peak_flips") >= min_transitions)
    )


def _changes(events: DataFrame) -> Timeline:
    status_ranks = (
        filter_status_events(filter_attributable_events(events))
        .groupBy("id", col("event_time").alias("valid_from"))
        .agg(F.max(status_rank(col("status"))).alias("rank"))
    )
    rank, old_rank = col("rank"), col("old_rank")
    return (
        Timeline.of(status_ranks, ["id"], ["valid_from"])
        .annotate(old_rank=lag_scan("rank"))
        .where(~rank.eqNullSafe(old_rank))
        .with_columns(
            status=status_from_rank(rank), old_status=status_from_rank(old_rank)
        )
    )
