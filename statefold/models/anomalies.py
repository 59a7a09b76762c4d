"""Anomaly detection that ranks consumers by deviation from typical activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from statefold.functions.contacts import normalise_email, normalise_phone
from statefold.functions.status import status_from_reason, status_rank
from statefold.functions.times import DAY, HOUR, shift_timestamp
from statefold.operators.joins import lookup_join
from statefold.operators.timeline import (
    Timeline,
    last_non_null,
    row_number_scan,
    lag_scan,
)
from statefold.plans.events import filter_attributable_events, with_payload
from statefold.staging import stage

_TIME_GAP_BUCKETS = {
    "within a minute": timedelta(minutes=1),
    "within an hour": HOUR,
    "within a day": DAY,
}
_CHANGE_COUNT_COLUMNS = {
    "status": "status_flips",
    "email": "email_changes",
    "phone": "phone_changes",
}


def rank_unusual_activity(events: DataFrame) -> DataFrame:
    """Return each consumer's anomaly ``score`` and ``rank``, where 1 is the most anomalous.

    Each event is classified as a transition by its effect on status and contact details and by
    the time since the previous event. A bigram frequency model gives rarer pairs of consecutive
    transitions a higher surprisal. ``score`` is the z-score of a consumer's total surprisal
    against the same number of typical transitions, so a long history is not anomalous in itself.
    ``main_pattern`` is the bigram that contributes most to the score.
    """
    change_counts = {
        name: count_if(f"{field}_changed")
        for field, name in _CHANGE_COUNT_COLUMNS.items()
    }
    # A consumer has at most one row per pattern, regardless of its event count.
    pattern_counts = stage(
        _extract_event_patterns(events)
        .groupBy("id", "pattern")
        .agg(
            F.count("*").alias("times"),
            *[count.alias(name) for name, count in change_counts.items()],
        )
    ).frame

    excess_surprisal = col("times") * col("oddness")
    scored = (
        lookup_join(
            pattern_counts,
            stage(_surprisal_z_scores(pattern_counts)),
            ["pattern"],
            "inner",
            salt_by=["id"],
        )
        .groupBy("id")
        .agg(
            F.sum("times").alias("event_count"),
            *[F.sum(name).alias(name) for name in change_counts],
            F.round(F.sum(excess_surprisal) / sqrt(F.sum("times")), 6).alias("score"),
            F.max(struct(excess_surprisal, "pattern"))["pattern"].alias("main_pattern"),
        )
    )
    by_score_desc = Timeline.of(
        scored.withColumn("order", -col("score")), [], ["order", "id"]
    )
    return (
        by_score_desc.annotate(rank=row_number_scan())
        .rows()
        .select("rank", *scored.columns)
    )


def _extract_event_patterns(events: DataFrame) -> DataFrame:
    """Deduplicate events and add change flags and ``pattern`` (previous and current transition)."""
    # Change detection only needs equality, so encode strings as numbers to reduce shuffle size.
    deduplicated = (
        with_payload(filter_attributable_events(events), "email", "phone")
        .withColumns(
            {
                "email": normalise_email(col("email")),
                "phone": normalise_phone(col("phone")),
            }
        )
        .select(
            "id",
            "event_time",
            status_rank(status_from_reason(col("reason"))).alias("status"),
            when(col("email").isNotNull(), xxhash64("email")).alias("email"),
            when(col("phone").isNotNull(), xxhash64("phone")).alias("phone"),
        )
        .distinct()
    )
    change_flags = {
        f"{field}_changed": col(field) != col(f"known_{field}")
        for field in _CHANGE_COUNT_COLUMNS
    }
    transitions = (
        Timeline.of(deduplicated, ["id"], ["event_time", *_CHANGE_COUNT_COLUMNS])
        .annotate(
            time_before=lag_scan("event_time"),
            **{
                f"known_{field}": last_non_null(field)
                for field in _CHANGE_COUNT_COLUMNS
            },
        )
        .with_columns(**change_flags)
        .with_columns(step=_classify_transition())
        .annotate(step_before=lag_scan("step"))
    )
    pattern = concat_ws(" > ", coalesce("step_before", lit("start")), "step")
    return transitions.rows().withColumn("pattern", pattern)


def _classify_transition() -> Column:
    """One of two dozen descriptions, such as "status flip, new contact, within a minute"."""
    status_label = (
        when(col("status_changed"), "status flip")
        .when(col("status").isNotNull(), "status set")
        .otherwise("no status")
    )
    contact_label = when(col("email_changed") | col("phone_changed"), "new contact")
    time_gap_labels = [
        when(col("event_time") <= shift_timestamp("time_before", max_gap), label)
        for label, max_gap in _TIME_GAP_BUCKETS.items()
    ]
    return concat_ws(", ", status_label, contact_label, coalesce(*time_gap_labels))


def _surprisal_z_scores(pattern_counts: DataFrame) -> DataFrame:
    """Compute the z-score of each pattern's surprisal.

    Each consumer counts once per pattern, so one high-volume account cannot skew the baseline.
    """
    # An unpartitioned window is safe here: there is one row per pattern, and at most 600 patterns.
    global_window = Window.partitionBy()
    probability = col("share")
    surprisal = -log2("share")
    deviation = col("deviation")
    stddev = sqrt(F.sum(probability * deviation**2).over(global_window))
    return (
        pattern_counts.groupBy("pattern")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(global_window))
        .withColumn(
            "deviation",
            F.round(surprisal - F.sum(probability * surprisal).over(global_window), 9),
        )
        .select(
            "pattern",
            coalesce(try_divide(deviation, stddev), lit(0.0)).alias("oddness"),
        )
    )
