"""Rebuild consumer state from the full event history, independent of batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    inline,
    posexplode,
    struct,
    when,
)

from statefold.functions.values import any_of
from statefold.operators.merge import compact_changes, row_versions, upsert
from statefold.operators.skew import summarise_by_key
from statefold.plans.events import (
    EVENT_ORDER,
    filter_attributable_events,
    to_change_rows,
    filter_status_events,
)
from statefold.plans.state import LAST_LOAD_WINS
from statefold.schema import ADDRESS_COLUMNS, CONSUMER_SCHEMA, VERIFICATION_COLUMNS

# Profile columns, grouped so that related values always come from the same record.
_PROFILE_COLUMN_GROUPS = (
    *[
        (name,)
        for name in ("status", "email", "phone", "name1", "name2", "date_of_birth")
    ],
    ADDRESS_COLUMNS,
    ("source",),
    ("agent",),
    VERIFICATION_COLUMNS,
)


def latest_non_null(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate to ``order_by`` and ``columns`` of the latest row with any non-null ``columns``."""
    has_value = any_of(col(name).isNotNull() for name in columns)
    return F.max(when(has_value, struct(*order_by, *columns)))


def replay_events(events: DataFrame) -> DataFrame:
    """Rebuild the table from scratch, as if events were loaded one by one in event-time order."""
    return _compute_net_changes(events).select(CONSUMER_SCHEMA.names)


def roll_forward(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Apply ``events`` to ``snapshot``, as if they were loaded one by one in event-time order."""
    return upsert(snapshot, _compute_net_changes(events), LAST_LOAD_WINS)


def build_row_history(events: DataFrame) -> DataFrame:
    """Return each row version in :func:`replay_events`, valid from ``updated_at`` to ``valid_to``.

    Events with the same timestamp and reason match the same merge rule, so only the first and last
    affect the result. They are numbered up front to avoid storing or sorting payloads later.
    """
    payload = struct("event")
    order_by = ("event_time", "reason", "turn")
    effective_events = (
        filter_status_events(filter_attributable_events(events))
        .groupBy("id", "event_time", "reason")
        .agg(array_distinct(array(F.min(payload), F.max(payload))).alias("ends"))
        .select(
            "id",
            "event_time",
            "reason",
            posexplode("ends.event").alias("turn", "event"),
        )
    )
    versions = row_versions(
        to_change_rows(effective_events, keep=order_by), LAST_LOAD_WINS, order_by
    )
    versions_with_duration = versions.where("valid_to IS DISTINCT FROM updated_at")
    return versions_with_duration.select(*CONSUMER_SCHEMA.names, "valid_to")


def consolidate_profiles(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Build each consumer's profile from the latest non-null value of every attribute.

    Unlike the merge, an event never nulls out attributes it omits. The stored row is treated as a
    record at its ``updated_at``, ordered before any event with the same timestamp.
    """
    stored_rows = stored.select(
        "id", struct(*CONSUMER_SCHEMA.names[1:]).alias("stored")
    )
    event_rows = filter_attributable_events(events).select("id", *EVENT_ORDER)
    sources = event_rows.unionByName(stored_rows, allowMissingColumns=True)
    return summarise_by_key(sources, "id", _aggregate_profiles)


def _aggregate_profiles(sources: DataFrame) -> DataFrame:
    """Aggregate profiles from rows that each hold either an event or a ``stored`` consumer."""
    coalesced = {
        name: coalesce(f"stored.{name}", name) for name in CONSUMER_SCHEMA.names[1:]
    }
    records = to_change_rows(sources, keep=["reason", "event", "stored"]).withColumns(
        {**coalesced, "is_event": col("stored").isNull()}
    )
    order_by = ("updated_at", "is_event", "reason", "event")
    latest = records.groupBy("id").agg(
        *[
            latest_non_null(group, order_by).alias(f"newest_{group[0]}")
            for group in _PROFILE_COLUMN_GROUPS
        ],
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )
    attributes = [
        f"newest_{group[0]}.{name}"
        for group in _PROFILE_COLUMN_GROUPS
        for name in group
    ]
    return latest.select("id", *attributes, "created_at", "updated_at")


def _compute_net_changes(events: DataFrame) -> DataFrame:
    """Compact each consumer's events into a single equivalent change row.

    Only a consumer's first event and the last event matching each merge rule affect the result.
    They are selected in a single aggregation, and only their payloads are parsed.
    """
    event = struct(*EVENT_ORDER)
    last_by_rule = [
        F.max(when(expr(rule.condition), event)) for rule in LAST_LOAD_WINS.rules
    ]
    effective_events = (
        filter_status_events(filter_attributable_events(events))
        .groupBy("id")
        .agg(array(F.min(event), *last_by_rule).alias("events"))
        .select("id", inline(array_distinct(array_compact("events"))))
    )
    changes = to_change_rows(effective_events, keep=EVENT_ORDER)
    return compact_changes(changes, LAST_LOAD_WINS, EVENT_ORDER)
