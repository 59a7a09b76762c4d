"""Derive consumer status from event reasons, along with audit and lifecycle timestamps."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, when

from statefold.functions.times import utc_year

ENABLED, DISABLED, CLOSED = STATUSES = ("enabled", "disabled", "closed")

# Envelope reasons that set a status. Producers send "Updated" when an account is closed.
STATUS_BY_REASON = {"Enabled": ENABLED, "Disabled": DISABLED, "Updated": CLOSED}

# Tie-break order for statuses set at the same timestamp, lowest precedence first.
PRECEDENCE = (DISABLED, ENABLED, CLOSED)


def status_from_reason(
    reason: Column, mapping: Mapping[str, str] = STATUS_BY_REASON
) -> Column:
    """Map a reason to a status by exact match; return null for unmapped reasons."""
    return coalesce(*[when(reason == name, status) for name, status in mapping.items()])


def status_rank(status: Column) -> Column:
    """Return a status's 1-based precedence rank. Numeric ranks aggregate without a sort."""
    return coalesce(
        *[when(status == name, rank) for rank, name in enumerate(PRECEDENCE, 1)]
    )


def status_from_rank(rank: Column) -> Column:
    """Map a rank back to its status; the inverse of :func:`status_rank`."""
    return coalesce(
        *[when(rank == index, name) for index, name in enumerate(PRECEDENCE, 1)]
    )


def effective_status(last_set_at: Mapping[str, Column]) -> Column:
    """Return the most recently set status, breaking ties by precedence, or null if none was set."""
    latest_time = greatest(*last_set_at.values())
    return coalesce(
        *[when(last_set_at[name] == latest_time, name) for name in reversed(PRECEDENCE)]
    )


def audit_columns(event_time: Column) -> dict[str, Column]:
    """Derive the created and updated timestamps and the partition year from the event time."""
    return {
        "created_at": event_time,
        "updated_at": event_time,
        "created_at_year": utc_year(event_time),
    }


def lifecycle_columns(status: Column, event_time: Column) -> dict[str, Column]:
    """Build ``enabled_at``, ``disabled_at`` and ``closed_at``, null unless ``status`` matches."""
    return {f"{name}_at": when(status == name, event_time) for name in STATUSES}
