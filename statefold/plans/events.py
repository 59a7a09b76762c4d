"""Transform raw events into typed change rows that match the consumer table schema."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from statefold.functions.status import (
    STATUS_BY_REASON,
    audit_columns,
    lifecycle_columns,
    status_from_reason,
)
from statefold.functions.times import timestamp_literal, parse_date, parse_timestamp
from statefold.interval import Interval
from statefold.operators.columns import with_columns_once
from statefold.operators.flatten import JsonField, flatten_json
from statefold.operators.latest import latest_per_key
from statefold.schema import CONSUMER_SCHEMA

# JSON path of each payload attribute. The first element of both arrays is only a tag.
PAYLOAD_FIELDS = {
    "email": JsonField("email"),
    "phone": JsonField("phone"),
    "name1": JsonField("name1"),
    "name2": JsonField("name2"),
    "birth_text": JsonField("dateOfBirth"),
    "source": JsonField("source"),
    "agent": JsonField("agent"),
    "payload_reason": JsonField("reason"),
    "address_line1": JsonField("address", 1, "line1"),
    "address_line2": JsonField("address", 1, "line2"),
    "address_city": JsonField("address", 1, "city"),
    "address_state": JsonField("address", 1, "state"),
    "address_zip": JsonField("address", 1, "zip"),
    "email_verification_status": JsonField("emailVerificationInfo", 1, "status"),
    "verified_text": JsonField("emailVerificationInfo", 1, "verifiedAt"),
}

# Chronological sort key for a consumer's events. Reason and payload break ties deterministically.
EVENT_ORDER = ("event_time", "reason", "event")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` if absent by parsing ``timestamp``; unparseable values become null."""
    if "event_time" in events.columns:
        return events
    return with_columns_once(events, event_time=parse_timestamp(col("timestamp")))


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp."""
    return with_event_time(events).where(col("event_time").isNotNull())


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Return events with the non-null id and valid timestamp needed for consumer history."""
    return filter_timestamped_events(events).where(col("id").isNotNull())


def filter_status_events(events: DataFrame) -> DataFrame:
    """Return events that set a status, adding the ``status`` column."""
    reason = col("reason")
    return events.where(reason.isin(*STATUS_BY_REASON)).withColumn(
        "status", status_from_reason(reason)
    )


def filter_by_interval(events: DataFrame, interval: Interval) -> DataFrame:
    """Return events within ``interval``, adding ``event_time``.

    A valid timestamp starts with its local date, which is within a day of the UTC date. A range
    filter on the raw string can therefore be pushed down to a columnar scan before any parsing.
    """
    lower_bound = _format_shifted_date(interval.start, -1)
    upper_bound = _format_shifted_date(interval.end, +1) + "~"
    candidates = with_event_time(
        events.where(col("timestamp").between(lower_bound, upper_bound))
    )
    return candidates.where(
        col("event_time").between(
            timestamp_literal(interval.start), timestamp_literal(interval.end)
        )
    )


def with_payload(events: DataFrame, *names: str) -> DataFrame:
    """Add the named payload attributes as string columns, defaulting to all attributes."""
    fields = {name: PAYLOAD_FIELDS[name] for name in names or PAYLOAD_FIELDS}
    return flatten_json(events, "event", fields)


def get_parsed_attribute_names(events: DataFrame) -> list[str]:
    """Return the payload attribute names if all are already parsed, otherwise an empty list."""
    return list(PAYLOAD_FIELDS) if PAYLOAD_FIELDS.keys() <= set(events.columns) else []


def typed_payload_columns() -> dict[str, Column]:
    """Return expressions for the non-string payload attributes; unparseable values become null."""
    return {
        "date_of_birth": parse_date(col("birth_text")),
        "email_verified_at": parse_timestamp(col("verified_text")),
    }


def to_change_rows(
    events: DataFrame,
    keep: Sequence[str] = (),
    statuses: Mapping[str, str] = STATUS_BY_REASON,
) -> DataFrame:
    """Map each event to a row in the consumer table schema, followed by the ``keep`` columns."""
    status = status_from_reason(col("reason"), statuses)
    event_time = col("event_time")
    derived_columns = {
        "status": status,
        **typed_payload_columns(),
        **audit_columns(event_time),
        **lifecycle_columns(status, event_time),
    }
    flattened = with_event_time(events)
    if not get_parsed_attribute_names(events):
        flattened = flatten_json(flattened, "event", PAYLOAD_FIELDS, for_filters=False)
    return flattened.withColumns(derived_columns).select(*CONSUMER_SCHEMA.names, *keep)


def get_latest_changes(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the change row for each id's latest event, treating null ids as a single key.

    Deduplication uses only envelope fields, so one payload is parsed per consumer rather than per
    event. ``aggregates`` are computed over each id's events in the same pass.
    """
    parsed_columns = get_parsed_attribute_names(events)
    latest_events = latest_per_key(
        filter_timestamped_events(events),
        ["id"],
        EVENT_ORDER,
        parsed_columns,
        **aggregates
    )
    return to_change_rows(latest_events, keep=[*aggregates])


def _format_shifted_date(timestamp: datetime, offset_days: int) -> str:
    ordinal = min(max(timestamp.toordinal() + offset_days, 1), date.max.toordinal())
    return date.fromordinal(ordinal).isoformat()
