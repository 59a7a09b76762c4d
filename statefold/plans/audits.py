"""Audits of discrepancies between the event log and the consumer table.

A load deduplicates to one event per consumer and lets it update only some columns. These reports
measure the resulting data loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from statefold.functions.status import status_from_reason
from statefold.functions.values import build_struct
from statefold.operators.latest import latest_per_key
from statefold.operators.merge import upsert
from statefold.operators.skew import summarise_by_key
from statefold.plans.events import (
    EVENT_ORDER,
    filter_attributable_events,
    get_latest_changes,
    filter_status_events,
    with_payload,
)
from statefold.plans.rebuild import latest_non_null
from statefold.plans.state import LAST_LOAD_WINS

CONTACT_ATTRIBUTES = (
    "email",
    "phone",
    "name1",
    "address_line1",
    "address_zip",
    "email_verification_status",
)

_STATUS_ORDER = ("event_time", "reason")


def masked_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Find status changes in ``batch`` that a load discards for a later event with no status."""
    events = filter_attributable_events(batch).withColumn(
        "status", status_from_reason(col("reason"))
    )
    latest = latest_per_key(
        events,
        ["id"],
        _STATUS_ORDER,
        ["status"],
        lost=latest_non_null(["status"], _STATUS_ORDER),
    )
    masked = latest.where("status IS NULL AND lost IS NOT NULL").select(
        "id",
        col("lost.status").alias("lost_status"),
        col("lost.event_time").alias("lost_at"),
        col("reason").alias("masking_reason"),
        col("event_time").alias("masking_at"),
    )
    return masked.join(
        stored.select("id", col("status").alias("stored_status")), "id", "left"
    )


def dropped_attributes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Find the latest contact values in ``batch`` that are missing from the table after merging."""
    events = filter_attributable_events(batch).select("id", *EVENT_ORDER)
    return summarise_by_key(events, "id", lambda df: _dropped_attributes(stored, df))


def _dropped_attributes(stored: DataFrame, events: DataFrame) -> DataFrame:
    latest = {
        f"newest_{name}": latest_non_null([name], EVENT_ORDER)
        for name in CONTACT_ATTRIBUTES
    }
    # Payloads are only needed as tie-breakers, so drop them from the aggregation output.
    pruned = {
        name: value.dropFields("reason", "event") for name, value in latest.items()
    }
    changes = get_latest_changes(with_payload(events, *CONTACT_ATTRIBUTES), **pruned)
    comparisons = [
        build_struct(
            attribute_name=name,
            event_value=col(f"delivered.newest_{name}.{name}"),
            event_time=col(f"delivered.newest_{name}.event_time"),
            table_value=col(name),
        )
        for name in CONTACT_ATTRIBUTES
    ]
    return (
        upsert(stored, changes, LAST_LOAD_WINS, delivered=struct(*latest))
        .select("id", inline(array(*comparisons)))
        .where("event_value IS NOT NULL AND event_value IS DISTINCT FROM table_value")
    )


def reconcile(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each consumer's stored status with the latest in the log and add a ``verdict``."""
    latest = latest_per_key(
        filter_status_events(filter_attributable_events(events)),
        ["id"],
        _STATUS_ORDER,
        ["status"],
    )
    log_statuses = latest.selectExpr(
        "id", "status AS log_status", "event_time AS log_at"
    )
    table_statuses = stored.selectExpr(
        "id", "status AS table_status", "updated_at AS table_at"
    )
    verdict = (
        when(col("table_at").isNull(), "only_in_log")
        .when(col("log_at").isNull(), "only_in_table")
        .when(col("table_at") > col("log_at"), "table_ahead")
        .when(col("table_status") != col("log_status"), "status_differs")
        .when(col("table_at") < col("log_at"), "time_behind")
        .otherwise("in_step")
    )
    return table_statuses.join(log_statuses, "id", "full").withColumn(
        "verdict", verdict
    )
