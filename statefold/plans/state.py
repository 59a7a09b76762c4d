"""Merge rules for the consumer table, and dry runs that show the effect of applying them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from statefold.functions.status import CLOSED, status_from_reason
from statefold.functions.times import utc_year
from statefold.functions.values import concat_matching_names
from statefold.operators.latest import latest_per_key
from statefold.operators.merge import (
    MergePolicy,
    UpdateRule,
    merge_actions,
    route_changes,
    before_image,
    upsert,
)
from statefold.plans.events import filter_attributable_events, get_latest_changes
from statefold.schema import CONSUMER_SCHEMA

_COLUMNS_PRESERVED_ON_CLOSE = (
    "id",
    "created_at",
    "enabled_at",
    "disabled_at",
    "created_at_year",
)

# A close event overwrites the whole profile: attributes it omits are set to null.
CLOSE_RULE = UpdateRule(
    "closed",
    f"status = '{CLOSED}'",
    tuple(
        name
        for name in CONSUMER_SCHEMA.names
        if name not in _COLUMNS_PRESERVED_ON_CLOSE
    ),
)

# Enabling or disabling leaves the profile unchanged, and may reopen a closed account.
STATUS_CHANGE_RULE = UpdateRule(
    "status",
    f"status <> '{CLOSED}'",
    ("status", "source", "agent", "updated_at", "enabled_at", "disabled_at"),
)

LAST_LOAD_WINS = MergePolicy("id", (CLOSE_RULE, STATUS_CHANGE_RULE))
LATEST_EVENT_WINS = replace(
    LAST_LOAD_WINS, guard="change.updated_at >= stored.updated_at"
)


def apply_events(
    stored: DataFrame, events: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return ``stored`` with each consumer's latest event upserted, without validation.

    The latest event is selected even if it sets no status, in which case the consumer is unchanged.
    ``extra_columns`` are passed to :func:`~statefold.operators.merge.upsert`.
    """
    return upsert(
        stored,
        route_changes(get_latest_changes(events), LAST_LOAD_WINS),
        LAST_LOAD_WINS,
        **extra_columns,
    )


def count_merge_actions(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Count consumers by merge action and creation year, without reading payloads."""
    latest = latest_per_key(
        filter_attributable_events(events), ["id"], ["event_time", "reason"], carry=()
    )
    changes = latest.select(
        "id",
        status_from_reason(col("reason")).alias("status"),
        utc_year("event_time").alias("created_at_year"),
    )
    return (
        merge_actions(stored, changes, LAST_LOAD_WINS, "created_at_year")
        .groupBy("merge_action", "created_at_year")
        .agg(count("*").alias("consumer_count"))
    )


def build_change_feed(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per consumer that the merge inserts or changes, listing the affected columns.

    The before and after images both come from the merge join, so the table is read once.
    """
    old_row = col("old")
    existed = old_row["id"].isNotNull()
    changed = {
        name: existed & ~old_row[name].eqNullSafe(col(name))
        for name in CONSUMER_SCHEMA.names
    }
    erased = {
        name: old_row[name].isNotNull() & col(name).isNull()
        for name in CONSUMER_SCHEMA.names
    }
    feed = apply_events(stored, events, old=before_image()).select(
        "id",
        when(existed, "update").otherwise("insert").alias("change_type"),
        old_row["status"].alias("old_status"),
        col("status").alias("new_status"),
        concat_matching_names(changed).alias("changed_columns"),
        concat_matching_names(erased).alias("erased_columns"),
        coalesce(col("updated_at") < old_row["updated_at"], lit(False)).alias(
            "went_back"
        ),
    )
    return feed.where("change_type = 'insert' OR changed_columns <> ''")
