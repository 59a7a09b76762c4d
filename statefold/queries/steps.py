"""The individual steps of a load, exposed as queries for inspecting intermediate results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from statefold.functions.status import (
    audit_columns,
    lifecycle_columns,
    status_from_reason,
)
from statefold.functions.values import alias_columns
from statefold.operators import checks
from statefold.operators.merge import RULES, UpdateRule, route_changes, update
from statefold.plans import events, load, state
from statefold.queries.dates import CATCH_UP_INTERVAL
from statefold.queries.sql_views import CONSUMER_COLUMNS, with_shared_views, within
from statefold.queries.workspace import create_event_files, read_history
from statefold.schema import ADDRESS_COLUMNS, CONSUMER_SCHEMA
from statefold.sources.dataset import read_consumers, read_event_log
from statefold.sources.json_lines import read_json_events

SCAN_JSON_EVENTS_SQL = with_shared_views("""
    SELECT id, reason, timestamp, event, if(is_object, NULL, line_text) AS corrupt_text
    FROM lines WHERE NOT is_blank""")


def scan_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of JSON-lines files into envelopes, preserving corrupt records.

    Returns one row per non-blank line. A corrupt line has null fields and its raw text in
    ``corrupt_text``.
    """
    return read_json_events(spark, create_event_files(spark, data_dir).path)


FILTER_EVENT_INTERVAL_SQL = with_shared_views(
    f"SELECT id, reason, event_time, event FROM log WHERE {within(CATCH_UP_INTERVAL)}"
)


def filter_event_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the catch-up interval, accepting any supported timestamp format.

    Both bounds are inclusive. Timestamps without a time zone are treated as UTC, and events with
    unparseable timestamps are dropped.
    """
    batch_df = events.filter_by_interval(
        read_event_log(spark, data_dir), CATCH_UP_INTERVAL
    )
    return batch_df.select("id", "reason", "event_time", "event")


EXTRACT_PAYLOAD_SQL = with_shared_views(
    f"SELECT id, timestamp, {', '.join(events.PAYLOAD_FIELDS)} FROM log"
)


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's payload fields as string columns.

    Missing or malformed fields are null. If the payload is not a JSON object, all of its fields
    are null.
    """
    return _read_payload_columns(spark, data_dir, *events.PAYLOAD_FIELDS)


FLATTEN_ADDRESS_SQL = with_shared_views(
    f"SELECT id, timestamp, {', '.join(ADDRESS_COLUMNS)} FROM log"
)


def flatten_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the postal address in each event's payload into columns."""
    return _read_payload_columns(spark, data_dir, *ADDRESS_COLUMNS)


FLATTEN_VERIFICATION_SQL = with_shared_views(
    "SELECT id, timestamp, email_verification_status, verified_text FROM log"
)


def flatten_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the email verification details in each event's payload into columns."""
    return _read_payload_columns(
        spark, data_dir, "email_verification_status", "verified_text"
    )


CAST_PAYLOAD_TYPES_SQL = with_shared_views(
    "SELECT id, timestamp, birth_text, verified_text, date_of_birth, email_verified_at FROM log"
)


def cast_payload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's birth date and verification timestamp, keeping the raw strings."""
    raw_df = _read_payload_columns(spark, data_dir, "birth_text", "verified_text")
    return raw_df.withColumns(events.typed_payload_columns())


MAP_STATUS_SQL = with_shared_views("SELECT id, timestamp, reason, status FROM log")


def map_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event's reason to a consumer status."""
    status = status_from_reason(col("reason")).alias("status")
    return read_event_log(spark, data_dir).select("id", "timestamp", "reason", status)


DERIVE_AUDIT_COLUMNS_SQL = with_shared_views(
    "SELECT id, timestamp, created_at, updated_at, created_at_year FROM log"
)


def derive_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the audit timestamps and partition year that each event would set on insert."""
    events_df = events.with_event_time(read_event_log(spark, data_dir))
    return events_df.select(
        "id", "timestamp", *alias_columns(audit_columns(col("event_time")))
    )


DERIVE_LIFECYCLE_TIMES_SQL = with_shared_views(
    "SELECT id, status, enabled_at, disabled_at, closed_at FROM log"
)


def derive_lifecycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the lifecycle timestamp column that matches each event's status to its event time."""
    status = status_from_reason(col("reason"))
    timestamp_columns = lifecycle_columns(status, col("event_time"))
    events_df = events.with_event_time(read_event_log(spark, data_dir))
    return events_df.select(
        "id", status.alias("status"), *alias_columns(timestamp_columns)
    )


TRANSFORM_EVENTS_SQL = with_shared_views(f"SELECT {CONSUMER_COLUMNS} FROM log")


def transform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event to a typed change row with the consumer table's columns.

    No rows are dropped: unmapped reasons and unparseable timestamps or dates produce nulls.
    """
    return events.to_change_rows(read_event_log(spark, data_dir))


LATEST_PER_KEY_SQL = with_shared_views(f"""
    SELECT DISTINCT ON (id) {CONSUMER_COLUMNS} FROM log WHERE event_time IS NOT NULL
    ORDER BY event_time DESC, reason DESC NULLS LAST, event DESC NULLS LAST""")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change row for each consumer's latest event.

    The entire row is kept, even if its status is null. Ties are broken by reason, then payload,
    both descending.
    """
    return events.get_latest_changes(read_event_log(spark, data_dir))


ROUTE_BY_STATUS_SQL = with_shared_views("""
    SELECT id, status, updated_at, if(status = 'closed', 'closed', 'status') AS merge_rule
    FROM history_changes WHERE id IS NOT NULL AND status IS NOT NULL""")


def route_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge rule for each consumer's latest change, omitting changes that match none."""
    routed_df = route_changes(
        _read_latest_changes(spark, data_dir), state.LAST_LOAD_WINS
    )
    return routed_df.select(
        "id", "status", "updated_at", col(RULES)[0].alias("merge_rule")
    )


MERGE_CLOSED_SQL = with_shared_views("""
    FROM upserted SEMI JOIN stored USING (id)
    WHERE id IN (SELECT id FROM history_changes WHERE status = 'closed')""")


def merge_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows for existing consumers closed by their latest event."""
    return _apply_update_rule(spark, data_dir, state.CLOSE_RULE)


MERGE_STATUS_CHANGE_SQL = with_shared_views("""
    FROM upserted SEMI JOIN stored USING (id)
    WHERE id IN (SELECT id FROM history_changes WHERE status <> 'closed')""")


def merge_status_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows for existing consumers enabled or disabled by their latest event."""
    return _apply_update_rule(spark, data_dir, state.STATUS_CHANGE_RULE)


MERGE_INSERT_NEW_SQL = with_shared_views("FROM upserted ANTI JOIN stored USING (id)")


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the merge inserts for new consumers."""
    routed_df = route_changes(
        _read_latest_changes(spark, data_dir), state.LAST_LOAD_WINS
    )
    return routed_df.join(read_consumers(spark, data_dir), "id", "anti").select(
        CONSUMER_SCHEMA.names
    )


UPSERT_STATE_SQL = with_shared_views("FROM upserted")


def upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after upserting each consumer's latest event, without checks or writes.

    Closing replaces the profile, enabling and disabling update only the status columns, and new
    consumers are inserted with all columns. Nulls and older events also overwrite stored values.
    """
    return state.apply_events(
        read_consumers(spark, data_dir), read_history(spark, data_dir)
    )


MERGE_ACTION_COUNTS_SQL = with_shared_views("""
    SELECT CASE WHEN c.id IS NULL THEN 'untouched' WHEN c.status IS NULL THEN 'ignored'
                ELSE if(c.status = 'closed', 'closed', 'status')
                     || if(t.id IS NULL, '_insert', '_update') END AS merge_action,
        coalesce(t.created_at_year, c.created_at_year) AS created_at_year,
        count(*) AS consumer_count
    FROM stored t FULL JOIN (FROM history_changes WHERE id IS NOT NULL) c ON t.id = c.id
    GROUP BY 1, 2""")


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and count rows by merge action and partition year.

    Each consumer is counted once: as inserted or updated under one of the two rules, as
    ``ignored`` if the change has no status, or as ``untouched``.
    """
    return state.count_merge_actions(
        read_consumers(spark, data_dir), read_history(spark, data_dir)
    )


STAGE_ROW_COUNTS_SQL = with_shared_views("""
    SELECT (SELECT count(*) FROM stored) AS rows_before,
        (SELECT count(*) FROM history) AS event_count,
        (SELECT count(id) FROM history_changes) AS change_count,
        (SELECT count(*) FROM upserted) AS rows_after""")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the merge."""
    return load.count_rows_by_stage(
        read_consumers(spark, data_dir), read_history(spark, data_dir)
    )


PREVIEW_STATE_SQL = with_shared_views(
    f"FROM upserted ORDER BY id LIMIT {load.PREVIEW_ROWS}"
)


def preview_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the merged table, ordered by id."""
    return upsert_state(spark, data_dir).orderBy("id").limit(load.PREVIEW_ROWS)


DUPLICATE_KEYS_SQL = """
    SELECT id, count(*) AS row_count FROM consumer_events GROUP BY id HAVING count(*) > 1"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple events, which must be deduplicated before a merge."""
    return checks.find_duplicate_keys(read_event_log(spark, data_dir), "id")


LATEST_EVENT_TIME_SQL = with_shared_views(
    "SELECT max(event_time) AS latest_at FROM log"
)


def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time in the log."""
    events_df = events.with_event_time(read_event_log(spark, data_dir))
    return events_df.agg(F.max("event_time").alias("latest_at"))


def _read_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.get_latest_changes(read_history(spark, data_dir))


def _read_payload_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    events_df = read_event_log(spark, data_dir)
    return events.with_payload(events_df, *names).select("id", "timestamp", *names)


def _apply_update_rule(
    spark: SparkSession, data_dir: str, rule: UpdateRule
) -> DataFrame:
    policy = replace(state.LAST_LOAD_WINS, rules=(rule,))
    return update(
        read_consumers(spark, data_dir), _read_latest_changes(spark, data_dir), policy
    )
