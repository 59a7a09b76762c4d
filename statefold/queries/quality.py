"""Data-quality reports on the event log and the consumer table."""

from pyspark.sql import DataFrame, SparkSession

from statefold.operators.checks import schema_report
from statefold.plans import gate, quality
from statefold.queries.dates import NOW
from statefold.queries.sql_views import (
    check_results_sql,
    with_shared_views,
    is_valid_email_sql,
)
from statefold.queries.workspace import read_history
from statefold.schema import CONSUMER_SCHEMA
from statefold.sources.dataset import read_consumers, read_event_log

QUALITY_REPORT_SQL = with_shared_views(f"""
    SELECT *, violations = 0 AS passed,
        check_no IS NOT DISTINCT FROM min(check_no) FILTER (violations > 0) OVER () AS stops_load
    FROM {check_results_sql("history", "history_changes")}""")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load checks on the full history and flag the one that would abort the load.

    Returns eight rows: four checks on the events, then four on each consumer's latest change.
    """
    return gate.build_quality_gate_report(read_history(spark, data_dir))


CHECK_COMPLETENESS_SQL = with_shared_views("""
    SELECT received_at::DATE AS received_day, column_name, count(*) AS row_count,
        count(*) - count(value) AS violations, violations = 0 AS passed
    FROM (SELECT received_at, unnest(['id', 'event', 'reason', 'timestamp']) AS column_name,
              unnest([id, event, reason, timestamp]) AS value
          FROM log)
    GROUP BY 1, 2""")


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing required envelope fields by day received.

    Returns one row per day and field. Only nulls count as missing, not empty or unparseable
    strings.
    """
    return quality.count_missing_fields_by_day(read_event_log(spark, data_dir))


CHECK_ACCURACY_SQL = with_shared_views(f"""
    SELECT *, count(*) AS row_count
    FROM (SELECT 'events' AS origin, id, email FROM log
          UNION ALL SELECT 'table', id, email FROM stored)
    WHERE NOT {is_valid_email_sql("email")} GROUP BY ALL""")


def check_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed email addresses in the event log and the consumer table.

    Returns one row per origin, id and email. Unlike the load checks, this includes events that
    were corrected by a later event.
    """
    events = read_event_log(spark, data_dir)
    consumers = read_consumers(spark, data_dir)
    return quality.find_malformed_emails(events, consumers)


CHECK_CONSISTENCY_SQL = with_shared_views(
    """
    SELECT 'events' AS origin, id, count(*) AS row_count FROM log WHERE inconsistent GROUP BY id
    UNION ALL
    SELECT 'table', id, count(*) FROM stored
    WHERE email_verification_status = 'verified' AND email_verified_at IS NULL GROUP BY id"""
)


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumers marked verified without a verification timestamp, in the log and the table.

    Returns one row per origin and id. Unparseable timestamps count as missing.
    """
    events = read_event_log(spark, data_dir)
    consumers = read_consumers(spark, data_dir)
    return quality.find_verified_without_timestamp(events, consumers)


CHECK_UNIQUENESS_SQL = """
    SELECT id, count(*) AS row_count, count(DISTINCT [reason, timestamp, event]) AS distinct_events
    FROM consumer_events GROUP BY id HAVING count(*) > 1"""


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the event log, distinguishing separate events from redeliveries.

    For each id, ``row_count`` counts deliveries and ``distinct_events`` counts distinct envelopes.
    """
    return quality.find_duplicate_ids(read_event_log(spark, data_dir))


CHECK_TIMELINESS_SQL = with_shared_views("""
    SELECT subject, window_hours, latest_at,
        coalesce(latest_at > TIMESTAMP '2025-01-01' - to_hours(window_hours), false) AS passed
    FROM (SELECT 'event_time' AS subject, max(event_time) AS latest_at FROM log
          UNION ALL SELECT 'received_at', max(received_at) FROM log
          UNION ALL SELECT 'updated_at', max(updated_at) FROM stored),
        (VALUES (12), (48)) windows(window_hours)""")


def check_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest event, delivery and table update are under 12 and 48 hours old.

    Returns one row per subject and freshness window. A subject with no timestamps fails.
    """
    events = read_event_log(spark, data_dir)
    consumers = read_consumers(spark, data_dir)
    return quality.check_freshness(events, consumers, NOW, window_hours=(12, 48))


_DECLARED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS declared_type, "
    f"{not field.nullable} AS required, count(*) - count({field.name}) AS null_count FROM consumers"
    for field in CONSUMER_SCHEMA
)

CHECK_SCHEMA_SQL = f"""
    SELECT column_name, declared_type, required,
        replace(lower(column_type), 'varchar', 'string') LIKE declared_type || '%' AS type_matches,
        null_count, type_matches AND NOT (required AND null_count > 0) AS passed
    FROM ({_DECLARED_COLUMNS}) JOIN (DESCRIBE consumers) USING (column_name)"""


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the consumer table against its declared columns, types and NOT NULL constraints.

    Returns one row per declared column. Missing columns and type mismatches are reported without
    raising an exception.
    """
    return schema_report(
        read_consumers(spark, data_dir, as_found=True), CONSUMER_SCHEMA
    )


REJECTED_EVENTS_SQL = with_shared_views(
    "SELECT id, reason, timestamp, event, received_at, faults FROM log WHERE faults <> ''"
)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid events with all their errors, including events a load would silently drop.

    Validation errors are a null id, payload or reason, an unparseable timestamp, a malformed email,
    and a verification without a timestamp.
    """
    return gate.get_invalid_events(read_event_log(spark, data_dir))


LIFECYCLE_AUDIT_SQL = with_shared_views("""
    FROM (
        SELECT id, unnest([
            CASE WHEN updated_at < created_at THEN 'updated_before_created' END,
            CASE WHEN status = 'enabled' AND enabled_at IS NULL
                   OR status = 'disabled' AND disabled_at IS NULL
                   OR status = 'closed' AND closed_at IS NULL THEN 'status_time_missing' END,
            CASE WHEN enabled_at IS NOT NULL AND disabled_at IS NOT NULL
                 THEN 'enabled_and_disabled' END,
            CASE WHEN closed_at IS NOT NULL AND status <> 'closed' THEN 'reopened' END,
            CASE WHEN status NOT IN ('enabled', 'disabled', 'closed') THEN 'unknown_status' END,
            CASE WHEN created_at_year <> year(created_at) THEN 'wrong_year' END]) AS finding, status
        FROM stored)
    WHERE finding IS NOT NULL""")


def lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored consumers whose status and lifecycle timestamps are inconsistent.

    Returns one row per consumer and finding, such as ``reopened`` or
    ``updated_before_created``.
    """
    return quality.find_lifecycle_inconsistencies(read_consumers(spark, data_dir))


PAYLOAD_KEY_DRIFT_SQL = with_shared_views("""
    SELECT date_trunc('month', received_at)::DATE AS received_month, entry.key AS payload_key,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
             WHEN entry.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(entry.type)
             ELSE 'number' END AS value_kind,
        count(*) AS event_count,
        payload_key IN ('email', 'phone', 'name1', 'name2', 'dateOfBirth', 'address', 'source',
                        'emailVerificationInfo', 'agent', 'reason') AS known
    FROM (FROM log WHERE json_type(payload) = 'OBJECT'), json_each(payload) entry
    GROUP BY 1, 2, 3""")


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload keys and value types by month, flagging keys the table ignores.

    A key with ``known`` set to false, or a known key with a new value type, indicates upstream
    schema drift.
    """
    return quality.count_payload_keys_by_month(read_event_log(spark, data_dir))


CONFLICTING_EVENTS_SQL = with_shared_views("""
    FROM (
        SELECT id, event_time, count(DISTINCT [reason, event]) AS version_count,
            count(DISTINCT status) AS status_count,
            event_time = max(event_time) OVER (PARTITION BY id) AS is_latest
        FROM attributed GROUP BY id, event_time)
    WHERE version_count > 1""")


def conflicting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct events with the same consumer id and timestamp.

    These cannot be ordered by event time, so when ``is_latest`` is true, the tiebreaker determines
    the stored row. Exact duplicates are not conflicts.
    """
    return quality.find_conflicting_events(read_event_log(spark, data_dir))


CONSUMER_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""(
    WITH top AS (
        SELECT {field.name} AS value, count(*) AS copies FROM consumers WHERE value IS NOT NULL
        GROUP BY value ORDER BY copies DESC, value LIMIT 1)
    SELECT '{field.name}' AS column_name, count(*) - count(value) AS null_count,
        count(*) FILTER (trim(value, ' ') = '') AS blank_count,
        count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
        (SELECT value FROM top) AS top_value, coalesce((SELECT copies FROM top), 0) AS top_count
    FROM (SELECT {field.name} AS value FROM consumers))"""
    for field in CONSUMER_SCHEMA
    if field.dataType.typeName() == "string"
)


def consumer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table's string columns for missing, oversized and placeholder values.

    Returns one row per column, with exact counts and the most frequent value.
    """
    return quality.profile_text_columns(read_consumers(spark, data_dir))
