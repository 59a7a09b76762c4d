"""Queries that run the streaming jobs against a stored feed.

The feed is replayed in several deliveries. A job processes each delivery and stops, then restarts
from its checkpoint for the next one, as if a scheduler ran it every few minutes.
"""

from pyspark.sql import DataFrame, SparkSession

from statefold.queries.dates import NOW
from statefold.queries.sql_views import (
    CONSUMER_COLUMNS,
    normalize_email_sql,
    with_shared_views,
)
from statefold.queries.workspace import create_populated_table
from statefold.sources.arrivals import stream_event_log, stream_lines
from statefold.sources.dataset import (
    read_consumers,
    read_event_lines,
    read_event_log,
    get_table_size_bytes,
)
from statefold.sources.json_lines import write_lines
from statefold.sources.replay import split_into_deliveries
from statefold.sources.table import choose_bucket_count
from statefold.staging import ScratchFolder, new_folder_path
from statefold.streaming.consumers import (
    ConsumerSessions,
    SuppressionFeed,
    VerificationReminders,
)
from statefold.streaming.ingest import ChangeIngest, EventDeduplication, StateUpsert
from statefold.streaming.job import StreamJob
from statefold.streaming.monitors import HourlyStatusCounts, QualityAlerts

_DELIVERIES = 3

STREAM_INGEST_CHANGES_SQL = with_shared_views(
    f"SELECT {CONSUMER_COLUMNS} FROM feed WHERE event_time IS NOT NULL"
)


def stream_ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming JSON event files as change rows, processing each line exactly once.

    Lines that are corrupt or lack a valid timestamp go to a side output. Returns the stored change
    rows.
    """
    job = ChangeIngest(spark, new_folder_path(spark, "changes"))
    with ScratchFolder(spark, "inbox") as input_dir:
        for delivery_df in split_into_deliveries(
            read_event_lines(spark, data_dir), _DELIVERIES
        ):
            write_lines(delivery_df, input_dir)
            job.catch_up(stream_lines(spark, input_dir))
    return job.result()


def stream_upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into the consumer table; late events never overwrite a newer status.

    Invalid events are quarantined. The final status, source, agent and ``updated_at`` do not depend
    on how events are batched. The profile columns do, as in any load.
    """
    job = StateUpsert(
        create_populated_table(spark, data_dir), new_folder_path(spark, "upsert")
    )
    return _run_with_replay(job, data_dir).result()


STREAM_DEDUPLICATE_EVENTS_SQL = with_shared_views(
    "SELECT DISTINCT id, reason, event_time, event FROM attributed"
)


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, no matter how often or how late an event is redelivered.

    Duplicates may use different timestamp formats. Events without an id or a valid timestamp are
    dropped.
    """
    return _run_with_replay(
        EventDeduplication(spark, new_folder_path(spark, "unique")), data_dir
    ).result()


STREAM_HOURLY_STATUS_COUNTS_SQL = with_shared_views("""
    SELECT date_trunc('hour', event_time) AS hour_start, coalesce(status, 'unmapped') AS status,
        count(*) AS event_count,
        count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_count
    FROM log WHERE event_time IS NOT NULL GROUP BY 1, 2""")


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by status and event-time hour, updating the counts as late events arrive.

    Reasons without a status count as ``unmapped``. An event is late if it is received more than an
    hour after its event time.
    """
    return _run_with_replay(
        HourlyStatusCounts(spark, new_folder_path(spark, "hourly")), data_dir
    ).result()


STREAM_QUALITY_ALERTS_SQL = with_shared_views(
    """
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(hours) AS window_start,
        count(*) AS event_count, count(*) FILTER (faults <> '') AS faulty_count,
        20 * faulty_count > event_count AS alert
    FROM (SELECT received_at, faults, unnest([0, 6, 12, 18]) AS hours FROM log) GROUP BY 1"""
)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the invalid event rate per 24-hour window of arrival time, alerting above 5%.

    The window slides every six hours, so a broken producer is detected before the next load fails.
    """
    return _run_with_replay(
        QualityAlerts(spark, new_folder_path(spark, "alerts")), data_dir
    ).result()


STREAM_CONSUMER_SESSIONS_SQL = with_shared_views("""
    WITH paused AS (
        SELECT id, event_time, reason, status, event_time - INTERVAL 30 MINUTE
            > lag(event_time) OVER (PARTITION BY id ORDER BY event_time) AS after_pause
        FROM attributed),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY event_time) AS burst
        FROM paused)
    SELECT id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS event_count,
        last(status ORDER BY event_time, reason) FILTER (status IS NOT NULL) AS final_status
    FROM numbered GROUP BY id, burst""")


def stream_consumer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each consumer's events and report the final status of each session.

    A gap of more than 30 minutes ends a session, and a late event may merge two sessions.
    """
    return _run_with_replay(
        ConsumerSessions(spark, new_folder_path(spark, "sessions")), data_dir
    ).result()


STREAM_SUPPRESSION_FEED_SQL = with_shared_views(f"""
    SELECT mail_to, min(event_time) AS first_at, max(event_time) AS last_at,
        count(*) AS event_count, bool_or(status = 'closed') AS any_closed
    FROM (SELECT event_time, e.status,
              unnest(list_distinct([{normalize_email_sql("e.email")}, {normalize_email_sql("t.email")}])) AS mail_to
          FROM attributed e LEFT JOIN stored t USING (id) WHERE e.status IN ('disabled', 'closed'))
    GROUP BY mail_to""")


def stream_suppression_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the email suppression list as consumers are disabled or closed.

    Both the address in the event and the stored address are listed. Re-enabling a consumer does
    not remove an address from the list.
    """
    job = SuppressionFeed(
        read_consumers(spark, data_dir), new_folder_path(spark, "suppressions")
    )
    return _run_with_replay(job, data_dir).result()


STREAM_VERIFICATION_REMINDERS_SQL = with_shared_views("""
    FROM (SELECT DISTINCT id, event_time AS pending_at, event_time + INTERVAL 72 HOUR AS due_at
          FROM attributed WHERE email_verification_status = 'pending') request
    WHERE due_at <= '2025-01-01' AND NOT EXISTS (
        FROM attributed answer WHERE answer.id = request.id
            AND email_verification_status = 'verified' AND event_time BETWEEN pending_at AND due_at)
    """)


def stream_verification_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reminders for email verifications still pending after three days.

    There is one row per overdue request. A verification completed by the deadline counts no matter
    how late its event arrives.
    """
    job = VerificationReminders(spark, new_folder_path(spark, "reminders"))
    _run_with_replay(job, data_dir)
    return job.result(NOW)


def _run_with_replay(job: StreamJob, data_dir: str) -> StreamJob:
    spark = job.spark
    job.partitions = choose_bucket_count(
        spark, get_table_size_bytes(spark, data_dir, "consumer_events")
    )
    with ScratchFolder(spark, "inbox") as input_dir:
        for delivery_df in split_into_deliveries(
            read_event_log(spark, data_dir), _DELIVERIES
        ):
            delivery_df.write.mode("append").parquet(input_dir)
            job.catch_up(stream_event_log(spark, input_dir))
    return job
