"""Audit jobs for the data that loads change or drop, and for the reliability of event delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from statefold.plans import audits, delivery, state
from statefold.plans.events import filter_by_interval
from statefold.queries.dates import CATCH_UP_INTERVAL, FIRST_DAY, LAST_DAY
from statefold.queries.sql_views import (
    latest_per_key_sql,
    with_shared_views,
    day_status_grid_sql,
    within,
)
from statefold.queries.workspace import read_history
from statefold.schema import CONSUMER_SCHEMA
from statefold.sources.dataset import (
    read_consumers,
    read_event_lines,
    read_event_log,
    read_load_runs,
)


def _matching_column_names_sql(condition: str) -> str:
    cases = [
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in CONSUMER_SCHEMA.names
    ]
    return f"concat_ws(',', {', '.join(cases)})"


LOAD_CHANGE_FEED_SQL = with_shared_views(f"""
    SELECT u.id, if(t.id IS NULL, 'insert', 'update') AS change_type,
        t.status AS old_status, u.status AS new_status,
        {_matching_column_names_sql("t.id IS NOT NULL AND t.{0} IS DISTINCT FROM u.{0}")} AS changed_columns,
        {_matching_column_names_sql("t.{0} IS NOT NULL AND u.{0} IS NULL")} AS erased_columns,
        coalesce(u.updated_at < t.updated_at, false) AS went_back
    FROM upserted u LEFT JOIN stored t ON t.id = u.id
    WHERE t.id IS NULL OR changed_columns <> ''""")


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed for downstream users: inserted consumers and changed or nulled columns.

    Returns one row per new or changed consumer. ``went_back`` flags rows where an older event
    overwrote newer state.
    """
    return state.build_change_feed(
        read_consumers(spark, data_dir), read_history(spark, data_dir)
    )


MASKED_STATUS_CHANGES_SQL = with_shared_views(f"""
    WITH batch AS (FROM attributed WHERE {within(CATCH_UP_INTERVAL)})
    SELECT id, lost.status AS lost_status, lost.event_time AS lost_at,
        mask.reason AS masking_reason, mask.event_time AS masking_at, stored.status AS stored_status
    FROM {latest_per_key_sql("batch")} mask JOIN {latest_per_key_sql("batch WHERE status IS NOT NULL")} lost USING (id)
    LEFT JOIN stored USING (id)
    WHERE mask.status IS NULL""")


def masked_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status changes that the catch-up load drops because a later event has no status.

    Returns one row per affected consumer, with the dropped change, the masking event and the
    stored status.
    """
    batch = filter_by_interval(read_event_log(spark, data_dir), CATCH_UP_INTERVAL)
    return audits.masked_changes(read_consumers(spark, data_dir), batch)


_CONTACTS = ", ".join(audits.CONTACT_ATTRIBUTES)

DROPPED_ATTRIBUTE_AUDIT_SQL = with_shared_views(f"""
    WITH sent AS (FROM history UNPIVOT (event_value FOR attribute_name IN ({_CONTACTS}))),
    kept AS (FROM upserted UNPIVOT INCLUDE NULLS (table_value FOR attribute_name IN ({_CONTACTS})))
    SELECT id, attribute_name, event_value, event_time, table_value
    FROM {latest_per_key_sql("sent", "id, attribute_name")} JOIN kept USING (id, attribute_name)
    WHERE event_value IS DISTINCT FROM table_value""")


def dropped_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact values that are present in events but dropped by the merge.

    Returns one row per consumer and attribute whose latest event value differs from the value in
    the merged table.
    """
    stored = read_consumers(spark, data_dir)
    history = read_history(spark, data_dir)
    return audits.dropped_attributes(stored, history)


RECONCILE_TABLE_WITH_LOG_SQL = with_shared_views(
    f"""
    SELECT id, t.status AS table_status, t.updated_at AS table_at,
        e.status AS log_status, e.event_time AS log_at,
        CASE WHEN t.id IS NULL THEN 'only_in_log' WHEN e.id IS NULL THEN 'only_in_table'
             WHEN table_at > log_at THEN 'table_ahead'
             WHEN table_status <> log_status THEN 'status_differs'
             WHEN table_at < log_at THEN 'time_behind' ELSE 'in_step' END AS verdict
    FROM stored t FULL JOIN {latest_per_key_sql("attributed WHERE status IS NOT NULL")} e USING (id)"""
)


def reconcile_table_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored status with the latest in the event log to find unapplied changes.

    Returns one row per consumer in either source, with a ``verdict`` such as ``in_step`` or
    ``only_in_log``.
    """
    return audits.reconcile(
        read_consumers(spark, data_dir), read_event_log(spark, data_dir)
    )


EVENTS_MISSED_BY_RUNS_SQL = with_shared_views("""
    SELECT event_time::DATE AS event_day,
        count(*) FILTER (last_run_at >= received_at) AS seen_count,
        count(*) FILTER (last_run_at < received_at) AS late_count,
        count(*) FILTER (last_run_at IS NULL) AS uncovered_count
    FROM (SELECT event_time, received_at,
              (SELECT max(started_at) FROM runs
               WHERE event_time BETWEEN start_at AND end_at) AS last_run_at
          FROM log WHERE event_time IS NOT NULL)
    GROUP BY 1""")


def events_missed_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day that loads missed because they arrived late or fell between intervals.

    An event counts as seen if a run covered its event time and started after it was delivered,
    whether or not that run passed its checks.
    """
    events = read_event_log(spark, data_dir)
    runs = read_load_runs(spark, data_dir)
    return delivery.coverage_by_day(events, runs)


_LOOKBACK_DAYS = [0, 1, 3, 7, 14, 30, 60, 90]

LOOKBACK_TRADEOFF_SQL = with_shared_views(f"""
    SELECT *, max(missed_count) OVER () - missed_count AS recovered_count
    FROM (SELECT lookback_days,
              (SELECT count(event_time) FROM log WHERE NOT EXISTS (
                   FROM runs WHERE start_at <= end_at AND started_at >= received_at
                       AND event_time BETWEEN start_at - to_days(lookback_days) AND end_at)
              ) AS missed_count
          FROM unnest({_LOOKBACK_DAYS}) choices(lookback_days))""")


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missed events that loads would have recovered with each lookback window.

    Returns one row per lookback from 0 to 90 days, to help choose how much loads should overlap.
    Run start times are unchanged, and all lookbacks are evaluated in a single scan.
    """
    events = read_event_log(spark, data_dir)
    runs = read_load_runs(spark, data_dir)
    return delivery.count_missed_events_by_lookback(events, runs, _LOOKBACK_DAYS)


DELIVERY_GAPS_SQL = with_shared_views("""
    SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
        (SELECT count(*) FROM log WHERE event_time > gap_start AND event_time < gap_end
            AND received_at >= gap_end) AS backlog_count
    FROM (SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end
          FROM log)
    WHERE gap_end > gap_start + INTERVAL 12 HOUR""")


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery gaps longer than 12 hours and the backlog from each.

    The backlog is the events that occurred during a gap and were delivered after it.
    """
    return delivery.find_delivery_outages(
        read_event_log(spark, data_dir), longer_than=timedelta(hours=12)
    )


DAILY_VOLUME_ALERTS_SQL = with_shared_views(f"""
    WITH counts AS (
        SELECT day AS event_day, days.status, count(event_time) AS event_count
        FROM {day_status_grid_sql("2019-12-01", "2024-12-31")} days
        LEFT JOIN log ON event_time::DATE = day AND log.status = days.status GROUP BY ALL)
    SELECT *, CASE WHEN baseline = 0 THEN NULL WHEN event_count > 2 * baseline THEN 'spike'
                   WHEN event_count < baseline / 2 THEN 'drop' END AS alert
    FROM (SELECT *, median(event_count) OVER (PARTITION BY status ORDER BY event_day
              ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
          FROM counts)
    WHERE event_day >= '2020-01-01'""")


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events by status and flag anomalies against the trailing 28-day median.

    More than twice the median is a ``spike``, and less than half a ``drop``. Days without events
    count as zero.
    """
    return delivery.detect_volume_anomalies(
        read_event_log(spark, data_dir), FIRST_DAY, LAST_DAY
    )


FILE_INGEST_AUDIT_SQL = with_shared_views("""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_count,
        count(*) FILTER (NOT is_blank AND NOT is_object) AS corrupt_count,
        count(*) FILTER (is_object AND event_time IS NULL) AS untimed_count,
        count(event_time) AS timed_count, min(event_time) AS first_at, max(event_time) AS last_at
    FROM feed GROUP BY file_name""")


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each delivered file by category, including those a load silently drops.

    Returns one row per file. Each line is blank, corrupt, untimed (no valid event time) or timed;
    only timed lines can be loaded.
    """
    return delivery.count_lines_by_file(read_event_lines(spark, data_dir))
