"""End-to-end loads, each run against a working copy of the consumer table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from statefold.interval import Interval
from statefold.plans import rebuild
from statefold.plans.backlog import Backlog
from statefold.plans.events import filter_by_interval
from statefold.plans.load import load_with_quarantine, repair_statuses, try_load
from statefold.plans.state import LATEST_EVENT_WINS
from statefold.queries.dates import (
    CATCH_UP_INTERVAL,
    CATCH_UP_ARGUMENTS,
    HISTORY_INTERVAL,
    NOW,
)
from statefold.queries.sql_views import (
    CONSUMER_COLUMNS,
    check_results_sql,
    latest_per_key_sql,
    loaded,
    merge_sql,
    with_shared_views,
    row_versions_sql,
    within,
)
from statefold.queries.workspace import (
    create_event_archive,
    create_empty_table,
    create_event_files,
    create_plain_table,
    create_populated_table,
)
from statefold.schema import ADDRESS_COLUMNS, VERIFICATION_COLUMNS
from statefold.sources.dataset import (
    read_consumers,
    read_event_log,
    read_load_runs,
    get_table_size_bytes,
)
from statefold.sources.existing import open_existing_table
from statefold.sources.json_lines import read_json_events
from statefold.sources.outputs import publish
from statefold.staging import new_folder_path

_NO_ROWS = "(FROM stored WHERE false)"
_NOT_OLDER = "c.updated_at >= t.updated_at"
_UNTIL_NOW = Interval.from_arguments(CATCH_UP_ARGUMENTS[:1], NOW)
_UNTIL_AUGUST = replace(HISTORY_INTERVAL, end=CATCH_UP_INTERVAL.end)
_UNTIL_APRIL = replace(CATCH_UP_INTERVAL, end=datetime(2024, 4, 1))
_FROM_APRIL = replace(CATCH_UP_INTERVAL, start=datetime(2024, 4, 1))
_TO_THE_MICROSECOND = Interval.from_arguments(
    ["2023-11-01 00:00:00.000001", "2024-08-01 00:00:00.5"]
)

INCREMENTAL_LOAD_SQL = with_shared_views(
    f"FROM {loaded('stored', 'feed', CATCH_UP_INTERVAL)}"
)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard incremental load from JSON event files, previewing each stage.

    Loads November 2023 through July 2024 into a table seeded with the dataset's consumers.
    Returns the table contents, which are unchanged if a check fails.
    """
    table = create_populated_table(spark, data_dir)
    interval = Interval.from_arguments(CATCH_UP_ARGUMENTS, NOW)
    with create_event_files(spark, data_dir) as events_dir:
        try_load(table, read_json_events(spark, events_dir), interval, preview=True)
    return table.read()


LOAD_FROM_ARCHIVE_SQL = INCREMENTAL_LOAD_SQL


def load_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load from the monthly archive, reading only the interval's months."""
    table = create_populated_table(spark, data_dir)
    try_load(
        table,
        create_event_archive(spark, data_dir).events(CATCH_UP_INTERVAL),
        CATCH_UP_INTERVAL,
    )
    return table.read()


INITIAL_LOAD_SQL = with_shared_views(
    f"FROM {loaded(_NO_ROWS, 'feed', HISTORY_INTERVAL)}"
)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table and populate it from the event files using the default interval.

    The interval runs from the default start until now. A consumer is inserted only if its latest
    event sets a status, and a failed check leaves the new table empty.
    """
    table = create_empty_table(
        spark, get_table_size_bytes(spark, data_dir, "event_lines")
    )
    with create_event_files(spark, data_dir) as events_dir:
        try_load(
            table, read_json_events(spark, events_dir), Interval.from_arguments([], NOW)
        )
    return table.read()


def _load_report_sql(interval: Interval, extra_checks_sql: str = "") -> str:
    """Build SQL for the single-row report of loading ``interval`` from the event log."""
    return with_shared_views(f"""
    WITH batch AS (FROM log WHERE {within(interval)}), changes AS {latest_per_key_sql("batch")},
    results AS (FROM {check_results_sql("batch", "changes")} {extra_checks_sql}),
    failure AS (FROM results WHERE violations > 0 ORDER BY check_no LIMIT 1)
    SELECT if(check_no IS NULL, 'loaded', 'failed') AS outcome, check_name AS failed_check,
        column_name AS failed_column, violations, rows_before,
        (SELECT count(*) FROM batch) AS event_count,
        if(stage = 'events', NULL, (SELECT count(*) FROM changes)) AS change_count,
        if(check_no IS NULL, (SELECT count(*) FROM {merge_sql("stored", "changes")}), rows_before)
            AS rows_after
    FROM (SELECT count(*) AS rows_before FROM stored) LEFT JOIN failure ON true""")


OPEN_ENDED_LOAD_SQL = _load_report_sql(_UNTIL_NOW)


def open_ended_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events from a start time until now and return a single-row load report.

    The report includes the first failed check, if any, and row counts for each stage. A failed
    load writes nothing.
    """
    table = create_populated_table(spark, data_dir)
    return try_load(table, read_event_log(spark, data_dir), _UNTIL_NOW).as_frame(spark)


STRICT_LOAD_SQL = _load_report_sql(
    CATCH_UP_INTERVAL,
    f"""
    UNION ALL SELECT unnest([9, 10]), 'merged rows', 'schema', unnest(['email', 'phone']),
        unnest([count(*) - count(email), count(*) - count(phone)])
    FROM {merge_sql("stored", "changes")}
    WHERE id IN (SELECT id FROM changes WHERE status IS NOT NULL)""",
)


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load that also enforces NOT NULL constraints and return its report.

    Email and phone are declared NOT NULL, but a partial event can insert or overwrite them with
    nulls. The report shows whether enforcing the constraints would fail the incremental load.
    """
    table = create_populated_table(spark, data_dir)
    return try_load(
        table, read_event_log(spark, data_dir), CATCH_UP_INTERVAL, strict=True
    ).as_frame(spark)


def _sequential_merge_sql(changes: str) -> str:
    """Build SQL that merges ``changes`` into the stored table one at a time, ordered by ``turn``."""
    return f"""(
    SELECT DISTINCT ON (id) {CONSUMER_COLUMNS}
    FROM {row_versions_sql("stored", changes)} ORDER BY step DESC)"""


_RUN_BATCHES = f"""
    batches AS (
        SELECT turn, log.* FROM log
        JOIN runs ON event_time BETWEEN start_at AND end_at AND received_at <= started_at),
    changes AS {latest_per_key_sql("batches", "turn, id")},
    failures AS (
        SELECT turn, min(failure) AS failure FROM (
            SELECT turn, CASE WHEN id IS NULL THEN ['1', 'completeness', 'id']
                WHEN event IS NULL THEN ['2', 'completeness', 'event']
                WHEN reason IS NULL THEN ['3', 'completeness', 'reason'] END AS failure
            FROM batches
            UNION ALL
            SELECT turn, CASE WHEN bad_email THEN ['5', 'accuracy', 'email']
                WHEN inconsistent THEN ['7', 'consistency', 'email_verified_at'] END
            FROM changes)
        WHERE failure IS NOT NULL GROUP BY turn),
    passed AS (FROM changes ANTI JOIN failures USING (turn))"""

SCHEDULED_LOADS_SQL = with_shared_views(
    f"WITH {_RUN_BATCHES} FROM {_sequential_merge_sql('passed')}"
)


def scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after all scheduled loads, including reruns, late events and failures.

    Runs are applied in start-time order, and each reads only events received by its start time.
    A run with invalid arguments or a failed check writes nothing and does not block later runs.
    """
    table = create_populated_table(spark, data_dir)
    _build_backlog(spark, data_dir).merge_into(table)
    return table.read()


LOAD_RUN_LOG_SQL = with_shared_views(f"""
    WITH {_RUN_BATCHES},
    arrivals AS (
        SELECT min(turn) AS turn FROM (
            SELECT 0 AS turn, id FROM stored
            UNION ALL SELECT turn, id FROM passed WHERE status IS NOT NULL)
        GROUP BY id)
    SELECT run_id,
        CASE WHEN NOT is_valid THEN 'bad_arguments' WHEN failure IS NULL THEN 'loaded'
             ELSE 'failed' END AS outcome,
        start_at, end_at,
        if(is_valid, (SELECT count(*) FROM batches b WHERE b.turn = r.turn), NULL) AS event_count,
        if(is_valid, (SELECT count(id) FROM changes c WHERE c.turn = r.turn), NULL) AS change_count,
        failure[2] AS failed_check, failure[3] AS failed_column,
        (SELECT count(*) FROM arrivals a WHERE a.turn < r.turn) AS rows_before,
        (SELECT count(*) FROM arrivals a WHERE a.turn <= r.turn) AS rows_after
    FROM runs r LEFT JOIN failures USING (turn)""")


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monitoring log with the interval, outcome and row counts of each load run.

    The outcome is ``loaded``, ``failed`` or ``bad_arguments``. Each run's ``rows_before`` equals
    the previous run's ``rows_after``.
    """
    run_log = _build_backlog(spark, data_dir).run_log(read_consumers(spark, data_dir))
    return publish(run_log, new_folder_path(spark, "run-log"))


LOAD_INTO_EXISTING_TABLE_SQL = with_shared_views(
    f"FROM {loaded('stored', 'log', _TO_THE_MICROSECOND)}"
)


def load_into_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a microsecond-precision interval into an existing catalog table.

    The table's format, location and properties are preserved. The result is read back by table
    name, so it matches what other readers see.
    """
    table_name = create_plain_table(spark, data_dir)
    try_load(
        open_existing_table(spark, table_name),
        read_event_log(spark, data_dir),
        _TO_THE_MICROSECOND,
    )
    return spark.table(table_name)


BACKFILL_OLDER_INTERVAL_SQL = with_shared_views(f"""
    WITH recent AS {loaded("stored", "log", _FROM_APRIL)}
    FROM {loaded("recent", "log", _UNTIL_APRIL)}""")


def backfill_older_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a recent interval, then backfill an older one with last-write-wins semantics.

    The backfill overwrites newer rows, so ``updated_at`` can regress, even to before ``created_at``.
    """
    table = create_populated_table(spark, data_dir)
    for interval in (_FROM_APRIL, _UNTIL_APRIL):
        try_load(table, read_event_log(spark, data_dir), interval)
    return table.read()


ROLL_BACK_LOAD_SQL = with_shared_views(f"FROM {loaded('stored', 'log', _FROM_APRIL)}")


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a backfill that overwrote newer state by restoring a backup.

    Returns the table as it was after the recent load and before the backfill.
    """
    table = create_populated_table(spark, data_dir)
    try_load(table, read_event_log(spark, data_dir), _FROM_APRIL)
    backup = publish(table.read(), new_folder_path(spark, "backup"))
    try_load(table, read_event_log(spark, data_dir), _UNTIL_APRIL)
    table.overwrite(backup)
    return table.read()


REPAIR_LOAD_SQL = with_shared_views(f"""
    WITH decisive AS (FROM log WHERE faults = '' AND status IS NOT NULL)
    FROM {loaded("stored", "decisive", HISTORY_INTERVAL, guard=_NOT_OLDER)}""")


def repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile statuses with the log, applying changes earlier loads missed, masked or reverted.

    Each consumer's latest valid status event is merged unless the stored row is newer.
    """
    table = create_populated_table(spark, data_dir)
    repair_statuses(table, read_event_log(spark, data_dir), HISTORY_INTERVAL)
    return table.read()


TRUNCATE_AND_RELOAD_SQL = with_shared_views(
    f"FROM {loaded(_NO_ROWS, 'log', CATCH_UP_INTERVAL)}"
)


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh: truncate the table and reload it from the events.

    All existing rows are removed, including year partitions the load does not write. If a check
    fails, the table stays empty.
    """
    table = create_populated_table(spark, data_dir)
    table.truncate()
    try_load(table, read_event_log(spark, data_dir), CATCH_UP_INTERVAL)
    return table.read()


QUARANTINE_LOAD_SQL = with_shared_views(f"""
    WITH sound AS (FROM log WHERE faults = '')
    FROM {loaded("stored", "sound", HISTORY_INTERVAL)}""")


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history, quarantining invalid events with their validation errors.

    If a consumer's latest event is invalid, its latest valid event is merged instead. Returns the
    table; quarantined events are written to a separate directory.
    """
    table = create_populated_table(spark, data_dir)
    events = read_event_log(spark, data_dir)
    load_with_quarantine(
        table, events, HISTORY_INTERVAL, new_folder_path(spark, "quarantine")
    )
    return table.read()


RECENCY_GUARDED_LOAD_SQL = with_shared_views(
    f"FROM {loaded('stored', 'log', _UNTIL_AUGUST, guard=_NOT_OLDER)}"
)


def recency_guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a long interval without letting stale events overwrite newer stored rows.

    A change applies only if it is at least as recent as the row's ``updated_at``, so intervals can
    be replayed without reverting rows to an older state.
    """
    table = create_populated_table(spark, data_dir)
    try_load(
        table, read_event_log(spark, data_dir), _UNTIL_AUGUST, policy=LATEST_EVENT_WINS
    )
    return table.read()


def _latest_non_null_sql(*columns: str) -> str:
    any_not_null = " OR ".join(f"{name} IS NOT NULL" for name in columns)
    return ", ".join(
        f"arg_max_null({name}, turn) FILTER (WHERE {any_not_null}) AS {name}"
        for name in columns
    )


FOLD_PARTIAL_EVENTS_SQL = with_shared_views(f"""
    WITH records AS (
        SELECT *, row_number() OVER (
            ORDER BY updated_at, is_event, reason NULLS FIRST, event NULLS FIRST) AS turn
        FROM (SELECT *, false AS is_event FROM stored
              UNION ALL BY NAME SELECT *, true AS is_event FROM attributed))
    SELECT id, {_latest_non_null_sql("status")}, {_latest_non_null_sql("email")}, {_latest_non_null_sql("phone")},
        {_latest_non_null_sql("name1")}, {_latest_non_null_sql("name2")}, {_latest_non_null_sql("date_of_birth")},
        {_latest_non_null_sql(*ADDRESS_COLUMNS)}, {_latest_non_null_sql("source")}, {_latest_non_null_sql("agent")},
        {_latest_non_null_sql(*VERIFICATION_COLUMNS)},
        min(created_at) AS created_at, max(updated_at) AS updated_at
    FROM records GROUP BY id""")


def fold_partial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate stored rows and partial events into one profile per consumer.

    Each attribute takes its latest non-null value. The address and verification column groups are
    each taken from a single record to avoid mixing fields from different versions.
    """
    return rebuild.consolidate_profiles(
        read_consumers(spark, data_dir), read_event_log(spark, data_dir)
    )


REPLAY_EVENT_BY_EVENT_SQL = with_shared_views(
    f"""
    WITH changes AS (FROM attributed WHERE status IS NOT NULL),
    opening AS (
        SELECT DISTINCT ON (id) * FROM changes ORDER BY event_time, reason, event NULLS FIRST),
    closing AS {latest_per_key_sql("changes WHERE status = 'closed'")},
    profile AS (
        SELECT {CONSUMER_COLUMNS} FROM closing
        UNION ALL SELECT {CONSUMER_COLUMNS} FROM opening ANTI JOIN closing USING (id))
    SELECT profile.* REPLACE (
        opening.created_at AS created_at, opening.created_at_year AS created_at_year,
        newest.status AS status, newest.source AS source, newest.agent AS agent,
        newest.updated_at AS updated_at,
        switch.enabled_at AS enabled_at, switch.disabled_at AS disabled_at)
    FROM profile JOIN opening USING (id) JOIN {latest_per_key_sql("changes")} newest USING (id)
    LEFT JOIN {latest_per_key_sql("changes WHERE status <> 'closed'")} switch USING (id)"""
)


def replay_event_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the consumer table as if each event were loaded individually in event-time order.

    The result is independent of batch boundaries, making it a baseline for validating batch loads.
    The replay starts from an empty table and runs no checks.
    """
    return rebuild.replay_events(read_event_log(spark, data_dir))


CONSUMERS_AS_OF_SQL = with_shared_views(f"""
    WITH changes AS (FROM in_order WHERE {within(_UNTIL_APRIL)})
    FROM {_sequential_merge_sql("changes")}""")


def consumers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumers as of 1 April 2024, e.g. to audit eligibility for a past campaign.

    The stored snapshot is rolled forward by applying subsequent events one at a time.
    """
    events_since_snapshot = filter_by_interval(
        read_event_log(spark, data_dir), _UNTIL_APRIL
    )
    return rebuild.roll_forward(read_consumers(spark, data_dir), events_since_snapshot)


def _build_backlog(spark: SparkSession, data_dir: str) -> Backlog:
    return Backlog.check(
        read_event_log(spark, data_dir), read_load_runs(spark, data_dir)
    )
