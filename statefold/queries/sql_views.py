"""Shared SQL fragments and views for the job queries. All timestamps are UTC."""

from statefold.functions.contacts import EMAIL_PATTERN
from statefold.interval import Interval
from statefold.queries.dates import HISTORY_INTERVAL
from statefold.schema import CONSUMER_SCHEMA

CONSUMER_COLUMNS = ", ".join(CONSUMER_SCHEMA.names)

_TIMESTAMP_COLUMNS = [
    field.name for field in CONSUMER_SCHEMA if field.dataType.typeName() == "timestamp"
]
_NEVER_UPDATED = ("id", "created_at", "created_at_year")
_ALWAYS_UPDATED = ("status", "source", "agent", "updated_at")
_UPDATED_UNLESS_CLOSING = ("enabled_at", "disabled_at")


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a UTC timestamp, or null if it is invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({column}, '{date_pattern}({time_pattern})?') THEN try_cast({column} AS TIMESTAMP)
        WHEN regexp_full_match({column}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)')
        THEN {to_utc_sql(f"try_cast({column} AS TIMESTAMPTZ)")} END"""


def within(interval: Interval) -> str:
    """Return a SQL predicate that checks whether ``event_time`` is in ``interval``, inclusive."""
    return (
        f"event_time BETWEEN '{interval.start:%F %T.%f}' AND '{interval.end:%F %T.%f}'"
    )


def is_valid_email_sql(email: str) -> str:
    """Return a SQL predicate that validates the format of an email address."""
    return rf"regexp_matches(regexp_replace({email}, '\n$', ''), '{EMAIL_PATTERN}')"


def normalize_email_sql(email: str) -> str:
    """Return SQL that normalizes an email address for comparison."""
    return f"nullif(lower(trim({email}, ' ')), '')"


def parse_envelopes_sql(envelopes: str) -> str:
    """Return SQL that adds event time, payload fields, change columns and validation errors."""
    return f"""(
    SELECT *,
        {parse_timestamp_sql("timestamp")} AS event_time,
        CASE reason WHEN 'Enabled' THEN 'enabled' WHEN 'Disabled' THEN 'disabled'
                    WHEN 'Updated' THEN 'closed' END AS status,
        payload ->> '$.email' AS email, payload ->> '$.phone' AS phone,
        payload ->> '$.name1' AS name1, payload ->> '$.name2' AS name2,
        payload ->> '$.dateOfBirth' AS birth_text, payload ->> '$.reason' AS payload_reason,
        payload ->> '$.source' AS source, payload ->> '$.agent' AS agent,
        address ->> '$[1].line1' AS address_line1, address ->> '$[1].line2' AS address_line2,
        address ->> '$[1].city' AS address_city, address ->> '$[1].state' AS address_state,
        address ->> '$[1].zip' AS address_zip,
        verification ->> '$[1].status' AS email_verification_status,
        verification ->> '$[1].verifiedAt' AS verified_text,
        {parse_timestamp_sql("verified_text")} AS email_verified_at,
        try_strptime(left(birth_text || '-01-01', 10), '%Y-%m-%d')::DATE AS date_of_birth,
        event_time AS created_at, event_time AS updated_at,
        CASE WHEN status = 'enabled' THEN event_time END AS enabled_at,
        CASE WHEN status = 'disabled' THEN event_time END AS disabled_at,
        CASE WHEN status = 'closed' THEN event_time END AS closed_at,
        year(event_time)::SMALLINT AS created_at_year,
        NOT {is_valid_email_sql("email")} AS bad_email,
        email_verification_status = 'verified' AND email_verified_at IS NULL AS inconsistent,
        concat_ws(',',
            CASE WHEN id IS NULL THEN 'null_id' END,
            CASE WHEN event IS NULL THEN 'null_event' END,
            CASE WHEN reason IS NULL THEN 'null_reason' END,
            CASE WHEN event_time IS NULL THEN 'bad_time' END,
            CASE WHEN bad_email THEN 'bad_email' END,
            CASE WHEN inconsistent THEN 'missing_verified_at' END) AS faults
    FROM (
        SELECT *,
            try_cast(event AS JSON) AS payload,
            try_cast(payload ->> '$.address' AS JSON) AS address,
            try_cast(payload ->> '$.emailVerificationInfo' AS JSON) AS verification
        FROM {envelopes}))"""


def latest_per_key_sql(batch: str, keys: str = "id") -> str:
    """Return SQL that selects the latest row for each key."""
    return f"""(
    SELECT * FROM {batch}
    QUALIFY row_number() OVER (PARTITION BY {keys}
        ORDER BY event_time DESC, reason DESC NULLS LAST, event DESC NULLS LAST) = 1)"""


def check_results_sql(batch: str, changes: str) -> str:
    """Return SQL that counts violations of the eight quality checks on a batch and its changes."""
    duplicate_ids = f"(SELECT id FROM {changes} GROUP BY id HAVING count(*) > 1)"
    checks = [
        ("events", "completeness", "id", f"{batch} WHERE id IS NULL"),
        ("events", "completeness", "event", f"{batch} WHERE event IS NULL"),
        ("events", "completeness", "reason", f"{batch} WHERE reason IS NULL"),
        ("events", "completeness", "timestamp", f"{batch} WHERE timestamp IS NULL"),
        ("changes", "accuracy", "email", f"{changes} WHERE bad_email"),
        ("changes", "completeness", "id", f"{changes} WHERE id IS NULL"),
        (
            "changes",
            "consistency",
            "email_verified_at",
            f"{changes} WHERE inconsistent",
        ),
        ("changes", "uniqueness", "id", duplicate_ids),
    ]
    check_queries = [
        f"SELECT {check_no} AS check_no, '{stage}' AS stage, '{name}' AS check_name, "
        f"'{column}' AS column_name, count(*) AS violations FROM {violating_rows}"
        for check_no, (stage, name, column, violating_rows) in enumerate(checks, 1)
    ]
    return "(" + "\nUNION ALL ".join(check_queries) + ")"


def merged_columns_sql(guard: str = "true") -> str:
    """Return the select list that merges change ``c`` into target row ``t``.

    An existing row is updated only if the ``guard`` predicate is true.
    """

    def build_column_sql(name: str) -> str:
        if name in _NEVER_UPDATED:
            update_condition = "false"
        elif name in _ALWAYS_UPDATED:
            update_condition = "c.id IS NOT NULL"
        else:
            update_condition = (
                f"c.status {'<>' if name in _UPDATED_UNLESS_CLOSING else '='} 'closed'"
            )
        return f"if(t.id IS NULL OR {update_condition} AND {guard}, c.{name}, t.{name}) AS {name}"

    return ", ".join(map(build_column_sql, CONSUMER_SCHEMA.names))


def merge_sql(table: str, changes: str, guard: str = "true") -> str:
    """Return SQL for the result of upserting ``changes``, one per id, into ``table``."""
    return f"""(
    SELECT {merged_columns_sql(guard)}
    FROM {table} t
    FULL JOIN (FROM {changes} WHERE id IS NOT NULL AND status IS NOT NULL) c ON t.id = c.id)"""


def row_versions_sql(table: str, changes: str) -> str:
    """Return SQL for each id's row version after every ``step`` of the merge.

    ``changes`` are applied to ``table`` one at a time, ordered by ``turn``.
    """
    return f"""(
    WITH RECURSIVE applied AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY turn) AS step
        FROM (SELECT 0 AS turn, * FROM {table}
              UNION ALL SELECT turn, {CONSUMER_COLUMNS} FROM {changes} WHERE status IS NOT NULL)),
    states AS (
        SELECT step, {CONSUMER_COLUMNS} FROM applied WHERE step = 1
        UNION ALL
        SELECT c.step, {merged_columns_sql()}
        FROM states t JOIN applied c ON c.id = t.id AND c.step = t.step + 1)
    FROM states)"""


def loaded(table: str, events: str, interval: Interval, guard: str = "true") -> str:
    """Return SQL for ``table`` after loading ``interval``. The load is a no-op if a check fails."""
    checks_passed = (
        f"(SELECT sum(violations) FROM {check_results_sql('batch', 'changes')}) = 0"
    )
    return f"""(
    WITH batch AS (FROM {events} WHERE {within(interval)}), changes AS {latest_per_key_sql("batch")}
    FROM {merge_sql(table, f"(FROM changes WHERE {checks_passed})", guard)})"""


_TIMESTAMP_ARGUMENT_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_VIEWS = {
    "stored": f"""(
    SELECT * REPLACE ({", ".join(f"{to_utc_sql(name)} AS {name}" for name in _TIMESTAMP_COLUMNS)})
    FROM consumers)""",
    "log": parse_envelopes_sql(
        f"(SELECT * REPLACE ({to_utc_sql('received_at')} AS received_at) FROM consumer_events)"
    ),
    "attributed": "(FROM log WHERE id IS NOT NULL AND event_time IS NOT NULL)",
    "in_order": """(
    SELECT *, row_number() OVER (ORDER BY event_time, reason, event NULLS FIRST) AS turn
    FROM attributed)""",
    "lines": r"""(
    SELECT file_name, line_text,
        NOT regexp_matches(line_text, '\S') AS is_blank,
        coalesce(json_type(line) = 'OBJECT', false) AS is_object,
        line ->> '$.id' AS id, line ->> '$.reason' AS reason,
        line ->> '$.timestamp' AS timestamp, line ->> '$.event' AS event
    FROM (SELECT *, try_cast(line_text AS JSON) AS line FROM event_lines))""",
    "feed": parse_envelopes_sql("lines"),
    "history": f"(FROM log WHERE {within(HISTORY_INTERVAL)})",
    "history_changes": latest_per_key_sql("history"),
    "upserted": merge_sql("stored", "history_changes"),
    "periods": """(
    WITH instants AS (
        SELECT id, event_time AS valid_from, arg_max(status, reason) AS status
        FROM attributed WHERE status IS NOT NULL GROUP BY ALL),
    starts AS (
        FROM instants
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY valid_from))
    SELECT id, row_number() OVER w AS period_no, status, valid_from,
        lead(valid_from) OVER w AS valid_to, lead(status) OVER w AS next_status
    FROM starts WINDOW w AS (PARTITION BY id ORDER BY valid_from))""",
    "runs": f"""(
    WITH given AS (
        SELECT run_id, {to_utc_sql("started_at")} AS started_at,
            [if(regexp_full_match(arg, '{_TIMESTAMP_ARGUMENT_PATTERN}'), {parse_timestamp_sql("arg")}, NULL)
             FOR arg IN args] AS times
        FROM load_runs)
    SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS turn,
        len(times) <= 2 AND list_count(times) = len(times) AS is_valid,
        if(is_valid, coalesce(times[1], TIMESTAMP '2020-01-01'), NULL) AS start_at,
        if(is_valid, coalesce(times[2], started_at), NULL) AS end_at
    FROM given)""",
}


def day_status_grid_sql(first_day: str, last_day: str) -> str:
    """Return SQL for the cross product of every ``day`` in a date range and every ``status``."""
    return f"""(
    SELECT day::DATE AS day, unnest(['enabled', 'disabled', 'closed']) AS status
    FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) days(day))"""


def with_shared_views(query: str) -> str:
    """Wrap ``query`` in a complete statement that defines the shared views as CTEs."""
    views = ",\n".join(f"{name} AS {definition}" for name, definition in _VIEWS.items())
    return f"WITH {views}\nSELECT * FROM ({query})"
