"""Data quality reports for troubleshooting the event log and the consumer table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import MapType, StringType

from statefold.functions.contacts import is_valid_email
from statefold.functions.status import CLOSED, STATUS_BY_REASON, STATUSES
from statefold.functions.times import utc_day, utc_month, utc_year
from statefold.functions.values import hash_columns, is_blank, build_struct
from statefold.operators.checks import completeness, is_fresh
from statefold.operators.flatten import with_parsed_json
from statefold.plans.events import (
    PAYLOAD_FIELDS,
    filter_attributable_events,
    typed_payload_columns,
    with_event_time,
    with_payload,
)
from statefold.plans.gate import REQUIRED_FIELDS, is_verified


def count_missing_fields_by_day(events: DataFrame) -> DataFrame:
    """Count the events missing each required envelope field, by delivery day."""
    results = [
        build_struct(
            column_name=name,
            row_count=count("*"),
            violations=completeness(name).violations,
        )
        for name in REQUIRED_FIELDS
    ]
    return (
        events.groupBy(utc_day("received_at").alias("received_day"))
        .agg(array(*results).alias("results"))
        .select("received_day", inline("results"))
        .withColumn("passed", col("violations") == 0)
    )


def find_malformed_emails(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return malformed emails with their row counts, by ``origin`` and id."""
    emails = _union_with_origin(with_payload(events, "email"), stored, "id", "email")
    return (
        emails.where(~is_valid_email(col("email")))
        .groupBy("origin", "id", "email")
        .agg(count("*").alias("row_count"))
    )


def find_verified_without_timestamp(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows marked verified that lack a verification timestamp, by ``origin`` and id."""
    parsed = with_payload(
        events, "email_verification_status", "verified_text"
    ).withColumn("email_verified_at", typed_payload_columns()["email_verified_at"])
    combined = _union_with_origin(
        parsed, stored, "id", "email_verification_status", "email_verified_at"
    )
    return (
        combined.where(is_verified() & col("email_verified_at").isNull())
        .groupBy("origin", "id")
        .agg(count("*").alias("row_count"))
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return the ids that have multiple rows, with their row and distinct event counts."""
    return (
        events.groupBy("id", hash_columns("reason", "timestamp", "event"))
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_events"))
        .where("row_count > 1")
    )


def check_freshness(
    events: DataFrame, stored: DataFrame, now: datetime, window_hours: Sequence[int]
) -> DataFrame:
    """Check whether the latest event, delivery and table update fall in each window before now."""
    latest_event_times = with_event_time(events).agg(
        F.max("event_time").alias("event_time"),
        F.max("received_at").alias("received_at"),
    )
    latest_update = stored.agg(lit("updated_at"), F.max("updated_at"))
    latest_at = col("latest_at")
    results = [
        build_struct(
            window_hours=hours,
            latest_at=latest_at,
            passed=is_fresh(latest_at, now, timedelta(hours=hours)),
        )
        for hours in window_hours
    ]
    latest_times = latest_event_times.unpivot([], None, "subject", "latest_at").union(
        latest_update
    )
    return latest_times.select("subject", inline(array(*results)))


def find_lifecycle_inconsistencies(stored: DataFrame) -> DataFrame:
    """Return one row per inconsistency in a consumer's status and lifecycle timestamps."""
    status = col("status")
    status_time = coalesce(
        *[when(status == name, col(f"{name}_at")) for name in STATUSES]
    )
    conditions = {
        "updated_before_created": col("updated_at") < col("created_at"),
        "status_time_missing": status.isin(*STATUSES) & status_time.isNull(),
        "enabled_and_disabled": col("enabled_at").isNotNull()
        & col("disabled_at").isNotNull(),
        "reopened": col("closed_at").isNotNull() & (status != CLOSED),
        "unknown_status": ~status.isin(*STATUSES),
        "wrong_year": col("created_at_year") != utc_year("created_at"),
    }
    finding = explode(array(*[when(cond, name) for name, cond in conditions.items()]))
    return stored.select("id", finding.alias("finding"), "status").where(
        "finding IS NOT NULL"
    )


def count_payload_keys_by_month(events: DataFrame) -> DataFrame:
    """Count events by delivery month, top-level payload key and JSON value type."""
    # Prefix string values with a space to distinguish them once all values are parsed as strings.
    # If the pattern matches a closing quote instead, the space falls harmlessly between tokens.
    prefixed_json = regexp_replace("event", r':\s*"', "$0 ")
    parsed = with_parsed_json(
        events, "payload", prefixed_json, MapType(StringType(), StringType())
    )
    keys = map_keys("payload")
    json_type = _infer_json_type(col("value")).alias("value_kind")
    return (
        parsed.withColumn("has_repeats", size(array_distinct(keys)) < size(keys))
        .select("*", posexplode("payload").alias("place", "payload_key", "value"))
        .where(
            "NOT has_repeats OR array_position(map_keys(payload), payload_key) = place + 1"
        )
        .groupBy(
            utc_month("received_at").alias("received_month"), "payload_key", json_type
        )
        .agg(count("*").alias("event_count"))
        .withColumn(
            "known", col("payload_key").isin([f.key for f in PAYLOAD_FIELDS.values()])
        )
    )


def find_conflicting_events(events: DataFrame) -> DataFrame:
    """Find timestamps shared by distinct events of one consumer, making their order ambiguous."""
    attributable = filter_attributable_events(events)
    reason = col("reason")
    versions = attributable.select(
        "id", "event_time", "reason", hash_columns("event")
    ).distinct()
    status_flags = [
        F.max(reason.eqNullSafe(name).cast("long")) for name in STATUS_BY_REASON
    ]
    conflicts = (
        versions.groupBy("id", "event_time")
        .agg(count("*").alias("version_count"), sum(status_flags).alias("status_count"))
        .where("version_count > 1")
    )
    # Including event_time in the join key makes this join one-to-one.
    latest = attributable.groupBy("id").agg(
        F.max("event_time").alias("event_time"), lit(1).alias("last")
    )
    return (
        conflicts.join(latest, ["id", "event_time"], "left")
        .withColumn("is_latest", col("last").isNotNull())
        .drop("last")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the null, blank and distinct counts, maximum length and mode of each string column."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    value, frequency = col("value"), col("count")
    value_counts = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", value)
        .count()
    )
    # Add a zero-count null row per column so that every column is listed even for an empty table.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(string_columns)), lit(None), lit(0)
    )
    most_frequent = F.min(
        when(value.isNotNull(), build_struct(rank=-frequency, value=value))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_blank(value)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )


def _union_with_origin(
    events: DataFrame, stored: DataFrame, *columns: str
) -> DataFrame:
    return events.select(lit("events").alias("origin"), *columns).union(
        stored.select(lit("table"), *columns)
    )


def _infer_json_type(text: Column) -> Column:
    """Infer a value's JSON type from its first character."""
    type_by_prefix = {
        " ": "string",
        "[": "array",
        "{": "object",
        "t": "boolean",
        "f": "boolean",
    }
    json_type = when(text.isNull(), "null")
    for prefix, type_name in type_by_prefix.items():
        json_type = json_type.when(text.startswith(prefix), type_name)
    return json_type.otherwise("number")
