"""Pre-merge data quality checks for batches, and row-level validation of events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, transform, when

from statefold.functions.contacts import EMAIL_PATTERN, VERIFIED, is_valid_email
from statefold.functions.times import parse_timestamp
from statefold.functions.values import concat_matching_names, build_struct
from statefold.operators.checks import (
    Check,
    accuracy,
    completeness,
    consistency,
    run_checks,
    uniqueness,
)
from statefold.operators.columns import with_columns_once
from statefold.plans.events import get_latest_changes, with_event_time, with_payload

# Required envelope fields, in the order they are checked.
REQUIRED_FIELDS = ("id", "event", "reason", "timestamp")


def is_verified() -> Column:
    """Return whether the row's email is marked as verified."""
    return col("email_verification_status") == VERIFIED


def event_check_aggregates() -> dict[str, Column]:
    """Return the additive per-id event counts required by :func:`evaluate_quality_gate`."""
    null_counts = {
        f"null_{name}": completeness(name).violations for name in REQUIRED_FIELDS
    }
    return {"event_count": count("*"), **null_counts}


def get_latest_changes_with_counts(batch: DataFrame) -> DataFrame:
    """Return the latest change per id with its :func:`event_check_aggregates`.

    Including the counts lets the checks and the merge share a single scan of the events.
    """
    return get_latest_changes(batch, **event_check_aggregates())


def evaluate_quality_gate(
    changes: DataFrame, by: Sequence[str] = (), **extra_counts: Column
) -> DataFrame:
    """Validate :func:`get_latest_changes_with_counts` output, returning one row per ``by`` group.

    ``checks`` lists the results in order, event checks before change checks. ``failure`` is the
    first failed check, or null. Format and consistency checks apply only to the latest events, so
    an error corrected by a later event does not block the load.
    """
    event_checks = [
        Check("completeness", name, F.sum(f"null_{name}")) for name in REQUIRED_FIELDS
    ]
    change_checks = [
        accuracy("email", EMAIL_PATTERN),
        completeness("id"),
        consistency("email_verified_at", required_when=is_verified()),
        uniqueness("id"),
    ]
    totals = run_checks(
        changes,
        "id",
        event_checks + change_checks,
        by,
        event_count=F.sum("event_count"),
        change_count=count("id"),
        **extra_counts,
    )

    def annotate_result(result: Column, index: Column) -> Column:
        return build_struct(
            check_no=index + 1,
            stage=when(index < len(event_checks), "events").otherwise("changes"),
            check_name=result["check_name"],
            column_name=result["column_name"],
            violations=result["violations"],
        )

    failures = F.filter("checks", lambda result: result["violations"] > 0)
    annotated = totals.withColumn("checks", transform("checks", annotate_result))
    return annotated.withColumn("failure", get(failures, 0))


def build_quality_gate_report(batch: DataFrame) -> DataFrame:
    """Return one row per check on ``batch``, flagging the check that would block the load."""
    results = evaluate_quality_gate(get_latest_changes_with_counts(batch)).select(
        inline("checks"), "failure"
    )
    flag_columns = {
        "passed": col("violations") == 0,
        "stops_load": col("check_no").eqNullSafe(col("failure.check_no")),
    }
    return results.withColumns(flag_columns).drop("failure")


def with_validation_errors(events: DataFrame, *attributes: str) -> DataFrame:
    """Add ``event_time`` and ``faults``, the validation error names (empty for a valid event).

    Any combination of valid events passes the quality gate. ``attributes`` are additional payload
    attributes to extract in the same parse.
    """
    validation_fields = ("email", "email_verification_status", "verified_text")
    error_conditions = {
        "null_id": col("id").isNull(),
        "null_event": col("event").isNull(),
        "null_reason": col("reason").isNull(),
        "bad_time": col("event_time").isNull(),
        "bad_email": ~is_valid_email(col("email")),
        "missing_verified_at": is_verified()
        & parse_timestamp(col("verified_text")).isNull(),
    }
    parsed_events = with_payload(
        with_event_time(events), *validation_fields, *attributes
    )
    columns_to_drop = [name for name in validation_fields if name not in attributes]
    return with_columns_once(
        parsed_events, faults=concat_matching_names(error_conditions)
    ).drop(*columns_to_drop)


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return events that fail validation, with their original columns and ``faults``."""
    return (
        with_validation_errors(events)
        .where("faults <> ''")
        .select(*events.columns, "faults")
    )


def get_valid_events(events: DataFrame) -> DataFrame:
    """Return events that pass validation, adding ``event_time``."""
    return with_validation_errors(events).where("faults = ''").drop("faults")
