"""Batch load: validate an interval's events and merge the latest per consumer into the table."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from statefold.functions.values import alias_columns
from statefold.interval import Interval
from statefold.operators.checks import completeness, is_fresh, run_checks
from statefold.operators.merge import MergePolicy, route_changes, upsert
from statefold.plans.events import (
    PAYLOAD_FIELDS,
    filter_by_interval,
    filter_status_events,
)
from statefold.plans.gate import (
    get_valid_events,
    evaluate_quality_gate,
    get_latest_changes_with_counts,
    with_validation_errors,
)
from statefold.plans.state import LAST_LOAD_WINS, LATEST_EVENT_WINS
from statefold.schema import CONSUMER_SCHEMA
from statefold.sources.outputs import append_missing_rows
from statefold.sources.table import MergeTarget
from statefold.staging import cached

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class CheckFailure:
    """A failed data quality check and the load stage it ran against."""

    stage: str
    check_name: str
    column_name: str
    violations: int


@dataclass(frozen=True)
class LoadReport:
    """Row counts for the four load stages, and the check that failed the load, if any."""

    interval: Interval
    rows_before: int
    event_count: int
    change_count: int
    rows_after: int
    failure: CheckFailure | None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as one row. ``change_count`` is null if an event-level check failed."""
        failure = self.failure
        has_changes = not failure or failure.stage != "events"
        columns = {
            "outcome": lit("failed" if failure else "loaded"),
            "failed_check": lit(failure and failure.check_name).cast("string"),
            "failed_column": lit(failure and failure.column_name).cast("string"),
            "violations": lit(failure and failure.violations).cast("long"),
            "rows_before": lit(self.rows_before).cast("long"),
            "event_count": lit(self.event_count).cast("long"),
            "change_count": lit(self.change_count if has_changes else None).cast(
                "long"
            ),
            "rows_after": lit(self.rows_after).cast("long"),
        }
        return spark.range(1, numPartitions=1).select(*alias_columns(columns))


class QualityError(Exception):
    """Raised when a batch fails a data quality check. No rows are merged."""

    def __init__(self, report: LoadReport) -> None:
        failure = report.failure
        super().__init__(
            f"The {failure.check_name} check on {failure.column_name} found "
            f"{failure.violations} violation(s) in the {failure.stage}; the table is unchanged."
        )
        self.report = report


def load(
    table: MergeTarget,
    events: DataFrame,
    interval: Interval,
    *,
    policy: MergePolicy = LAST_LOAD_WINS,
    max_age: timedelta | None = None,
    strict: bool = False,
    preview: bool = False,
) -> LoadReport:
    """Merge the events in ``interval`` into ``table``, or raise :class:`QualityError`.

    The events are scanned once. The load is idempotent: rerunning an interval writes nothing.

    ``max_age`` adds a freshness check that requires an event within ``max_age`` of the interval's
    end. ``strict`` enforces the table's NOT NULL constraints on every row the batch writes.
    ``preview`` prints the row count and the first rows of each stage.
    """
    batch = filter_by_interval(events, interval)
    with table.holding(get_latest_changes_with_counts(batch)) as changes:
        rows_before = table.read().count()
        is_recent = is_fresh(col("updated_at"), interval.end, max_age or timedelta(0))
        gate_result = evaluate_quality_gate(
            changes, recent_count=count_if(is_recent)
        ).first()
        if preview:
            _show_stage_preview("Table before", rows_before, table.read())
            _show_stage_preview("Events", gate_result.event_count, batch)
            _show_stage_preview(
                "Changes",
                gate_result.change_count,
                changes.select(CONSUMER_SCHEMA.names),
            )

        def iter_failures() -> Iterator[CheckFailure]:
            if failed := gate_result.failure:
                yield CheckFailure(
                    failed.stage,
                    failed.check_name,
                    failed.column_name,
                    failed.violations,
                )
            if max_age is not None and not gate_result.recent_count:
                yield CheckFailure("changes", "timeliness", "updated_at", 1)
            if strict:
                yield from _find_not_null_violations(table, changes, policy)

        failure = next(iter_failures(), None)
        inserted_count = 0 if failure else table.merge(changes, policy)

    rows_after = table.read().count()
    if rows_after != rows_before + inserted_count:
        log.warning(
            "%s has %d rows, not %d + %d.",
            table.name,
            rows_after,
            rows_before,
            inserted_count,
        )
    report = LoadReport(
        interval,
        rows_before,
        gate_result.event_count,
        gate_result.change_count,
        rows_after,
        failure,
    )
    log.info("%s: %s", table.name, report)
    if failure:
        raise QualityError(report)
    if preview:
        _show_stage_preview("Table after", rows_after, table.read())
    return report


def try_load(
    table: MergeTarget, events: DataFrame, interval: Interval, **options
) -> LoadReport:
    """Like :func:`load`, but a failed check is logged and reported instead of raised."""
    try:
        return load(table, events, interval, **options)
    except QualityError as error:
        log.warning("%s: %s", table.name, error)
        return error.report


def load_with_quarantine(
    table: MergeTarget,
    events: DataFrame,
    interval: Interval,
    quarantine_location: str,
    origin: str = "",
    **options,
) -> tuple[LoadReport, DataFrame]:
    """Quarantine invalid events and :func:`load` the rest. Return the report and quarantined rows.

    Every invalid row of ``events`` is quarantined, including those with an unparseable timestamp.
    Rows go to the partition for ``origin`` (e.g. their source directory), unless an earlier load of
    any interval already wrote them there. Each payload is parsed once, for validation and loading.
    """
    partition_path = (
        f"{quarantine_location}/origin=x{sha256(origin.encode()).hexdigest()[:16]}"
    )
    with cached(with_validation_errors(events, *PAYLOAD_FIELDS)) as checked_events:
        invalid_events = checked_events.where("faults <> ''").select(
            *events.columns, "faults"
        )
        quarantine = append_missing_rows(invalid_events, partition_path)
        return (
            load(table, checked_events.where("faults = ''"), interval, **options),
            quarantine,
        )


def repair_statuses(
    table: MergeTarget, events: DataFrame, interval: Interval
) -> LoadReport:
    """Set each consumer's status to the latest in the event log, unless the table has a newer one.

    This recovers status changes that regular loads lose to late events, failed batches, backfills,
    or masking by a later event without a status. Invalid events are skipped.
    """
    return load(
        table,
        get_valid_events(filter_status_events(events)),
        interval,
        policy=LATEST_EVENT_WINS,
    )


def count_rows_by_stage(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the row counts that loading ``batch`` would report, without validating or writing."""
    changes = get_latest_changes_with_counts(batch).select(
        "id", "status", "event_count"
    )
    joined = stored.select("id", lit(True).alias("is_stored")).join(
        changes, "id", "full"
    )
    return joined.agg(
        count("is_stored").alias("rows_before"),
        coalesce(F.sum("event_count"), lit(0)).alias("event_count"),
        expr("count_if(id IS NOT NULL AND event_count > 0)").alias("change_count"),
        expr("count_if(is_stored OR id IS NOT NULL AND status IS NOT NULL)").alias(
            "rows_after"
        ),
    )


def _find_not_null_violations(
    table: MergeTarget, changes: DataFrame, policy: MergePolicy
) -> Iterator[CheckFailure]:
    """Yield a failure for each NOT NULL column that would be null in an inserted or updated row."""
    routed_changes = route_changes(changes, policy)
    merged_rows = upsert(
        table.read().join(routed_changes, policy.key, "semi"), routed_changes, policy
    )
    checks = [
        completeness(field.name) for field in table.layout.schema if not field.nullable
    ]
    for result in run_checks(merged_rows, policy.key, checks).first().checks:
        if result.violations:
            yield CheckFailure(
                "merged rows", "schema", result.column_name, result.violations
            )


def _show_stage_preview(stage: str, row_count: int, df: DataFrame) -> None:
    print(f"{stage}: {row_count:,} rows")
    df.show(PREVIEW_ROWS)
