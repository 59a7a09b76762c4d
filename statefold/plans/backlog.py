"""Process a backlog of load requests in bulk, with the same result as running them sequentially.

Running n loads sequentially scans the event log n times and rewrites the table n times. However,
batch validation does not depend on the table, and consecutive merges can be combined. All batches
are therefore built and validated in one scan, and their net changes are merged once.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    forall,
    get,
    lit,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from statefold.functions.times import from_micros, timestamp_literal, parse_timestamp
from statefold.interval import ARGUMENT_PATTERN, DEFAULT_START, MAX_ARGUMENTS, Interval
from statefold.operators.columns import with_columns_once
from statefold.operators.joins import lookup_join, with_intervals
from statefold.operators.latest import latest_per_key
from statefold.operators.merge import compact_changes, route_changes
from statefold.plans.events import EVENT_ORDER, to_change_rows, filter_by_interval
from statefold.plans.gate import event_check_aggregates, evaluate_quality_gate
from statefold.plans.state import LAST_LOAD_WINS
from statefold.schema import CONSUMER_SCHEMA
from statefold.sources.table import MergeTarget
from statefold.staging import StagedResult, stage

RUN_ORDER = ("started_at", "run_id")


def run_intervals(runs: DataFrame) -> DataFrame:
    """Parse each run's ``args`` into ``start_at`` and ``end_at`` with defaults; null if invalid."""

    def parse_argument(text: Column) -> Column:
        return when(text.rlike(rf"^{ARGUMENT_PATTERN}\z"), parse_timestamp(text))

    parsed_args = transform("args", parse_argument)
    is_valid = (size("args") <= MAX_ARGUMENTS) & forall(
        parsed_args, lambda ts: ts.isNotNull()
    )
    return runs.select(
        *RUN_ORDER,
        when(
            is_valid, coalesce(get(parsed_args, 0), timestamp_literal(DEFAULT_START))
        ).alias("start_at"),
        when(is_valid, coalesce(get(parsed_args, 1), "started_at")).alias("end_at"),
    )


def changes_by_run(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the latest change and event check counts per id and ``run_id``.

    ``intervals`` is the output of :func:`run_intervals`. Events are deduplicated by id and the set
    of runs they are visible to. Only the latest is exploded to one row per run, after the final
    shuffle, so shuffle size does not grow with the number of overlapping runs.
    """
    bounded_events = _filter_to_run_bounds(events, intervals)
    aggregates = event_check_aggregates()
    events_with_intervals = with_intervals(
        bounded_events, "event_time", intervals, "start_at", "end_at"
    )
    eligible_runs = F.filter(
        "intervals", lambda run: col("received_at") <= run["started_at"]
    )
    batched = with_columns_once(
        events_with_intervals, run_ids=eligible_runs["run_id"]
    ).where("size(run_ids) > 0")
    deduplicated = latest_per_key(
        batched, ["id", "run_ids"], EVENT_ORDER, carry=(), **aggregates
    )

    by_run = deduplicated.repartition("id").withColumn(
        "run_id", explode_outer("run_ids")
    )
    totals = {name: F.sum(name) for name in aggregates}
    latest_events = latest_per_key(
        by_run, ["id", "run_id"], EVENT_ORDER, carry=(), **totals
    )
    return to_change_rows(latest_events, keep=["run_id", *aggregates])


@dataclass(frozen=True)
class Backlog:
    """Validated load requests: each run's outcome and its latest change per consumer."""

    outcomes: StagedResult
    changes: DataFrame

    @classmethod
    def check(cls, events: DataFrame, runs: DataFrame) -> Self:
        """Build and validate each run's batch: events in its interval received by its start."""
        intervals = run_intervals(runs)
        changes = stage(changes_by_run(events, intervals)).frame

        is_valid = col("start_at").isNotNull()
        outcome = (
            when(~is_valid, "bad_arguments")
            .when(col("failure").isNotNull(), "failed")
            .otherwise("loaded")
        )
        outcomes = intervals.join(
            evaluate_quality_gate(changes, by=["run_id"]), "run_id", "left"
        ).select(
            *RUN_ORDER,
            outcome.alias("outcome"),
            "start_at",
            "end_at",
            when(is_valid, coalesce("event_count", lit(0))).alias("event_count"),
            when(is_valid, coalesce("change_count", lit(0))).alias("change_count"),
            col("failure.check_name").alias("failed_check"),
            col("failure.column_name").alias("failed_column"),
        )
        return cls(stage(outcomes), changes.select("run_id", *CONSUMER_SCHEMA.names))

    def merge_into(self, table: MergeTarget) -> None:
        """Merge the net changes of all successful runs into ``table`` in a single write."""
        net_changes = compact_changes(self._loaded_changes(), LAST_LOAD_WINS, RUN_ORDER)
        with table.holding(net_changes) as changes:
            table.merge(changes, LAST_LOAD_WINS)

    def run_log(self, stored: DataFrame) -> DataFrame:
        """Return each run's outcome and row counts, given the initial table state ``stored``."""
        insert_counts = (
            route_changes(self._loaded_changes(), LAST_LOAD_WINS)
            .groupBy("id")
            .agg(F.min(struct(*RUN_ORDER))["run_id"].alias("run_id"))
            .join(stored, "id", "anti")
            .groupBy("run_id")
            .agg(count("*").alias("inserted"))
        )
        inserted = coalesce("inserted", lit(0))
        # The unpartitioned window is safe: it has one row per request, regardless of batch size.
        cumulative_window = Window.orderBy(*RUN_ORDER).rowsBetween(
            Window.unboundedPreceding, 0
        )
        rows_after = stored.agg(count("*")).scalar() + F.sum(inserted).over(
            cumulative_window
        )
        return (
            self.outcomes.frame.join(insert_counts, "run_id", "left")
            .withColumns(
                {"rows_before": rows_after - inserted, "rows_after": rows_after}
            )
            .drop("started_at", "inserted")
        )

    def _loaded_changes(self) -> DataFrame:
        with_outcome = lookup_join(
            self.changes, self.outcomes, ["run_id"], "inner", salt_by=["id"]
        )
        return with_outcome.where("outcome = 'loaded'").select(
            *RUN_ORDER, *CONSUMER_SCHEMA.names
        )


def _filter_to_run_bounds(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Filter events to the overall time bounds of all runs, using predicate pushdown."""
    bounds = map(unix_micros, (F.min("start_at"), F.max("end_at"), F.max("started_at")))
    bounds_row = intervals.where("start_at <= end_at").agg(*bounds).first()
    start, end, last_run_at = (from_micros(micros or 0) for micros in bounds_row)
    received_events = events.where(col("received_at") <= timestamp_literal(last_run_at))
    return filter_by_interval(received_events, Interval(start, end))
