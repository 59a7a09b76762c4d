"""Incremental per-consumer views: sessions, suppressed addresses and overdue verifications.

An event that arrives a year late can still merge two sessions or complete a verification. The
stream therefore maintains small partial aggregates that can be merged in any order, and each batch
updates the stored view from the aggregates of the affected consumers.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from statefold.functions.contacts import PENDING, VERIFIED, normalise_email
from statefold.functions.status import (
    CLOSED,
    DISABLED,
    STATUSES,
    lifecycle_columns,
    effective_status,
    status_from_reason,
)
from statefold.functions.times import timestamp_literal, shift_timestamp, time_bucket
from statefold.operators.joins import lookup_join
from statefold.operators.ordered import as_of_join
from statefold.operators.timeline import Timeline, lag_scan, running_sum
from statefold.plans.events import (
    filter_attributable_events,
    filter_status_events,
    with_payload,
)
from statefold.plans.gate import is_verified
from statefold.staging import StagedResult, stage
from statefold.streaming.job import IncrementalView

_SESSION_SPAN_SCHEMA = "first_at timestamp, last_at timestamp, event_count long"


class ConsumerSessions(IncrementalView):
    """Groups each consumer's events into sessions, split by inactivity longer than ``gap``.

    Events in a time bucket of width ``gap`` always share a session, so the state holds one
    aggregate per bucket, and sessions are built by merging adjacent buckets.
    """

    large_state = True
    keys = ("id", "slot")
    result_schema = f"id string, {_SESSION_SPAN_SCHEMA}, final_status string"
    result_keys = ("id", "first_at")

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, location)
        self._gap = gap

    def aggregate(self, events: DataFrame) -> DataFrame:
        status_times = lifecycle_columns(
            status_from_reason(col("reason")), col("event_time")
        )
        return (
            filter_attributable_events(events)
            .groupBy("id", time_bucket("event_time", self._gap).alias("slot"))
            .agg(
                F.min("event_time").alias("first_at"),
                F.max("event_time").alias("last_at"),
                count("*").alias("event_count"),
                *[F.max(time).alias(name) for name, time in status_times.items()],
            )
        )

    def before_and_after(
        self, affected_keys: StagedResult
    ) -> tuple[DataFrame, DataFrame]:
        # A bucket yields at most one session and its retraction, so both sides can share hot keys.
        hot_keys = (
            None
            if affected_keys.fits_broadcast
            else stage(self.totals.heavy("id")).frame
        )
        return self.output.current(affected_keys, hot_keys), self.derive(
            affected_keys, hot_keys
        )

    def derive(
        self, affected_keys: StagedResult, hot_keys: DataFrame | None = None
    ) -> DataFrame:
        is_new_session = col("first_at") > shift_timestamp("active_until", self._gap)
        timeline = (
            Timeline.of(
                self.totals.current(affected_keys, hot_keys, marked=True),
                ["id"],
                ["slot"],
            )
            .annotate(active_until=lag_scan("last_at"))
            .annotate(session=running_sum(is_new_session.cast("int")))
        )
        latest_status_times = {status: F.max(f"{status}_at") for status in STATUSES}
        final_status = effective_status(latest_status_times).alias("final_status")
        sessions = (
            timeline.rows()
            .groupBy("id", "session")
            .agg(*_session_span_aggregates(), final_status)
        )
        return sessions.drop("session")


class SuppressionFeed(IncrementalView):
    """Maintains an email suppression list for disabled or closed consumers.

    An event suppresses both the address in its payload and the one stored for its consumer. Stored
    addresses are joined to the aggregates rather than the events, so every join is one-to-one.
    """

    large_state = True
    keys = ("id", "mail_to")
    result_schema = f"mail_to string, {_SESSION_SPAN_SCHEMA}, any_closed boolean"
    result_keys = ("mail_to",)

    def __init__(self, consumers: DataFrame, location: str) -> None:
        super().__init__(consumers.sparkSession, location)
        self._accounts = consumers.select(
            "id", normalise_email(col("email")).alias("mail_to")
        )

    def aggregate(self, events: DataFrame) -> DataFrame:
        status = col("status")
        deactivations = filter_status_events(filter_attributable_events(events)).where(
            status.isin(DISABLED, CLOSED)
        )
        return (
            with_payload(deactivations, "email")
            .groupBy("id", normalise_email(col("email")).alias("mail_to"))
            .agg(
                F.min("event_time").alias("first_at"),
                F.max("event_time").alias("last_at"),
                count("*").alias("event_count"),
                F.max(status == CLOSED).alias("any_closed"),
            )
        )

    def affected(self, changed_df: DataFrame) -> DataFrame:
        affected_accounts = self._accounts.join(
            changed_df.select("id").distinct(), "id", "semi"
        )
        return (
            changed_df.select("mail_to")
            .union(affected_accounts.select("mail_to"))
            .dropna()
        )

    def derive(self, affected_keys: StagedResult) -> DataFrame:
        agg_exprs = [
            *_session_span_aggregates(),
            F.max("any_closed").alias("any_closed"),
        ]
        accounts = stage(
            lookup_join(
                self._accounts, affected_keys, ["mail_to"], "inner", salt_by=["id"]
            )
        )
        account_totals = (
            self.totals.current(accounts.renamed("id")).groupBy("id").agg(*agg_exprs)
        )
        table_matches = account_totals.join(accounts.frame, "id")
        payload_only_matches = self.totals.current(affected_keys).join(
            accounts.frame, [*self.keys], "anti"
        )
        return (
            table_matches.unionByName(payload_only_matches)
            .groupBy("mail_to")
            .agg(*agg_exprs)
        )


class VerificationReminders(IncrementalView):
    """Finds email verification requests that were not completed ``within`` a time limit.

    Every unverified request is stored with its ``due_at``, so it becomes overdue without an update.
    """

    large_state = True
    keys = ("id", "event_time")
    result_schema = "id string, pending_at timestamp, due_at timestamp"
    result_keys = ("id", "pending_at")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        within: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, location)
        self._within = within

    def aggregate(self, events: DataFrame) -> DataFrame:
        return (
            with_payload(
                filter_attributable_events(events), "email_verification_status"
            )
            .where(col("email_verification_status").isin(PENDING, VERIFIED))
            .groupBy(*self.keys)
            .agg(F.max(is_verified()).alias("is_answer"))
        )

    def derive(self, affected_keys: StagedResult) -> DataFrame:
        totals = self.totals.current(affected_keys)
        verifications = totals.where("is_answer").select(
            "id", col("event_time").alias("answered_at")
        )
        requests = totals.where("NOT is_answer").select(
            "id",
            col("event_time").alias("pending_at"),
            shift_timestamp("event_time", self._within).alias("due_at"),
        )
        return (
            as_of_join(requests, "due_at", verifications, "answered_at", ["id"])
            .where("answered_at IS NULL OR answered_at < pending_at")
            .drop("answered_at")
        )

    def result(self, now: datetime | None = None) -> DataFrame:
        """Return the unverified requests that are overdue as of ``now``."""
        return (
            super()
            .result()
            .where(col("due_at") <= timestamp_literal(now or datetime.now(UTC)))
        )


def _session_span_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("event_count").alias("event_count"),
    ]
