"""Reports on agent activity and the email verification funnel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    when,
)

from statefold.functions.contacts import PENDING
from statefold.functions.status import CLOSED, DISABLED, ENABLED, status_from_reason
from statefold.functions.times import HOUR, elapsed_time, utc_month
from statefold.operators.timeline import Timeline, aggregate_over_key
from statefold.plans.events import (
    filter_attributable_events,
    filter_status_events,
    with_payload,
)
from statefold.plans.gate import is_verified


def top_agents(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` agents per month by number of consumers disabled or closed."""
    status = col("status")
    deactivations = filter_status_events(filter_attributable_events(events)).where(
        status.isin(DISABLED, CLOSED)
    )
    by_agent = (
        with_payload(deactivations, "agent")
        .where("agent IS NOT NULL")
        .groupBy(utc_month("event_time").alias("event_month"), "agent", "id")
        .agg(
            F.max(status == DISABLED).alias("disabled"),
            F.max(status == CLOSED).alias("closed"),
        )
        .groupBy("event_month", "agent")
        .agg(
            count("*").alias("consumer_count"),
            count_if("disabled").alias("disabled_count"),
            count_if("closed").alias("closed_count"),
        )
    )
    # Spark applies the rank limit within each task before shuffling by month.
    rank_window = Window.partitionBy("event_month").orderBy(
        desc("consumer_count"), "agent"
    )
    ranked = by_agent.select(
        "event_month",
        row_number().over(rank_window).alias("agent_rank"),
        *by_agent.columns[1:]
    )
    return ranked.where(col("agent_rank") <= top_n)


def verification_steps(events: DataFrame) -> DataFrame:
    """Count consumers at each funnel step (pending, verified, enabled) by start month."""
    event_time = col("event_time")
    is_pending = col("email_verification_status") == PENDING
    is_enabling = status_from_reason(col("reason")) == ENABLED
    # Only verifications keep a row per timestamp, as the relevant one depends on the first request.
    funnel_times = (
        with_payload(filter_attributable_events(events), "email_verification_status")
        .where(is_pending | is_verified() | is_enabling)
        .groupBy("id", when(is_verified(), event_time).alias("verified_at"))
        .agg(
            F.min(when(is_pending, event_time)).alias("pending_at"),
            F.max(when(is_enabling, event_time)).alias("enabled_at"),
        )
    )
    timeline = Timeline.of(funnel_times, ["id"], ["verified_at"])
    by_consumer = (
        timeline.annotate(started_at=aggregate_over_key(F.min, col("pending_at")))
        .rows()
        .where("started_at IS NOT NULL")
        .groupBy("id", "started_at")
        .agg(
            expr("min(verified_at) FILTER (WHERE verified_at > started_at)").alias(
                "verified_at"
            ),
            F.max("enabled_at").alias("enabled_at"),
        )
    )
    return by_consumer.groupBy(utc_month("started_at").alias("start_month")).agg(
        count("*").alias("pending_count"),
        count("verified_at").alias("verified_count"),
        count_if(col("enabled_at") >= col("verified_at")).alias("enabled_count"),
        avg(elapsed_time("started_at", "verified_at", HOUR)).alias("mean_hours"),
    )
