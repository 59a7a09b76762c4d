"""Windowed streaming counts. State grows with the number of windows, not the number of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, window

from statefold.functions.status import status_from_reason
from statefold.functions.times import HOUR, shift_timestamp
from statefold.plans.events import filter_timestamped_events
from statefold.plans.gate import with_validation_errors
from statefold.streaming.job import RunningAggregate


class HourlyStatusCounts(RunningAggregate):
    """Counts all events, and those arriving over an hour late, by event-time hour and status."""

    keys = ("hour_start", "status")

    def aggregate(self, events: DataFrame) -> DataFrame:
        status = coalesce(status_from_reason(col("reason")), lit("unmapped"))
        is_late = col("received_at") > shift_timestamp("event_time", HOUR)
        return (
            filter_timestamped_events(events)
            .groupBy(window("event_time", "1 hour"), status.alias("status"))
            .agg(count("*").alias("event_count"), count_if(is_late).alias("late_count"))
            .selectExpr(
                "window.start AS hour_start", "status", "event_count", "late_count"
            )
        )


class QualityAlerts(RunningAggregate):
    """Alerts when more than one in ``one_in`` events in a sliding 24-hour window are invalid."""

    keys = ("window_start",)

    def __init__(self, spark: SparkSession, location: str, one_in: int = 20) -> None:
        super().__init__(spark, location)
        self._one_in = one_in

    def aggregate(self, events: DataFrame) -> DataFrame:
        is_invalid = col("faults") != ""
        return (
            with_validation_errors(events)
            .groupBy(window("received_at", "24 hours", "6 hours"))
            .agg(
                count("*").alias("event_count"),
                count_if(is_invalid).alias("faulty_count"),
            )
            .selectExpr("window.start AS window_start", "event_count", "faulty_count")
            .withColumn(
                "alert", col("faulty_count") * self._one_in > col("event_count")
            )
        )
