"""Gap-filled daily time series by status."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from statefold.functions.status import STATUSES
from statefold.functions.times import utc_day
from statefold.interval import Interval
from statefold.plans.events import filter_by_interval, filter_status_events


def daily_totals(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Group by ``day`` and ``status`` and sum all other columns, zero-filling missing groups."""
    measures = [name for name in df.columns if name not in ("day", "status")]
    date_spine = (
        df.sparkSession.range(1, numPartitions=1)
        .select(explode(sequence(lit(first_day), lit(last_day))).alias("day"))
        .withColumn("status", explode(lit(list(STATUSES))))
    )
    return (
        df.where(col("day").between(first_day, last_day))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "status")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in measures])
    )


def daily_event_counts(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the ``event_count`` per event-time ``day`` and ``status``."""
    interval = Interval(
        datetime.combine(first_day, time.min), datetime.combine(last_day, time.max)
    )
    status_events = filter_status_events(filter_by_interval(events, interval)).select(
        utc_day("event_time").alias("day"), "status", lit(1).alias("event_count")
    )
    return daily_totals(status_events, first_day, last_day)
