"""Data retention: purge long-closed consumers from the table and feeds that could restore them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from statefold.functions.status import CLOSED
from statefold.functions.times import timestamp_literal
from statefold.operators.joins import lookup_join
from statefold.plans.events import filter_attributable_events, filter_status_events
from statefold.schema import EVENT_LOG_SCHEMA
from statefold.sources.json_lines import read_lines, with_envelope
from statefold.sources.table import StateTable
from statefold.staging import stage, temporary_stages


@dataclass(frozen=True)
class FeedLocations:
    """Directories of the Parquet event log and the JSON Lines event files."""

    log_folder: str
    lines_folder: str

    def log(self, spark: SparkSession) -> DataFrame:
        """Read the Parquet event log."""
        return spark.read.schema(EVENT_LOG_SCHEMA).parquet(self.log_folder)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read every line with its parsed envelope, which is null for blank or corrupt lines."""
        return with_envelope(read_lines(spark, self.lines_folder))


def find_ids_due_for_erasure(
    stored: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the ids closed before ``cutoff`` that have no later enable or disable event."""
    is_closed = col("status") == CLOSED
    reopenings = (
        filter_status_events(filter_attributable_events(events))
        .where(~is_closed)
        .groupBy("id")
        .agg(F.max("event_time").alias("reopened_at"))
    )
    return (
        stored.where(is_closed & (col("closed_at") < timestamp_literal(cutoff)))
        .join(reopenings, "id", "left")
        .where("reopened_at IS NULL OR reopened_at <= closed_at")
        .select("id")
    )


def purge_consumers(
    table: StateTable, feeds: FeedLocations, output: FeedLocations, cutoff: datetime
) -> int:
    """Delete expired consumers from the table, copy the feeds without them, and return their count.

    All other rows and lines, including corrupt ones, are written unchanged to the new ``output``
    directories. The owner of the old directories must then remove them. The table determines which
    ids have expired, so it is updated last: a purge that fails partway can be rerun.
    """
    log = feeds.log(table.spark)
    lines = feeds.lines(table.spark)
    all_events = log.unionByName(lines, allowMissingColumns=True)
    with temporary_stages():
        expired_ids = stage(
            find_ids_due_for_erasure(table.read(), all_events, cutoff).withColumn(
                "is_due", lit(True)
            )
        )

        def drop_expired(df: DataFrame, *salt_by: str) -> DataFrame:
            flagged = lookup_join(df, expired_ids, ["id"], salt_by=salt_by)
            return flagged.where("is_due IS NULL").drop("is_due")

        drop_expired(log, "timestamp", "received_at").write.parquet(output.log_folder)
        retained_lines = drop_expired(lines, "timestamp", "file_name").select(
            "line_text"
        )
        retained_lines.write.text(output.lines_folder)
        if expired_ids.row_count:
            table.overwrite(table.read().join(expired_ids.frame, "id", "anti"))
    return expired_ids.row_count
