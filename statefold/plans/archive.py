"""Archive the event log in a format optimised for downstream loads."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from statefold.functions.times import timestamp_literal, utc_month
from statefold.interval import Interval
from statefold.plans.events import filter_by_interval, with_event_time
from statefold.schema import ENVELOPE_SCHEMA, string_struct
from statefold.sources.outputs import read_folder, write_once
from statefold.storage import exists

_ARCHIVE_SCHEMA = StructType(
    [
        *ENVELOPE_SCHEMA,
        StructField("event_time", TimestampType()),
        *string_struct("corrupt_text", "kind"),
        StructField("event_month", DateType()),
        *string_struct("delivery"),
    ]
)


@dataclass(frozen=True)
class EventArchive:
    """Parsed events stored under ``location`` as Parquet, partitioned by event month.

    Corrupt records are written to a separate partition in the same pass.
    """

    spark: SparkSession
    location: str

    def add(self, events: DataFrame, delivery: str) -> bool:
        """Archive the output of ``read_json_events`` and return whether ``delivery`` was new."""
        records = with_event_time(events).withColumns(
            {
                "kind": when(col("corrupt_text").isNull(), "events").otherwise(
                    "corrupt"
                ),
                "event_month": utc_month("event_time"),
            }
        )
        # Rebalancing coalesces small months into few files and splits large ones across tasks.
        rebalanced = records.select(_ARCHIVE_SCHEMA.names[:-1]).hint(
            "rebalance", "event_month"
        )
        output_path = f"{self.location}/delivery={quote(delivery, safe='')}"
        return write_once(rebalanced, output_path, "kind", "event_month")

    def events(self, interval: Interval | None = None) -> DataFrame:
        """Read archived events, optionally filtered to ``interval`` with partition pruning."""
        # Fail fast so that a mistyped location is not mistaken for an empty interval.
        if not exists(self.spark, self.location):
            raise FileNotFoundError(f"There is no archive at {self.location}.")
        archived = self._rows().where("kind = 'events'").drop("kind", "corrupt_text")
        if interval is None:
            return archived
        start_month = utc_month(timestamp_literal(interval.start))
        end_month = utc_month(timestamp_literal(interval.end))
        return filter_by_interval(
            archived.where(col("event_month").between(start_month, end_month)), interval
        )

    def corrupt_lines(self) -> DataFrame:
        """Return the lines that could not be parsed as JSON objects."""
        return self._rows().where("kind = 'corrupt'").select("delivery", "corrupt_text")

    def monthly_summary(self) -> DataFrame:
        """Summarise events by month; those without a parseable timestamp have a null month."""
        return (
            self.events()
            .groupBy("event_month")
            .agg(
                count("*").alias("event_count"),
                count_distinct("id").alias("consumer_count"),
                F.min("event_time").alias("first_at"),
                F.max("event_time").alias("last_at"),
            )
        )

    def _rows(self) -> DataFrame:
        return read_folder(self.spark, self.location, _ARCHIVE_SCHEMA)


def deduplicate_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate envelopes, adding their first and last received times and delivery count."""
    return events.groupBy(*ENVELOPE_SCHEMA.names).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        count("*").alias("copies"),
    )
