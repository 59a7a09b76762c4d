"""Streaming ingestion jobs: change row extraction, deduplication and consumer table upserts."""

from dataclasses import replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from statefold.functions.status import PRECEDENCE, status_rank
from statefold.functions.values import hash_columns
from statefold.operators.columns import with_columns_once
from statefold.operators.latest import latest_per_key
from statefold.plans.events import (
    PAYLOAD_FIELDS,
    filter_attributable_events,
    to_change_rows,
    filter_status_events,
    filter_timestamped_events,
    with_event_time,
)
from statefold.plans.gate import with_validation_errors
from statefold.plans.state import LAST_LOAD_WINS
from statefold.schema import CONSUMER_SCHEMA, EVENT_LOG_SCHEMA, string_struct
from statefold.sources.json_lines import is_blank_line, with_envelope
from statefold.sources.outputs import read_folder
from statefold.sources.table import MergeTarget
from statefold.staging import cached
from statefold.streaming.job import StreamJob
from statefold.streaming.outputs import BatchOutput

_UNIQUE_EVENT_SCHEMA = (
    string_struct("id", "reason").add("event_time", "timestamp").add("event", "string")
)


def _precedence_key_sql(alias: str) -> str:
    statuses = ", ".join(f"'{status}'" for status in PRECEDENCE)
    rank = f"array_position(array({statuses}), {alias}.status)"
    return f"struct({alias}.updated_at, {rank}, {alias}.source, {alias}.agent)"


# Compare changes by a total order so that a consumer's status does not depend on arrival order.
HIGHEST_PRECEDENCE_WINS = replace(
    LAST_LOAD_WINS,
    guard=f"{_precedence_key_sql('change')} > {_precedence_key_sql('stored')}",
)


class ChangeIngest(StreamJob):
    """Converts incoming JSON lines to change rows with exactly-once semantics."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._changes = BatchOutput(spark, f"{location}/changes", CONSUMER_SCHEMA)
        self._unusable = BatchOutput(
            spark, f"{location}/unusable", string_struct("line_text", "problem")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Parse one micro-batch, writing its change rows and quarantining invalid lines."""
        error_type = when(col("is_object"), "untimed").otherwise("corrupt")
        with cached(
            with_event_time(with_envelope(lines.where(~is_blank_line())))
        ) as parsed_df:
            invalid_df = parsed_df.where("event_time IS NULL").withColumn(
                "problem", error_type
            )
            self._changes.write(
                to_change_rows(filter_timestamped_events(parsed_df)), batch_id
            )
            self._unusable.write(invalid_df, batch_id)

    def result(self) -> DataFrame:
        return self._changes.read().drop("batch_id")

    def unusable_lines(self) -> DataFrame:
        """Return the lines that were corrupt or had no parseable timestamp."""
        return self._unusable.read()


class StateUpsert(StreamJob):
    """Upserts events into a consumer table, quarantining invalid events instead of failing.

    A change applies only if it has higher precedence than the stored row, so a late event never
    overwrites a newer status and replaying a batch is idempotent.
    """

    def __init__(self, table: MergeTarget, location: str) -> None:
        super().__init__(table.spark, location)
        self._table = table
        self._rejected = BatchOutput(
            table.spark,
            f"{location}/rejected",
            StructType([*EVENT_LOG_SCHEMA, *string_struct("faults")]),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table, reading and parsing each event only once."""
        with cached(with_validation_errors(events, *PAYLOAD_FIELDS)) as validated_df:
            self._rejected.write(validated_df.where("faults <> ''"), batch_id)
            valid_df = filter_status_events(validated_df.where("faults = ''"))
            ranked_df = valid_df.withColumn("rank", status_rank(col("status")))
            order_cols = ["event_time", "rank", "source", "agent"]
            value_cols = [
                name for name in ("reason", *PAYLOAD_FIELDS) if name not in order_cols
            ]
            latest_df = latest_per_key(ranked_df, ["id"], order_cols, value_cols)
            with self._table.holding(to_change_rows(latest_df)) as changes:
                self._table.merge(changes, HIGHEST_PRECEDENCE_WINS)

    def result(self) -> DataFrame:
        return self._table.read()

    def rejected_events(self) -> DataFrame:
        """Return the quarantined events with their validation errors."""
        return self._rejected.read()


class EventDeduplication(StreamJob):
    """Deduplicates events, no matter how late the duplicates arrive.

    The state store holds a hash of each event rather than its payload.
    """

    large_state = True

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        events = filter_attributable_events(stream).select(_UNIQUE_EVENT_SCHEMA.names)
        dedup_key = hash_columns(
            "id", "reason", unix_micros("event_time").alias("micros"), "event"
        )
        return (
            with_columns_once(events, digest=dedup_key)
            .where(~_is_recent_duplicate("digest"))
            .dropDuplicates(["digest"])
            .drop("digest")
            .writeStream.format("parquet")
            .option("path", f"{self.location}/events")
        )

    def result(self) -> DataFrame:
        return read_folder(self.spark, f"{self.location}/events", _UNIQUE_EVENT_SCHEMA)


def _is_recent_duplicate(column: str) -> Column:
    """Flag values already seen in the same Arrow batch. Only ``column`` is sent to Python.

    Dropping these rows keeps heavily duplicated events from skewing the shuffle. A streaming
    ``dropDuplicates`` does no map-side deduplication, and a streaming aggregation would keep every
    payload in its state.
    """

    @pandas_udf("boolean")
    def is_duplicate(values: pd.Series) -> pd.Series:
        return values.duplicated()

    return is_duplicate.asNondeterministic()(column)
