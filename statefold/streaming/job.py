"""Base classes for starting streaming jobs and incrementally updating their output."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from statefold.schema import EVENT_LOG_SCHEMA
from statefold.session import override_settings
from statefold.staging import StagedResult, stage, temporary_stages
from statefold.streaming.outputs import KeyedOutput

_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and output under ``location``."""

    # Whether the job's state grows with the number of consumers, and so must be kept off-heap.
    large_state = False
    # Shuffle partition count, unless the session sets one. It cannot change after the first run.
    partitions: int | None = None

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that processes ``stream``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.location}/progress"
        )
        settings = dict(_ROCKSDB_STATE_STORE_SETTINGS) if self.large_state else {}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = self.partitions
        # A query copies the session's settings when it starts, so a temporary override is enough.
        with override_settings(self.spark, settings, only_unset=True):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


class RunningAggregate(StreamJob):
    """A streaming aggregation that writes only the groups updated by each micro-batch.

    The cost of a batch therefore depends on its own size, not on the history. Partial aggregation
    before the shuffle means a hot key reaches the state store as one row per task.
    """

    keys: tuple[str, ...]

    # Number of batches between compactions, which rewrite the output without superseded rows.
    condense_every = 100

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Aggregate the events by ``keys``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the new totals for the groups updated by one micro-batch."""
        if not self.totals.write(updates_df.withColumn("sign", lit(1)), batch_id):
            # This replayed batch is already written, but must still run for Spark to commit state.
            updates_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.totals.current()

    @cached_property
    def totals(self) -> KeyedOutput:
        """The stored totals for each group."""
        schema = self.aggregate(self.spark.createDataFrame([], EVENT_LOG_SCHEMA)).schema
        return self._keyed_output("totals", schema, self.keys)

    def _keyed_output(
        self, name: str, schema: StructType, keys: tuple[str, ...]
    ) -> KeyedOutput:
        return KeyedOutput(
            self.spark, f"{self.location}/{name}", schema, keys, self.condense_every
        )


class IncrementalView(RunningAggregate):
    """A streaming aggregation that also maintains a materialized view derived from its totals.

    Each batch recomputes the view only for the affected entities, such as consumers, and writes
    the resulting inserts and retractions to :attr:`output`.
    """

    # The view's schema and key columns. The first key column identifies the entity.
    result_schema: str
    result_keys: tuple[str, ...]

    def affected(self, updates_df: DataFrame) -> DataFrame:
        """Return the keys of the entities whose view rows may depend on the updated totals."""
        return updates_df.select(self.result_keys[0])

    @abstractmethod
    def derive(self, entity_keys: StagedResult) -> DataFrame:
        """Compute the view rows for ``entity_keys`` from the current totals."""

    def before_and_after(
        self, entity_keys: StagedResult
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and the recomputed view rows for ``entity_keys``."""
        return self.output.current(entity_keys), self.derive(entity_keys)

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        super().store(updates_df, batch_id)
        with temporary_stages():
            entity_keys = stage(self.affected(self.totals.changes(batch_id)).distinct())
            before_df, after_df = self.before_and_after(entity_keys)
            signed_df = before_df.withColumn("sign", lit(-1)).unionByName(
                after_df.withColumn("sign", lit(1))
            )
            diff_df = signed_df.groupBy(before_df.columns).agg(
                F.sum("sign").alias("sign")
            )
            self.output.write(diff_df.where("sign <> 0"), batch_id)

    def result(self) -> DataFrame:
        return self.output.current()

    @cached_property
    def output(self) -> KeyedOutput:
        """The materialized view and its per-batch changelog."""
        schema = StructType.fromDDL(self.result_schema)
        return self._keyed_output("output", schema, self.result_keys)
