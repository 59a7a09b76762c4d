"""Idempotent sinks for streaming jobs, so that replaying a batch does not create duplicates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from statefold.operators.joins import lookup_join
from statefold.operators.latest import latest_per_key
from statefold.operators.skew import find_heavy_keys
from statefold.sources.outputs import read_folder, write_once
from statefold.staging import StagedResult
from statefold.storage import iter_matching_descending


@dataclass(frozen=True)
class BatchOutput:
    """A plain Parquet directory partitioned by ``batch_id``."""

    spark: SparkSession
    location: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch unless it already exists, and return whether it was written."""
        return write_once(df.to(self.schema.toNullable()), self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` partition column."""
        partitioned_schema = StructType([*self.schema]).add("batch_id", "long")
        return read_folder(self.spark, self.location, partitioned_schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return read_folder(self.spark, self._folder(batch_id), self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/batch_id={batch_id}"


@dataclass(frozen=True)
class KeyedOutput:
    """A table with one current row per key, stored as a per-batch changelog.

    ``sign`` is 1 for an upsert and -1 for a retraction. Every ``condense_every`` batches, the
    current rows are compacted into a new directory. Only the latest directory is read.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    condense_every: int

    def write(self, changes: DataFrame, batch_id: int) -> bool:
        """Write one batch of changes, compacting first if due, and return whether it was new."""
        if batch_id and batch_id % self.condense_every == 0:
            snapshot_df = self.current().withColumns(
                {"sign": lit(1), "batch_id": lit(batch_id - 1)}
            )
            write_once(snapshot_df, self._folder(batch_id), "batch_id")
        return self._batches().write(changes, batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Read one batch's changes. Only batches since the last compaction are available."""
        return self._batches().read_batch(batch_id)

    def current(
        self,
        key_filter: StagedResult | None = None,
        heavy_keys: DataFrame | None = None,
        *,
        marked: bool = False,
    ) -> DataFrame:
        """Return the current rows, optionally limited to the distinct keys in ``key_filter``.

        If ``key_filter`` is too large to broadcast, the stored rows are first counted to detect
        skew, unless ``heavy_keys`` is given. For such a join, ``marked`` adds the ``_is_heavy``
        flag for use by a timeline.
        """
        df = stored_df = self._batches().read()
        if key_filter:
            join_keys = key_filter.frame.columns
            df = lookup_join(
                stored_df,
                key_filter,
                join_keys,
                "inner",
                salt_by=self.keys,
                heavy=heavy_keys,
                keep_shares=marked,
            )
        # All rows for a key are in one salt bucket, so deduplication reuses the join's partitioning.
        # With the skew flag first, the same sort also orders the rows for staging by that flag.
        skew_cols = [name for name in df.columns if name not in stored_df.columns]
        latest_df = latest_per_key(df, [*skew_cols, *self.keys], ["batch_id", "sign"])
        return (
            latest_df.where("sign > 0")
            .select(*self.schema.names, *skew_cols)
            .drop("_salt")
        )

    def heavy(self, *columns: str) -> DataFrame:
        """Return the skewed values of ``columns``, which have too many stored rows for one task."""
        return find_heavy_keys(
            self._batches().read().groupBy(*columns).count(), columns
        )

    def _batches(self) -> BatchOutput:
        latest_dir = next(
            iter_matching_descending(self.spark, f"{self.location}/since-*"),
            self._folder(0),
        )
        return BatchOutput(
            self.spark, latest_dir, StructType([*self.schema]).add("sign", "integer")
        )

    def _folder(self, first_batch_id: int) -> str:
        return f"{self.location}/since-{first_batch_id:012d}"
