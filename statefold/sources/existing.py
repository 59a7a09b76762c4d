"""Load into an existing, externally created catalog table without changing its definition."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statefold.operators.merge import MergePolicy, effective_changes, upsert
from statefold.session import override_settings
from statefold.sources.orc import fail_on_lossy_timestamps
from statefold.sources.table import (
    CONSUMER_LAYOUT,
    FILE_FORMATS,
    MergeTarget,
    StateTable,
    TableLayout,
    count_new_keys_by_partition,
    get_state_table_location,
)
from statefold.sources.transactional import TransactionalTable
from statefold.staging import cached, stage


def open_existing_table(
    spark: SparkSession, name: str, layout: TableLayout = CONSUMER_LAYOUT
) -> MergeTarget:
    """Open a catalog table. Formats other than Parquet and ORC must support ``MERGE INTO``."""
    if location := get_state_table_location(spark, name):
        return StateTable.open(spark, name, dirname(location), layout=layout)
    table_info = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    provider = table_info.get("Provider", "").lower()
    if provider not in FILE_FORMATS:
        return TransactionalTable(spark, name, layout)

    actual = {
        (c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)
    }
    expected = {
        (
            field.name,
            field.dataType.simpleString(),
            field.name == layout.partition_column,
        )
        for field in layout.schema
    }
    if mismatched := sorted({column for column, _, _ in actual ^ expected}):
        raise ValueError(
            f"{name} has other types, columns or partitions at {mismatched}."
        )
    return PlainTable(spark, name, provider, layout)


@dataclass(frozen=True)
class PlainTable:
    """A partitioned Parquet or ORC table, updated by ``INSERT OVERWRITE`` of changed partitions.

    Spark replaces the partitions one at a time after all tasks have finished, so writes are not
    atomic. Prefer :class:`StateTable` or a transactional format where possible.
    """

    spark: SparkSession
    name: str
    file_format: str
    layout: TableLayout

    def read(self) -> DataFrame:
        """Read the current rows through the catalog, including those written by other jobs."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(self.layout.schema.names)

    def holding(self, changes: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache ``changes`` for reuse across validation and the merge."""
        return cached(changes)

    def merge(self, changes: DataFrame, policy: MergePolicy) -> int:
        """Upsert ``changes`` and return the number of inserted keys."""
        self.layout.check(policy)
        target_df = self.read()
        partition_col = self.layout.partition_column
        with cached(
            effective_changes(target_df, changes, policy, partition_col)
        ) as effective_df:
            new_key_counts = count_new_keys_by_partition(effective_df, partition_col)
            if not new_key_counts:
                return 0
            affected_df = target_df.where(
                col(partition_col).isin([value for (value,) in new_key_counts])
            )
            merged = stage(upsert(affected_df, effective_df, policy))
        output_df = merged.frame.select(self.spark.table(self.name).columns)
        if self.file_format == "orc":
            output_df = fail_on_lossy_timestamps(output_df)
        self._insert_overwrite(output_df, "dynamic")
        merged.release()
        return sum(new_key_counts.values())

    def truncate(self) -> None:
        """Delete all rows, keeping the table definition."""
        # TRUNCATE TABLE is not allowed on external tables.
        empty_df = self.spark.createDataFrame([], self.spark.table(self.name).schema)
        self._insert_overwrite(empty_df, "static")

    def _insert_overwrite(self, df: DataFrame, mode: str) -> None:
        with override_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": mode}
        ):
            df.write.insertInto(self.name, overwrite=True)
