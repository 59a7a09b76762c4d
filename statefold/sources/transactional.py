"""The consumer table in a transactional table format, such as Delta Lake or Iceberg.

The session must provide the format's JARs and catalog. This module uses only standard SQL.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from statefold.operators.merge import MergePolicy, build_merge_sql, route_changes
from statefold.sources.table import CONSUMER_LAYOUT, TableLayout
from statefold.staging import cached


@dataclass(frozen=True)
class TransactionalTable:
    """A catalog table updated with a single ``MERGE INTO`` per load."""

    spark: SparkSession
    name: str
    layout: TableLayout = CONSUMER_LAYOUT

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        using: str,
        layout: TableLayout = CONSUMER_LAYOUT,
    ) -> Self:
        """Open the table, creating it in the ``using`` format if it does not exist."""
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({layout.schema.toNullable().toDDL()})
            USING {using} PARTITIONED BY ({layout.partition_column})
            """)
        return cls(spark, name, layout)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name).select(self.layout.schema.names)

    def holding(self, changes: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache ``changes`` without repartitioning, since the table format plans its own join."""
        return cached(changes)

    def merge(self, changes: DataFrame, policy: MergePolicy) -> int:
        """Upsert ``changes`` and return the number of inserted keys. Reads ``changes`` twice."""
        routed_df = route_changes(changes, policy)
        new_key_count = routed_df.join(self.read(), policy.key, "anti").count()
        merge_sql = build_merge_sql(
            self.name, "{changes}", self.layout.schema.names, policy
        )
        routed_df.sparkSession.sql(merge_sql, changes=routed_df)
        return new_key_count

    def truncate(self) -> None:
        """Delete all rows in one transaction, keeping the table definition."""
        self.spark.sql(f"DELETE FROM {self.name}")
