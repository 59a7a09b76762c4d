"""A catalog table with one row per key, backed by plain Parquet or ORC files.

The table is partitioned by a column that is immutable for each key, then subpartitioned into
shards by key hash. It is bucketed by the same hash, so a merge shuffles only the changes and
rewrites only the shards that contain changed rows. New files are written to a new folder, and the
partition locations in the catalog are then updated to point to them.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from posixpath import basename
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, pmod
from pyspark.sql.types import StructType

from statefold.functions.values import any_of
from statefold.operators.merge import (
    IS_NEW,
    MergePolicy,
    effective_changes,
    route_changes,
    upsert,
)
from statefold.schema import CONSUMER_SCHEMA
from statefold.session import override_settings
from statefold.sources.orc import fail_on_lossy_timestamps
from statefold.sources.versions import Version, VersionedFolder
from statefold.staging import cached
from statefold.storage import list_matching, make_folder, qualify_path

FILE_FORMATS = ("parquet", "orc")
SHARD_COLUMN = "key_shard"
_MAX_SHARDS = 256
_CATALOG_THREADS = 8
_BUCKET_BYTES = 512 * 1024**2
_LOCATION_PROPERTY = "statefold.location"
_VERSION_PROPERTY = "statefold.version"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key column and small integer partition column."""

    schema: StructType
    key: str
    partition_column: str

    def check(self, policy: MergePolicy) -> None:
        """Reject a merge policy that uses a different key or updates the partition column."""
        if policy.key != self.key or policy.rules_setting(self.partition_column):
            raise ValueError(
                f"A policy must match on {self.key} and keep {self.partition_column}."
            )


CONSUMER_LAYOUT = TableLayout(
    CONSUMER_SCHEMA, key="id", partition_column="created_at_year"
)


class MergeTarget(Protocol):
    """Interface for the target table of a load. See :class:`StateTable` for method details."""

    spark: SparkSession
    name: str
    layout: TableLayout

    def read(self) -> DataFrame: ...

    def holding(self, changes: DataFrame) -> AbstractContextManager[DataFrame]: ...

    def merge(self, changes: DataFrame, policy: MergePolicy) -> int: ...

    def truncate(self) -> None: ...


def choose_bucket_count(spark: SparkSession, expected_bytes: int = 0) -> int:
    """Choose a bucket count that uses every core and limits the data size per merge task."""
    desired = max(
        spark.sparkContext.defaultParallelism, math.ceil(expected_bytes / _BUCKET_BYTES)
    )
    return min(desired, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def count_new_keys_by_partition(
    effective_df: DataFrame, *partition_cols: str
) -> dict[tuple, int]:
    """Count the new keys in each partition affected by the output of ``effective_changes``."""
    counts = effective_df.groupBy(*partition_cols).agg(count_if(IS_NEW)).collect()
    if any(None in row for row in counts):
        raise ValueError(f"A new row has no {partition_cols[0]}.")
    return {row[:-1]: row[-1] for row in counts}


def get_state_table_location(spark: SparkSession, name: str) -> str | None:
    """Return a catalog table's data folder, or ``None`` if it is not a :class:`StateTable`."""
    return _get_table_properties(spark, name).get(_LOCATION_PROPERTY)


@dataclass
class StateTable:
    """A table of the current state of each key, readable with plain ``spark.table(name)``."""

    spark: SparkSession
    name: str
    location: str
    layout: TableLayout
    file_format: str
    buckets: int
    files: VersionedFolder
    _in_catalog: Version | None = field(default=None, init=False)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        location: str,
        *,
        layout: TableLayout = CONSUMER_LAYOUT,
        file_format: str = "parquet",
        buckets: int | None = None,
    ) -> Self:
        """Open or create the table. An existing table keeps its rows, format and bucket count.

        The files are the source of truth, so this also recovers a write interrupted before the
        catalog update, and registers the table in a catalog that does not have it yet.
        ``buckets`` sets the number of tasks in a merge; see :func:`choose_bucket_count`.
        """
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"The format must be one of {FILE_FORMATS}, not {file_format!r}."
            )
        # The catalog and the file system resolve relative paths differently.
        location = qualify_path(spark, location)
        default_subfolder = (
            f"{file_format}-{buckets or choose_bucket_count(spark)}-buckets"
        )
        subfolder = (
            _get_active_storage_folder(spark, name, location) or default_subfolder
        )
        stored_format, stored_buckets, _ = subfolder.split("-")
        files = VersionedFolder(
            spark, f"{location}/{subfolder}", (layout.partition_column, SHARD_COLUMN)
        )
        table = cls(
            spark, name, location, layout, stored_format, int(stored_buckets), files
        )
        table._create_if_absent()
        table._catch_up()
        return table

    def read(self) -> DataFrame:
        """Read the current rows through the catalog, including those written by other jobs."""
        self._catch_up()
        return self.spark.table(self.name).select(self.layout.schema.names)

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so joins do not shuffle the table."""
        return df.repartition(self.buckets, self.layout.key)

    @contextmanager
    def holding(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Cache bucket-aligned ``changes`` for reuse across validation and the merge."""
        with ExitStack() as stack:
            # Caching pins the plan, so an aggregation by key is bucket-aligned by its own shuffle.
            with override_settings(
                changes.sparkSession, {"spark.sql.shuffle.partitions": self.buckets}
            ):
                cached_df = stack.enter_context(cached(self.align(changes)))
            yield cached_df

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        base = self.files.current()
        self._write(base, self.align(df), keep_others=False)
        self._move_on_from(base)

    def truncate(self) -> None:
        """Delete all rows, keeping the table name, schema and partitioning."""
        self.overwrite(self.read().limit(0))

    def merge(self, changes: DataFrame, policy: MergePolicy) -> int:
        """Upsert ``changes`` atomically and return the number of inserted keys.

        Nothing is written if no row would change. ``changes`` is read twice; see :meth:`holding`.
        """
        self.layout.check(policy)
        base = self._catch_up()
        partition_col = self.layout.partition_column
        target_df = self.spark.table(self.name)
        routed_df = self._sharded(route_changes(changes, policy))
        shards = [
            shard for (shard,) in routed_df.select(SHARD_COLUMN).distinct().collect()
        ]
        pruned_df = target_df.where(col(SHARD_COLUMN).isin(shards))
        with cached(
            effective_changes(pruned_df, routed_df, policy, partition_col)
        ) as effective_df:
            new_key_counts = count_new_keys_by_partition(
                effective_df, partition_col, SHARD_COLUMN
            )
            affected_shards = defaultdict(list)
            for value, shard in new_key_counts:
                affected_shards[value].append(shard)
            if affected_shards:
                is_affected = any_of(
                    (col(partition_col) == value)
                    & col(SHARD_COLUMN).isin(partition_shards)
                    for value, partition_shards in affected_shards.items()
                )
                merged_df = upsert(target_df.where(is_affected), effective_df, policy)
                self._write(base, merged_df, keep_others=True)
        # Unpersist first: Spark replans cached queries on the table after every catalog change.
        self._move_on_from(base)
        return sum(new_key_counts.values())

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write bucket-aligned rows to a new folder without committing them to the table."""
        typed_df = df.to(self.layout.schema.toNullable())
        if self.file_format == "orc":
            typed_df = fail_on_lossy_timestamps(typed_df)
        # Bucketed writes require a table. This one is external, so dropping it keeps the files.
        temp_table = f"{self.name}_writing_{uuid.uuid4().hex[:12]}"
        writer = self._sharded(typed_df).write.partitionBy(*self.files.partition_by)
        bucketed_writer = writer.bucketBy(self.buckets, self.layout.key).sortBy(
            self.layout.key
        )
        bucketed_writer.saveAsTable(temp_table, self.file_format, path=folder)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _write(self, base: Version, df: DataFrame, *, keep_others: bool) -> None:
        self.files.switch(
            base, lambda path: self.write_files(df, path), keep_others=keep_others
        )

    def _move_on_from(self, base: Version) -> None:
        self._catch_up()
        self.files.discard(base)

    def _sharded(self, df: DataFrame) -> DataFrame:
        """Add the shard column. Each bucket maps to one shard, so sharding adds no files."""
        return df.withColumn(
            SHARD_COLUMN, pmod(F.hash(self.layout.key), self.buckets) % _MAX_SHARDS
        )

    def _create_if_absent(self) -> None:
        make_folder(self.spark, self.files.location)
        location = _quote_sql_string(self.files.location)
        columns = self.layout.schema.toNullable().toDDL()
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {SHARD_COLUMN} INT)
            USING {self.file_format}
            PARTITIONED BY ({", ".join(self.files.partition_by)})
            CLUSTERED BY ({self.layout.key}) INTO {self.buckets} BUCKETS
            LOCATION {location}
            TBLPROPERTIES (
                '{_LOCATION_PROPERTY}' = {location}, '{_VERSION_PROPERTY}' = '{Version().name}'
            )
            """)

    def _catch_up(self) -> Version:
        """Sync the catalog to the latest committed version and return that version."""
        current = self.files.current()
        if current != self._in_catalog:
            if (
                _get_table_properties(self.spark, self.name).get(_VERSION_PROPERTY)
                != current.name
            ):
                self._point_catalog_at(current)
            self._in_catalog = current
        return current

    def _point_catalog_at(self, current: Version) -> None:
        """Sync the catalog's partitions. The version is set last so a partial sync is retried."""
        last_synced = self._in_catalog
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        add_clauses, relocate_clauses = [], []
        for partition, folder in current.partitions.items():
            path = _quote_sql_string(f"{self.files.location}/{folder}/{partition}")
            if partition not in registered:
                add_clauses.append(f"{_partition_clause(partition)} LOCATION {path}")
            elif not last_synced or last_synced.partitions.get(partition) != folder:
                relocate_clauses.append(
                    f"{_partition_clause(partition)} SET LOCATION {path}"
                )
        # SET LOCATION takes one partition at a time; dropping and re-adding would hide its rows.
        with ThreadPoolExecutor(_CATALOG_THREADS) as pool:
            list(pool.map(self._alter, relocate_clauses))
        if add_clauses:
            self._alter(f"ADD {' '.join(add_clauses)}")
        if stale_partitions := registered - current.partitions.keys():
            self._alter(f"DROP {', '.join(map(_partition_clause, stale_partitions))}")
        self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{current.name}')")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _get_active_storage_folder(
    spark: SparkSession, name: str, location: str
) -> str | None:
    """Return an existing table's subfolder name, which encodes its format and bucket count."""
    if not spark.catalog.tableExists(name):
        matches = list_matching(spark, f"{location}/*-buckets")
        return basename(matches[0]) if matches else None
    parent, _, subfolder = (get_state_table_location(spark, name) or "").rpartition("/")
    if parent != location:
        raise ValueError(
            f"The catalog already has a table {name} that is not kept at {location}."
        )
    return subfolder


def _partition_clause(partition: str) -> str:
    return f"PARTITION ({partition.replace('/', ', ')})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
