"""Jobs that create, read, truncate, convert and purge the table, and store the event log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from statefold.plans.archive import deduplicate_deliveries
from statefold.plans.retention import FeedLocations, purge_consumers
from statefold.queries.dates import NOW
from statefold.queries.sql_views import with_shared_views
from statefold.queries.workspace import (
    create_event_archive,
    create_empty_table,
    create_populated_table,
)
from statefold.sources.dataset import (
    read_event_lines,
    read_event_log,
    get_table_size_bytes,
)
from statefold.sources.json_lines import is_blank_line, write_lines
from statefold.sources.outputs import publish
from statefold.sources.table import StateTable
from statefold.staging import ScratchFolder, new_folder_path, stage

_A_YEAR_AGO = NOW.replace(year=NOW.year - 1)

SCAN_STATE_TABLE_SQL = with_shared_views("FROM stored")


def scan_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consumers to a catalog table and read it back by name."""
    return create_populated_table(spark, data_dir).read()


WRITE_STATE_TABLE_SQL = SCAN_STATE_TABLE_SQL


def write_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consumers to a Parquet table, reopen it, and copy it to an ORC table.

    Returns the copy, read by name, with the same schema and partitioning.
    """
    parquet_table = create_populated_table(spark, data_dir)
    reopened_table = StateTable.open(spark, parquet_table.name, parquet_table.location)
    orc_table = create_empty_table(
        spark, get_table_size_bytes(spark, data_dir, "consumers"), file_format="orc"
    )
    orc_table.overwrite(reopened_table.read())
    return orc_table.read()


CREATE_STATE_TABLE_SQL = (
    "SELECT created_at_year, count(*) AS row_count FROM consumers GROUP BY 1"
)


def create_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate and reopen a table, then return its row count per partition."""
    table = create_populated_table(spark, data_dir)
    return _count_rows_by_year(
        StateTable.open(spark, table.name, table.location), "row_count"
    )


TRUNCATE_STATE_TABLE_SQL = """
    SELECT created_at_year, count(*) AS rows_before, 0::BIGINT AS rows_after
    FROM consumers GROUP BY 1"""


def truncate_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the consumer table and return each partition's row count before and after."""
    table = create_populated_table(spark, data_dir)
    counts_before_df = stage(_count_rows_by_year(table, "rows_before")).frame
    table.truncate()
    return counts_before_df.join(
        _count_rows_by_year(table, "rows_after"), "created_at_year", "full"
    ).fillna(0)


ARCHIVE_EVENTS_BY_MONTH_SQL = with_shared_views("""
    SELECT date_trunc('month', event_time)::DATE AS event_month, count(*) AS event_count,
        count(DISTINCT id) AS consumer_count,
        min(event_time) AS first_at, max(event_time) AS last_at
    FROM feed WHERE is_object GROUP BY 1""")


def archive_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON event files partitioned by event month, and return a monthly summary.

    A load from the archive reads only the partitions in its interval. Events without a valid
    timestamp go to the null partition, and corrupt lines go to a separate folder.
    """
    return create_event_archive(spark, data_dir).monthly_summary()


COMPACT_EVENT_LOG_SQL = with_shared_views("""
    SELECT id, reason, timestamp, event, min(received_at) AS first_received_at,
        max(received_at) AS last_received_at, count(*) AS copies
    FROM log GROUP BY ALL""")


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated log with each event's delivery count and first and last arrival times.

    Rows are duplicates only if all four envelope fields match as strings. Invalid events are kept.
    """
    compacted_df = deduplicate_deliveries(read_event_log(spark, data_dir))
    return publish(compacted_df, new_folder_path(spark, "compacted-log"))


PURGE_CLOSED_CONSUMERS_SQL = with_shared_views(f"""
    WITH held AS (
        SELECT 'table' AS origin, id FROM stored
        UNION ALL BY NAME SELECT 'events' AS origin, id, status, event_time FROM log
        UNION ALL BY NAME SELECT 'lines' AS origin, id, status, event_time FROM feed
            WHERE NOT is_blank),
    due AS (
        SELECT id, true AS is_due FROM stored t
        WHERE status = 'closed' AND closed_at < '{_A_YEAR_AGO:%F}' AND NOT EXISTS (
            FROM held e WHERE e.id = t.id AND e.status <> 'closed' AND e.event_time > t.closed_at))
    SELECT origin, id, count(*) AS rows_before, count(*) - count(is_due) AS rows_after
    FROM held LEFT JOIN due USING (id) GROUP BY origin, id""")


def purge_closed_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge consumers closed for over a year from the table, the log and the event files.

    Consumers with a later enable or disable event in either feed are retained. The job runs on
    copies of the data and keeps only the purged versions. Returns row counts by origin and id
    before and after the purge.
    """
    table = create_populated_table(spark, data_dir)
    purged_feeds = FeedLocations(
        new_folder_path(spark, "purged-log"), new_folder_path(spark, "purged-lines")
    )
    with ScratchFolder(spark, "feeds") as folder:
        feeds = FeedLocations(f"{folder}/log", f"{folder}/lines")
        read_event_log(spark, data_dir).write.parquet(feeds.log_folder)
        write_lines(read_event_lines(spark, data_dir), feeds.lines_folder)
        counts_before_df = stage(_count_rows_by_id(table, feeds, "rows_before")).frame
        purge_consumers(table, feeds, purged_feeds, _A_YEAR_AGO)
    counts_df = counts_before_df.unionByName(
        _count_rows_by_id(table, purged_feeds, "rows_after"), allowMissingColumns=True
    )
    totals = [F.sum(name).alias(name) for name in ("rows_before", "rows_after")]
    return counts_df.fillna(0).groupBy("origin", "id").agg(*totals)


def _count_rows_by_id(
    table: StateTable, feeds: FeedLocations, count_column: str
) -> DataFrame:
    dfs_by_origin = {
        "table": table.read(),
        "events": feeds.log(table.spark),
        "lines": feeds.lines(table.spark).where(~is_blank_line()),
    }
    id_dfs = [
        df.select(lit(origin).alias("origin"), "id")
        for origin, df in dfs_by_origin.items()
    ]
    return (
        reduce(DataFrame.union, id_dfs)
        .groupBy("origin", "id")
        .agg(count("*").alias(count_column))
    )


def _count_rows_by_year(table: StateTable, count_column: str) -> DataFrame:
    return table.read().groupBy("created_at_year").agg(count("*").alias(count_column))
