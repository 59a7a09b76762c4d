"""Inputs for the built-in jobs. Jobs that write use copies, so the dataset is never modified."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from statefold.plans.archive import EventArchive
from statefold.plans.events import filter_by_interval
from statefold.queries.dates import HISTORY_INTERVAL
from statefold.sources.dataset import (
    read_consumers,
    read_event_lines,
    read_event_log,
    get_table_size_bytes,
)
from statefold.sources.json_lines import read_json_events, write_lines
from statefold.sources.table import StateTable, choose_bucket_count
from statefold.staging import ScratchFolder, new_folder_path


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events in the default load interval."""
    return filter_by_interval(read_event_log(spark, data_dir), HISTORY_INTERVAL)


def create_empty_table(
    spark: SparkSession, size_bytes: int, file_format: str = "parquet"
) -> StateTable:
    """Create an empty consumer table with a bucket count chosen for ``size_bytes`` of data."""
    name = f"consumers_{uuid.uuid4().hex}"
    location = new_folder_path(spark, "consumers")
    bucket_count = choose_bucket_count(spark, size_bytes)
    return StateTable.open(
        spark, name, location, file_format=file_format, buckets=bucket_count
    )


def create_populated_table(spark: SparkSession, data_dir: str) -> StateTable:
    """Create a consumer table populated with the dataset's consumers."""
    table = create_empty_table(
        spark, get_table_size_bytes(spark, data_dir, "consumers")
    )
    table.overwrite(read_consumers(spark, data_dir))
    return table


def create_plain_table(spark: SparkSession, data_dir: str) -> str:
    """Write the consumers to a new table with plain ``saveAsTable`` and return its name."""
    name = f"consumers_{uuid.uuid4().hex}"
    writer = read_consumers(spark, data_dir).write.partitionBy("created_at_year")
    writer.saveAsTable(name, "parquet", path=new_folder_path(spark, "consumers"))
    return name


def create_event_files(spark: SparkSession, data_dir: str) -> ScratchFolder:
    """Write the dataset's captured lines as JSON-lines files in a new scratch folder."""
    folder = ScratchFolder(spark, "event-files")
    write_lines(read_event_lines(spark, data_dir), folder.path)
    return folder


def create_event_archive(spark: SparkSession, data_dir: str) -> EventArchive:
    """Create an archive from the dataset's JSON event files."""
    archive = EventArchive(spark, new_folder_path(spark, "archive"))
    with create_event_files(spark, data_dir) as folder:
        archive.add(read_json_events(spark, folder), delivery="captured")
    return archive
