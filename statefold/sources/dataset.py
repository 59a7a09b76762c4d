"""Readers for a dataset, which is a folder of tables stored as ``<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from statefold.schema import (
    CONSUMER_SCHEMA,
    EVENT_LINES_SCHEMA,
    EVENT_LOG_SCHEMA,
    LOAD_RUNS_SCHEMA,
)
from statefold.storage import get_size_bytes


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log: the envelope fields as strings, plus ``received_at``."""
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(
        _table_path(data_dir, "consumer_events")
    )


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines captured from delivered JSON-lines files, one row per line."""
    return spark.read.schema(EVENT_LINES_SCHEMA).parquet(
        _table_path(data_dir, "event_lines")
    )


def read_consumers(
    spark: SparkSession, data_dir: str, *, as_found: bool = False
) -> DataFrame:
    """Read the consumer table snapshot; ``as_found`` infers the schema from the files."""
    reader = spark.read if as_found else spark.read.schema(CONSUMER_SCHEMA)
    return reader.parquet(_table_path(data_dir, "consumers"))


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested load runs, with their start times and command-line arguments."""
    return spark.read.schema(LOAD_RUNS_SCHEMA).parquet(
        _table_path(data_dir, "load_runs")
    )


def get_table_size_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    """Return the size in bytes of a table stored as a single file or a folder of files."""
    return get_size_bytes(spark, _table_path(data_dir, table_name))


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
