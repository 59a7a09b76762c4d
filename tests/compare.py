"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import math
from collections.abc import Callable
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.samples import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, sorted deterministically by value."""

    def sort_key(row: dict) -> list:
        non_float_values = [
            value for value in row.values() if not isinstance(value, float)
        ]
        return [repr(non_float_values), repr(row)]

    return sorted(normalize_result(result).to_pylist(), key=sort_key)


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in to_records(result)]


def index_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index the rows by ``key_cols``, asserting that the key is unique."""
    rows = to_records(result)
    by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = normalize_result(actual)
    expected = normalize_result(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_records(actual), to_records(expected), strict=True
    ):
        mismatched_cols = [
            name
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def measure_shuffle_bytes(df) -> int:
    """Return the shuffle bytes written while computing ``df``."""
    return measure_action_shuffle_bytes(
        df.sparkSession, df.write.format("noop").mode("append").save
    )


def measure_action_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the shuffle bytes written while running ``action``."""
    context = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows ``action`` reads from files. A cached batch counts as a single row."""
    context = spark._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )
