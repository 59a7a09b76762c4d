"""Factories for small test inputs. All names, addresses and numbers are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statefold.schema import (
    CONSUMER_SCHEMA,
    ENVELOPE_SCHEMA,
    EVENT_LINES_SCHEMA,
    EVENT_LOG_SCHEMA,
    LOAD_RUNS_SCHEMA,
)

JUNE = datetime(2023, 6, 1)
FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)

SCHEMAS = {
    "consumer_events": EVENT_LOG_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "consumers": CONSUMER_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
}


def make_event(
    id: str | None, reason: str | None, event_time: datetime = FEBRUARY, /, **payload
) -> dict:
    """Build an event with no delivery delay. Naive datetimes are treated as UTC in all tests."""
    return {
        "id": id,
        "reason": reason,
        "timestamp": event_time.replace(tzinfo=UTC).isoformat(),
        "event": json.dumps(payload),
        "received_at": event_time,
    }


def make_verification(status: str, verified_at: str | None = None) -> dict:
    """Build the email verification attribute of an event payload."""
    return {
        "emailVerificationInfo": ["Info", {"status": status, "verifiedAt": verified_at}]
    }


def make_consumer(id: str, **columns) -> dict:
    """Build a consumer record that defaults to a full profile enabled in June 2023."""
    return dict.fromkeys(CONSUMER_SCHEMA.names) | {
        "id": id,
        "status": "enabled",
        "email": "old@example.com",
        "phone": "555-0100",
        "name1": "Test One",
        "name2": "テスト",
        "date_of_birth": date(1990, 5, 6),
        "address_line1": "1 Main St",
        "address_line2": "Unit 2",
        "address_city": "Town",
        "address_state": "North",
        "address_zip": "00100",
        "source": "web",
        "agent": "self",
        "email_verification_status": "verified",
        "email_verified_at": JUNE,
        "created_at": JUNE,
        "updated_at": JUNE,
        "enabled_at": JUNE,
        "created_at_year": 2023,
        **columns,
    }


def to_json_line(delivered: dict) -> str:
    return json.dumps({name: delivered[name] for name in ENVELOPE_SCHEMA.names})


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def frame(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_event_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, EVENT_LOG_SCHEMA)


def make_consumer_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, CONSUMER_SCHEMA)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write each table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
