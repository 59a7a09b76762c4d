"""Schemas for the raw events and the consumer table built from them."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def string_struct(*names: str) -> StructType:
    """Build a struct of nullable string fields."""
    return StructType([StructField(name, StringType()) for name in names])


# Producers may send invalid types, so envelope fields stay strings until a job parses them.
ENVELOPE_SCHEMA = string_struct("id", "reason", "timestamp", "event")

EVENT_LOG_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, StructField("received_at", TimestampType())]
)

EVENT_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line_text", StringType()),
    ]
)

LOAD_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("started_at", TimestampType()),
        StructField("args", ArrayType(StringType())),
    ]
)

ADDRESS_COLUMNS = (
    "address_line1",
    "address_line2",
    "address_city",
    "address_state",
    "address_zip",
)
VERIFICATION_COLUMNS = ("email_verification_status", "email_verified_at")

# The consumer table schema. NOT NULL is declared, but only a strict load enforces it.
CONSUMER_SCHEMA = StructType(
    [
        StructField("id", StringType(), nullable=False),
        StructField("status", StringType(), nullable=False),
        StructField("email", StringType(), nullable=False),
        StructField("phone", StringType(), nullable=False),
        *string_struct("name1", "name2"),
        StructField("date_of_birth", DateType()),
        *string_struct(
            *ADDRESS_COLUMNS, "source", "agent", "email_verification_status"
        ),
        StructField("email_verified_at", TimestampType()),
        StructField("created_at", TimestampType(), nullable=False),
        StructField("updated_at", TimestampType(), nullable=False),
        StructField("enabled_at", TimestampType()),
        StructField("disabled_at", TimestampType()),
        StructField("closed_at", TimestampType()),
        StructField("created_at_year", ShortType(), nullable=False),
    ]
)
