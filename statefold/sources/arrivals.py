"""Streaming file sources.

``options`` are passed to the Spark reader, e.g. ``maxBytesPerTrigger`` to limit micro-batch size.
Files are processed regardless of age, so a backfill can keep its original modification times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from statefold.schema import EVENT_LOG_SCHEMA
from statefold.sources.json_lines import LINE_BREAK, is_blank_line, with_envelope

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": f"{10_000 * 365}d"}


def stream_event_log(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream events from a folder of Parquet files."""
    return (
        spark.readStream.schema(EVENT_LOG_SCHEMA)
        .options(**_UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(folder)
    )


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream raw JSON lines as ``line_text``, with file modification time as ``received_at``."""
    lines_df = spark.readStream.options(**_UNLIMITED_FILE_AGE_OPTIONS | options).text(
        folder, lineSep=LINE_BREAK
    )
    return lines_df.selectExpr(
        "value AS line_text", "_metadata.file_modification_time AS received_at"
    )


def stream_json_events(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream events from a folder of JSON-lines files.

    A corrupt line becomes the payload of an event whose other envelope fields are null, so it
    fails validation.
    """
    events_df = with_envelope(
        stream_lines(spark, folder, **options).where(~is_blank_line())
    )
    payload = when(col("is_object"), col("event")).otherwise(col("line_text"))
    return events_df.withColumn("event", payload).select(EVENT_LOG_SCHEMA.names)
