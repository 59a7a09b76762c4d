"""JSON Lines event files: one ``id``, ``reason``, ``timestamp``, ``event`` envelope per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from statefold.operators.flatten import with_parsed_json
from statefold.schema import ENVELOPE_SCHEMA

# Split on line feeds only, because a carriage return is valid whitespace in JSON.
LINE_BREAK = "\n"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files in ``folder`` as ``file_name`` and ``line_text``."""
    lines = spark.read.text(folder, lineSep=LINE_BREAK)
    return lines.select("_metadata.file_name", col("value").alias("line_text"))


def is_blank_line() -> Column:
    """Return whether ``line_text`` is empty or contains only whitespace."""
    return ~col("line_text").rlike(r"\S")


def with_envelope(lines: DataFrame) -> DataFrame:
    """Add the four envelope fields parsed from ``line_text`` and an ``is_object`` flag.

    Non-string fields, such as a numeric id, are returned as compact JSON strings.
    """
    parsed_df = with_parsed_json(lines, "_envelope", col("line_text"), ENVELOPE_SCHEMA)
    is_object = col("_envelope").isNotNull().alias("is_object")
    return parsed_df.select(*lines.columns, "_envelope.*", is_object)


def read_json_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the envelope of each non-blank line, without a schema inference pass.

    Malformed lines do not fail the read: a line that is not a JSON object gets null fields, and
    its raw text is kept in ``corrupt_text``.
    """
    events = with_envelope(read_lines(spark, folder).where(~is_blank_line()))
    corrupt_text = when(~col("is_object"), col("line_text"))
    return events.select(*ENVELOPE_SCHEMA.names, corrupt_text.alias("corrupt_text"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append captured lines to ``folder`` as JSON Lines files."""
    lines.select("line_text").write.mode("append").text(folder)
