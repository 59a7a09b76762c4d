"""Data quality checks, expressed as aggregates so that they all run in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
)
from pyspark.sql.types import StructField, StructType

from statefold.functions.times import timestamp_literal, shift_timestamp
from statefold.functions.values import alias_columns, build_struct


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule for one column. ``violations`` is an aggregate that counts failures.

    The aggregate is evaluated per key and then summed across keys.
    """

    name: str
    column: str
    violations: Column


def completeness(column: str) -> Check:
    """Check that ``column`` is not null. Empty strings pass."""
    return Check("completeness", column, count_if(col(column).isNull()))


def accuracy(column: str, pattern: str) -> Check:
    """Check that ``column`` matches a regular expression. Nulls pass."""
    return Check("accuracy", column, count_if(~col(column).rlike(pattern)))


def consistency(column: str, required_when: Column) -> Check:
    """Check that ``column`` is not null wherever ``required_when`` is true."""
    return Check("consistency", column, count_if(required_when & col(column).isNull()))


def uniqueness(key: str) -> Check:
    """Check that ``key`` is unique. Each duplicated key is one violation; nulls count as one key."""
    return Check("uniqueness", key, (count("*") > 1).cast("long"))


def is_fresh(latest: Column, now: datetime, max_age: timedelta) -> Column:
    """Return whether the age of ``latest`` is strictly below ``max_age``; false if it is null."""
    return coalesce(
        latest > shift_timestamp(timestamp_literal(now), -max_age), lit(False)
    )


def run_checks(
    df: DataFrame,
    key: str,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    **counts: Column,
) -> DataFrame:
    """Run the checks and return one row per ``by`` group, with results in a ``checks`` array.

    Each result is ``(check_name, column_name, violations)``. ``counts`` are additional aggregates,
    computed per key and summed in the same pass. Input that is already partitioned by ``key``
    is not reshuffled.
    """
    if any(check.name == "uniqueness" and check.column != key for check in checks):
        raise ValueError(f"Uniqueness can only be checked for the key, {key}.")
    checks_by_alias = {f"_check{index}": check for index, check in enumerate(checks)}
    per_key_counts = df.groupBy(*by, key).agg(
        *[check.violations.alias(alias) for alias, check in checks_by_alias.items()],
        *alias_columns(counts),
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    results = [
        build_struct(
            check_name=check.name,
            column_name=check.column,
            violations=sum_or_zero(alias),
        )
        for alias, check in checks_by_alias.items()
    ]
    return per_key_counts.groupBy(*by).agg(
        array(*results).alias("checks"),
        *[sum_or_zero(name).alias(name) for name in counts],
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).where("row_count > 1")


def schema_report(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate the presence, type and nullability of each column in ``expected_schema``.

    Missing columns and type mismatches are reported, not raised. Missing columns count as all null.
    """
    actual_types = dict(df.dtypes)

    def validate_field(field: StructField) -> Column:
        expected_type = field.dataType.simpleString()
        is_null = col(field.name).isNull() if field.name in actual_types else lit(True)
        return build_struct(
            column_name=field.name,
            declared_type=expected_type,
            required=not field.nullable,
            type_matches=actual_types.get(field.name) == expected_type,
            null_count=count_if(is_null),
        )

    results = df.agg(array(*map(validate_field, expected_schema)).alias("findings"))
    passed = expr("type_matches AND NOT (required AND null_count > 0)")
    return results.select(inline("findings")).withColumn("passed", passed)
