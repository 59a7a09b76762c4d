"""Helpers for adding and renaming columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however many filters use them.

    Spark inlines a regular column's expression into every filter that references it. Generator
    output is not inlined, and predicates on other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name to identify one side of a pair."""
    return df.toDF(*[f"{name}_{suffix}" for name in df.columns])
