"""General-purpose column expression helpers."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces; return null for null input."""
    return trim(text) == ""


def hash_columns(*columns: Column | str) -> Column:
    """Hash string and numeric columns to a 32-byte digest, to avoid shuffling large payloads.

    Serialising to JSON first distinguishes nulls from empty strings and preserves field boundaries.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def build_struct(**fields) -> Column:
    """Build a struct from columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
