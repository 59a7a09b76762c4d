"""Flatten JSON strings into columns, parsing each document once."""

import uuid
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from statefold.functions.values import any_of, alias_columns
from statefold.operators.columns import with_columns_once
from statefold.schema import string_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PREFILTER_KEY_LIMIT = 3
# Randomly generated for each run so that it cannot collide with a key in the input.
_SENTINEL = f"seal{uuid.uuid4().hex[:16]}"


class JsonField(NamedTuple):
    """Path to a JSON value: either a top-level ``key`` or ``key[index].inner``."""

    key: str
    index: int | None = None
    inner: str | None = None


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``name``; null unless it is exactly one JSON object."""
    parsed_df, document = _parse_strict_json(df, text, schema)
    if isinstance(schema, StructType):
        document = document.dropFields(_SENTINEL)
    return with_columns_once(parsed_df, **{name: document}).select(*df.columns, name)


def flatten_json(
    df: DataFrame,
    column: str,
    fields: Mapping[str, JsonField],
    *,
    for_filters: bool = True,
) -> DataFrame:
    """Extract ``fields`` from the JSON object in ``column`` as string columns.

    Strings are unescaped and other values are serialised as compact JSON. An array may itself be
    encoded as a string. Values that are missing or have an unexpected structure become null.

    Disable ``for_filters`` only if no filter will use the columns. Spark can then skip parsing
    unused columns, but each filter on them would parse the JSON again.
    """
    keys = dict.fromkeys(field.key for field in fields.values())
    parsed_df, document = _parse_strict_json(
        df, _prefilter_by_keys(col(column), keys), string_struct(*keys)
    )

    inner_keys: dict[tuple[str, int], list[str]] = {}
    for key, index, inner in dict.fromkeys(fields.values()):
        if index is not None:
            inner_keys.setdefault((key, index), []).append(inner)

    elements = {}
    for (key, index), element_keys in inner_keys.items():
        # Elements of one array have different schemas, so parse them as strings first.
        element_json = get(
            from_json(document[key], "array<string>", _STRICT_JSON_OPTIONS), index
        )
        name = f"_element{len(elements)}"
        parsed_df = parsed_df.withColumn(
            name,
            from_json(element_json, string_struct(*element_keys), _STRICT_JSON_OPTIONS),
        )
        elements[key, index] = col(name)

    field_exprs = {
        name: document[key] if index is None else elements[key, index][inner]
        for name, (key, index, inner) in fields.items()
    }
    if for_filters:
        return with_columns_once(parsed_df, **field_exprs).select(*df.columns, *fields)
    return parsed_df.select(*df.columns, *alias_columns(field_exprs))


def _parse_strict_json(
    df: DataFrame, text: Column, schema: DataType
) -> tuple[DataFrame, Column]:
    """Return ``df`` with a temporary column, and an expression extracting the parsed value from it.

    By default, Spark ignores trailing text after the first value and returns partial results on
    error. Wrapping the value as the first of two array elements forces it to read the whole input,
    and an enclosing object holds the corrupt record column. The array's key and second element
    use the sentinel, so input that closes the array itself is not mistaken for a single value.
    """
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema]).add(_SENTINEL, "string") if is_struct else schema
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("error", "string")
    )
    parsed = from_json(
        wrapped_json,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )

    elements = col("_json")[_SENTINEL]
    document = get(elements, 0)
    has_sentinel = get(elements, 1)[_SENTINEL].isNotNull()
    value = when(col("_json.error").isNull() & has_sentinel, document)
    return df.withColumn("_json", parsed), value


def _prefilter_by_keys(text: Column, keys: Collection[str]) -> Column:
    """Null out ``text`` if a substring search, far cheaper than parsing, rules out all ``keys``."""
    if len(keys) > _PREFILTER_KEY_LIMIT or not all(key.isidentifier() for key in keys):
        return text
    # A key that does not appear literally could still be written with Unicode escapes.
    return when(any_of(text.contains(substring) for substring in (*keys, "\\u")), text)
