"""Parse and modify JSON with Spark's built-in functions.

A field that does not match the schema becomes null without affecting the rest of the record.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_concat,
    map_filter,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)

from larder.schemas import MONEY, TIME
from larder.session import configure

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}

OBJECT_SCHEMA = "map<string, variant>"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Capture everything up to the next number that parsing would reformat, followed by that number.
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,18}+)(?![\d.eE])"
_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}}])'

# Spark stops parsing after the first value, so append a sentinel that any trailing content would corrupt or
# displace. The key is random so that producers cannot spoof the sentinel.
_SENTINEL_KEY = f"_seal_{secrets.token_hex(8)}"


def with_json_struct(
    df: DataFrame, json_col: str, fields: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into a struct with the given `fields` and add it as `output_col`.

    The result is null unless the input is exactly one JSON object. Numbers read into string fields keep their
    original formatting.
    """
    configure(df.sparkSession)
    # `from_json` is several times faster than VARIANT, but may lose the siblings of a field that does
    # not match the schema. Try it first and fall back to VARIANT only for records it flags as corrupt.
    quoted_json = quote_numbers(col(json_col))
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":'), _wrap_with_sentinel(quoted_json), lit("}")
    )
    parsed = from_json(
        wrapped_json,
        f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY}: boolean>>, _flaw string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = expr(
        f"{output_col}._flaw IS NULL AND get({output_col}.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    )
    value = when(
        is_valid, get(f"{output_col}.{_SENTINEL_KEY}", 0).dropFields(_SENTINEL_KEY)
    )
    return _with_column_evaluated_once(
        _with_column_evaluated_once(df, output_col, parsed),
        output_col,
        value.otherwise(_parse_single_value(quoted_json, f"struct<{fields}>")),
    )


def with_json_map(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Like `with_json_struct`, but for an unknown schema: `output_col` maps each key to a VARIANT value."""
    configure(df.sparkSession)
    return _with_column_evaluated_once(
        df, output_col, _parse_single_value(col(json_col), OBJECT_SCHEMA)
    )


def quote_numbers(text: Column, prefix: str = "") -> Column:
    """Convert all JSON numbers except plain integers to strings starting with `prefix`. Invalid JSON stays invalid."""
    return regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'$1"{prefix}$2"')


def transform_json(text: Column, transform: Callable[[Column], Column]) -> Column:
    """Parse JSON as a VARIANT, apply `transform` and serialize the result without losing numeric precision."""
    value = try_parse_json(quote_numbers(text, _SENTINEL_KEY))
    return regexp_replace(to_json(transform(value)), f'"{_SENTINEL_KEY}([^"]*+)"', "$1")


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":true}}]'))


def _parse_single_value(text: Column, schema: str) -> Column:
    parsed = try_parse_json(_wrap_with_sentinel(text))
    return when(
        try_variant_get(parsed, f"$[1].{_SENTINEL_KEY}", "boolean"),
        try_variant_get(parsed, "$[0]", schema),
    )


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    # A generator blocks predicate pushdown, so downstream filters do not repeat the parse.
    return df.withColumn(output_col, explode(array(value)))


def get_json_type(json_col: str, path: str) -> Column:
    """Return the VARIANT type name at a JSON path, or null if the path is missing. Reparses the JSON."""
    return schema_of_variant(try_variant_get(try_parse_json(json_col), path, "variant"))


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_money(text: Column) -> Column:
    """Parse a decimal rounded half up to five places, returning null on invalid input or overflow."""
    # Skip the cast far outside the decimal range: no digit matters, and expanding a huge exponent could take minutes.
    magnitude = when(text.rlike(_NUMBER_PATTERN), F.abs(text.try_cast("double")))
    return when(magnitude.between(1e-6, 1e15), text.try_cast(MONEY)).when(
        magnitude < 1e-6, lit(0).cast(MONEY)
    )


def to_timestamp(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp with up to six fractional digits, returning null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))


def set_json_fields(value: Column, **fields: Column) -> Column:
    """Add or overwrite `fields` in the JSON object `value`, preserving other fields. Returns a VARIANT."""
    unchanged_fields = map_filter(
        value.try_cast(OBJECT_SCHEMA), lambda key, _: ~key.isin(*fields)
    )
    updates = to_variant_object(
        struct(*(field.alias(key) for key, field in fields.items()))
    )
    return to_variant_object(map_concat(unchanged_fields, updates.cast(OBJECT_SCHEMA)))


def json_equals(left: Column, right: Column) -> Column:
    """Compare two JSON strings for equality, ignoring key order, whitespace, escaping and number formatting."""
    return (left == right) | (
        to_json(try_parse_json(left)) == to_json(try_parse_json(right))
    )


def encode(record: Column) -> Column:
    """Serialize a struct to JSON, with explicit nulls and timestamps that round-trip through `to_timestamp`."""
    return to_json(
        record,
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        },
    )
