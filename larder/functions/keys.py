"""Surrogate keys in UUID format.

Keys are derived deterministically from the business key. Links and satellites therefore need no
join to find their hub keys, and a retried task writes the same keys as the original attempt.

Random hex strings compress poorly, so keys are packed into 16-byte binary values for shuffles.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, lower, lpad, md5, overlay, unhex

_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_DASH_POSITIONS = (9, 14, 19, 24)
# Pad non-UUID keys so that they are always longer than a packed UUID.
_PADDING = " " * (_UUID_BYTES + 1)


def hash_key(namespace: str, *parts: Column | str, packed: bool = False) -> Column:
    """Return the MD5 of the namespace and string parts joined by `|`, or null if any part is null.

    Only the last part may itself contain `|`.
    """
    delimited_parts = [item for part in parts for item in (lit("|"), part)]
    hex_digits = md5(concat(lit(namespace), *delimited_parts))
    return unhex(hex_digits) if packed else _format_uuid(hex_digits)


def ordered_key(namespace: str, number: Column | str, packed: bool = False) -> Column:
    """Build a key prefixed with the 64-bit `number`, so that nearby numbers get nearby keys.

    When ids increase over time, each batch covers a narrow key range, and a merge can use Parquet
    statistics to skip older data.
    """
    suffix = hashlib.sha256(namespace.encode()).hexdigest()[:16]
    hex_digits = concat(lpad(lower(F.hex(number)), 16, "0"), lit(suffix))
    return unhex(hex_digits) if packed else _format_uuid(hex_digits)


def pack_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Encode the key columns as binary. Keys that are not lowercase UUIDs are also encoded losslessly."""
    pack_sql = f"if(`%s` RLIKE r'{_UUID_PATTERN}', unhex(replace(`%s`, '-')), binary('{_PADDING}' || `%s`))"
    return df.withColumns(
        {name: expr(pack_sql.replace("%s", name)) for name in key_cols}
    )


def unpack_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Decode packed key columns back to their original strings."""
    uuid_sql = "lower(hex(`%s`))"
    for position in _DASH_POSITIONS:
        uuid_sql = f"overlay({uuid_sql}, '-', {position}, 0)"
    unpack_sql = f"if(length(`%s`) = {_UUID_BYTES}, {uuid_sql}, string(substr(`%s`, {len(_PADDING) + 1})))"
    return df.withColumns(
        {name: expr(unpack_sql.replace("%s", name)) for name in key_cols}
    )


def _format_uuid(hex_digits: Column) -> Column:
    formatted, dash = hex_digits, lit("-")
    for position in _DASH_POSITIONS:
        formatted = overlay(formatted, dash, position, 0)
    return formatted
