"""Write enriched values back into a message's original JSON text.

The body is edited rather than rebuilt from its typed fields, so fields outside the schema are preserved
at every depth. Most bodies have a simple layout that allows a fast path: string replacement of `user`,
`restaurant` and `order_items`. The rest fall back to being parsed and rebuilt as VARIANT values, which
works for any JSON but is several times slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    struct,
    substr,
    substring_index,
    try_variant_get,
    when,
    zip_with,
)

from larder.functions.json_values import (
    STRING_PATTERN,
    transform_json,
    encode,
    set_json_fields,
)
from larder.plans.enrichment import is_accepted

# Match a JSON object with no nested objects, and an array of such objects.
_FLAT_OBJECT_PATTERN = r'\{(?:[^{}"]++|' + STRING_PATTERN + r")*+\}"
_FLAT_ARRAY_PATTERN = r"\[(?:[\s,]++|" + _FLAT_OBJECT_PATTERN + r")*+\]"
_ESCAPED_LETTER_PATTERN = r"\\u00[5-7]"

_VALUE_PATTERNS = {
    "user": _FLAT_OBJECT_PATTERN,
    "restaurant": _FLAT_OBJECT_PATTERN,
    "order_items": _FLAT_ARRAY_PATTERN,
}


def with_enriched_json(validated: DataFrame) -> DataFrame:
    """Add `message`: each accepted message's `body`, updated with the user, restaurant and categories from `payload`."""
    member_columns = {
        f"_{key}": _extract_member_text(key, pattern)
        for key, pattern in _VALUE_PATTERNS.items()
    }
    can_splice = (
        (least(*map(octet_length, member_columns)) > 0)
        & ~col("body").rlike(_ESCAPED_LETTER_PATTERN)
        & ~col("body").contains('"category"')
    )
    message = (
        when(~is_accepted(), None)
        .when(can_splice, _splice_enriched_json())
        .otherwise(transform_json(col("body"), _rebuild_enriched_json))
    )
    return (
        validated.withColumns(member_columns)
        .withColumn("message", message)
        .drop(*member_columns)
    )


def _extract_member_text(key: str, value_pattern: str) -> Column:
    """Extract the raw text of `key` and its value from the body.

    The result is an empty string unless the key occurs exactly once and its value matches the pattern.
    An accepted message always has the key in its payload, so a single occurrence must be that field.
    """
    is_not_repeated = substring_index("body", f'"{key}"', 2) == col("body")
    return when(
        is_not_repeated, regexp_extract("body", rf'"{key}"\s*:\s*{value_pattern}', 0)
    ).otherwise("")


def _splice_enriched_json() -> Column:
    def add_category(item: Column, category: Column) -> Column:
        prefix = rtrim(encode(struct(category.alias("category"))), lit("}"))
        return concat(prefix, lit(","), substr(item, lit(2)))

    items = regexp_extract_all("_order_items", lit(_FLAT_OBJECT_PATTERN), 0)
    items = array_join(
        zip_with(items, "payload.order_items.category", add_category), ","
    )
    json_text = replace(
        "body", "_order_items", concat(lit('"order_items":['), items, lit("]"))
    )
    for key in ("user", "restaurant"):
        json_text = replace(
            json_text,
            f"_{key}",
            concat(lit(f'"{key}":'), encode(col(f"payload.{key}"))),
        )
    return json_text


def _rebuild_enriched_json(body: Column) -> Column:
    def add_category(item: Column, category: Column) -> Column:
        return set_json_fields(item, category=category)

    items = try_variant_get(body, "$.payload.order_items", "array<variant>")
    payload = set_json_fields(
        try_variant_get(body, "$.payload", "variant"),
        user=col("payload.user"),
        restaurant=col("payload.restaurant"),
        order_items=zip_with(items, "payload.order_items.category", add_category),
    )
    return set_json_fields(body, payload=payload)
