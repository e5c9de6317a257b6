"""Strict parsing of JSON bodies using Spark's variant type.

``from_json`` with a schema would hide the errors that must be detected: it drops unknown fields, coerces numbers to
strings and accepts single quotes. A variant preserves every value with its original type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_UUID_PATTERN = (
    r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)

# Variant types accepted for each field type. Integers are valid DOUBLE values.
_COMPATIBLE_VARIANT_TYPES = {
    "VARCHAR": ["STRING"],
    "DOUBLE": ["DOUBLE", "DECIMAL", "BIGINT"],
    "BIGINT": ["BIGINT"],
    "BOOLEAN": ["BOOLEAN"],
}

# JSON type names for the non-numeric variant types.
_VARIANT_TO_JSON_TYPE = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def extract_json_value(body: Column | str, path: str, target_type: str) -> Column:
    """Extract the value at ``path`` (``""`` for the whole body), or null on a type mismatch or malformed body.

    Spark stops parsing after the first value, so it would accept ``[1] oops``. To detect trailing content, the body
    is wrapped in an array with its own hash as a sentinel, which is the second element only if nothing is in between.
    """
    sentinel = xxhash64(body)
    wrapped = try_parse_json(
        concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        is_well_formed = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(is_well_formed, try_variant_get(parsed, f"$[0]{path}", target_type))

    return _evaluate_once(wrapped, unwrap)


def parse_json_array(body: Column | str) -> Column:
    """Parse a body into an array of variants, or return null if it is not a well-formed JSON array."""
    return extract_json_value(body, "", "array<variant>")


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    json_types = map_from_arrays(
        lit(list(_VARIANT_TO_JSON_TYPE)), lit(list(_VARIANT_TO_JSON_TYPE.values()))
    )
    return coalesce(
        try_element_at(json_types, substring_index(schema_of_variant(value), "<", 1)),
        lit("number"),
    )


def matches_field_type(value: Column, field_type: str) -> Column:
    """Check whether a JSON value matches the given field type. JSON null matches every type."""
    if field_type == "UUID":
        return is_variant_null(value) | value.cast("string").rlike(_UUID_PATTERN)
    return substring_index(schema_of_variant(value), "(", 1).isin(
        *_COMPATIBLE_VARIANT_TYPES[field_type], "VOID"
    )


def parse_reported_total(body: Column | str) -> Column:
    """Parse ``total`` from a metadata body, or return null unless it is a non-negative integer or a digit string."""

    def parse_count(raw_total: Column) -> Column:
        text = raw_total.cast("string")
        is_valid = schema_of_variant(raw_total).isin("BIGINT", "STRING") & text.rlike(
            r"\A[0-9]+\z"
        )
        return when(is_valid, text.try_cast("bigint"))

    return _evaluate_once(extract_json_value(body, ".total", "variant"), parse_count)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]
