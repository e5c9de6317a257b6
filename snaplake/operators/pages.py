"""Parse raw page bodies into typed records, tracking malformed input and schema mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_filter,
    map_keys,
    size,
    try_variant_get,
    when,
)

from snaplake.functions.json_values import matches_field_type, parse_json_array
from snaplake.operators.snapshots import has_non_null_key
from snaplake.schema import RecordSchema
from snaplake.session import configure_session

PAGE_KEY = ("run_at", "feed_id", "page")
READ_ORDER = ("feed_id", "page", "array_position")


def ensure_min_partitions(pages: DataFrame) -> DataFrame:
    """Repartition pages if there are fewer partitions than cores. They compress well enough to justify the shuffle."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(parallelism, "feed_id", "page")
        if pages.rdd.getNumPartitions() < parallelism
        else pages
    )


def explode_page_elements(pages: DataFrame) -> DataFrame:
    """Return one row per array ``element``, with its 1-based ``array_position`` and, for objects, its ``members``.

    Every page produces at least one row. A page that is not a JSON array produces a row at position 0, the only kind
    that retains ``body``, and ``[]`` produces a row with a null position.
    """
    configure_session(pages.sparkSession)
    return (
        pages.withColumn("elements", parse_json_array("body"))
        .selectExpr(
            *PAGE_KEY,
            "elements",
            "elements IS NULL AS unreadable",
            "IF(elements IS NULL, body, NULL) AS body",
        )
        .selectExpr(
            *PAGE_KEY,
            "unreadable",
            "body",
            "posexplode_outer(elements) AS (index, element)",
        )
        .selectExpr(
            *PAGE_KEY,
            "IF(unreadable, 0, index + 1) AS array_position",
            "element",
            "try_variant_get(element, '$', 'map<string,variant>') AS members",
            "body",
        )
    )


def parse_pages(pages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Parse the output of ``explode_page_elements`` into typed schema columns, null where missing or mistyped.

    ``held_fields`` lists an object's field names (null for non-objects), and ``mistyped_fields`` lists the schema
    fields among them whose value is neither null nor of the declared type. UUIDs are lowercased.
    ``raw_text`` is the element as JSON, or the unreadable body; it is only computed if selected.
    """

    def build_field_expr(name: str) -> str:
        value = (
            f"lower(coerced.`{name}`)"
            if schema.fields[name] == "UUID"
            else f"coerced.`{name}`"
        )
        return (
            f"IF(array_contains(mistyped_fields, '{name}'), NULL, {value}) AS `{name}`"
        )

    # Validating and casting a whole record at a time keeps the generated code small enough for the JVM to compile.
    type_checked = explode_page_elements(pages).withColumns(
        {
            "held_fields": map_keys("members"),
            "mistyped_fields": _get_mistyped_fields(schema),
            "coerced": try_variant_get("element", "$", schema.record_type().toDDL()),
        }
    )
    diagnostic_columns = (
        "held_fields",
        "mistyped_fields",
        "coalesce(body, to_json(element)) AS raw_text",
    )
    return type_checked.selectExpr(
        *PAGE_KEY,
        "array_position",
        *map(build_field_expr, schema.names),
        *diagnostic_columns,
    )


def is_json_object() -> Column:
    return col("held_fields").isNotNull()


def validate_pages(pages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return one row per element and per unreadable page, with a ``verdict`` of ``ok`` or the first rejection reason.

    Only rejected rows retain their ``raw_text``.
    """
    status = (
        when(col("array_position") == 0, "unreadable_page")
        .when(~is_json_object(), "not_object")
        .when(~has_non_null_key(schema.keys), "bad_id")
        .when(size("mistyped_fields") > 0, "bad_type")
        .otherwise("ok")
    )
    validated = (
        parse_pages(pages, schema)
        .filter(col("array_position").isNotNull())
        .withColumn("verdict", status)
    )
    raw_text = when(col("verdict") != "ok", col("raw_text")).alias("raw_text")
    return validated.select(
        *PAGE_KEY, "array_position", "verdict", *schema.names, raw_text
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows from ``validate_pages`` that should be quarantined."""
    return validated.filter(col("verdict") != "ok").select(
        *PAGE_KEY, "array_position", "verdict", "raw_text"
    )


def _get_mistyped_fields(schema: RecordSchema) -> Column:
    def is_mistyped(name: Column, value: Column) -> Column:
        mistyped = lit(False)
        for field_type in dict.fromkeys(schema.fields.values()):
            mistyped |= name.isin(
                schema.names_of_type(field_type)
            ) & ~matches_field_type(value, field_type)
        return mistyped

    return map_keys(map_filter("members", is_mistyped))
