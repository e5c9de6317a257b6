"""Profile the observed schema of the data and detect drift from the declared schema."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    format_string,
    from_json,
    lit,
    map_keys,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from snaplake.errors import SchemaViolation, SchemaDriftError
from snaplake.functions.json_values import json_kind
from snaplake.operators.ordering import get_top_n_per_group
from snaplake.operators.pages import PAGE_KEY, is_json_object, explode_page_elements
from snaplake.operators.snapshots import filter_by_run
from snaplake.schema import RecordSchema

# Maximum number of violations per issue type in an error message. The exception itself exposes all of them.
EXAMPLES_PER_ISSUE = 50


def profile_fields(pages_df: DataFrame) -> DataFrame:
    """Count records and pages by run, top-level field and JSON type."""
    fields_df = explode_page_elements(pages_df).select(
        *PAGE_KEY, explode_outer("members").alias("field_name", "value")
    )
    present_fields_df = fields_df.filter(col("field_name").isNotNull())
    page_counts_df = present_fields_df.groupBy(
        *PAGE_KEY, "field_name", json_kind(col("value")).alias("json_kind")
    ).count()
    return page_counts_df.groupBy("run_at", "field_name", "json_kind").agg(
        F.sum("count").alias("record_count"), count("*").alias("page_count")
    )


def build_drift_report(parsed_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return one row per run, ``issue`` and field from the output of ``parse_pages``. Runs without drift have no rows.

    The issues are ``added``, ``missing``, ``type_mismatch`` and ``unreadable_page``. A run has few distinct record
    schemas, so records are first counted by observed schema and only those aggregates are exploded by field.
    """
    bad_page = when(
        ~is_json_object() & col("array_position").isNotNull(), struct("feed_id", "page")
    )
    schema_counts_df = parsed_df.groupBy(
        "run_at", "held_fields", "mistyped_fields", bad_page.alias("bad_page")
    ).agg(count("held_fields").alias("records"))
    # Each observed schema yields a row per declared or added field, plus a null-named row for page-level issues.
    declared_types = from_json(
        lit(json.dumps(dict(schema.fields))), "map<string,string>"
    )
    field_names = array_union(
        map_keys(declared_types),
        expr("array_append(coalesce(held_fields, array()), NULL)"),
    )
    issue_sql = """
        CASE
            WHEN field_name IS NULL THEN IF(bad_pages > 0, struct('unreadable_page' AS issue, bad_pages AS n), NULL)
            WHEN expected_type IS NULL THEN struct('added' AS issue, holders AS n)
            WHEN holders = 0 THEN struct('missing' AS issue, records AS n)
            WHEN mistyped > 0 THEN struct('type_mismatch' AS issue, mistyped AS n)
        END
    """
    return (
        schema_counts_df.withColumn("field_name", explode(field_names))
        .groupBy("run_at", "field_name")
        .agg(
            expr("sum(records) AS records"),
            expr(
                "sum(IF(array_contains(held_fields, field_name), records, 0)) AS holders"
            ),
            expr(
                "sum(IF(array_contains(mistyped_fields, field_name), records, 0)) AS mistyped"
            ),
            expr("count(bad_page) AS bad_pages"),
        )
        .withColumn("expected_type", try_element_at(declared_types, "field_name"))
        .withColumn("found", expr(issue_sql))
        .filter("found IS NOT NULL")
        .selectExpr(
            "run_at",
            "found.issue",
            "field_name",
            "expected_type",
            "found.n AS affected",
        )
    )


def to_violations(report_df: DataFrame) -> DataFrame:
    """Convert a drift report to rows with ``run_at`` and the fields of ``SchemaViolation``."""
    location = concat(lit("run "), col("run_at").cast("string"))
    detail = format_string("%d affected", "affected")
    return report_df.select(
        "run_at", location.alias("place"), "issue", "field_name", detail.alias("detail")
    )


def find_schema_violations(
    actual: StructType, expected: StructType, optional_cols: Collection[str] = ()
) -> list[SchemaViolation]:
    """Return the differences between a stored table's schema and the expected schema, ignoring column order."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    expected_types = {
        column.name: column.dataType.simpleString() for column in expected
    }
    violations = [
        SchemaViolation("stored table", "added", name, actual_types[name])
        for name in actual_types
        if name not in expected_types
    ]
    for name, expected_type in expected_types.items():
        if name not in actual_types and name not in optional_cols:
            violations.append(
                SchemaViolation(
                    "stored table", "missing", name, f"expected {expected_type}"
                )
            )
        elif actual_types.get(name, expected_type) != expected_type:
            violations.append(
                SchemaViolation(
                    "stored table",
                    "type_mismatch",
                    name,
                    f"expected {expected_type}, found {actual_types[name]}",
                )
            )
    return violations


def build_drift_errors(
    violations_df: DataFrame, location: str
) -> dict[datetime, SchemaDriftError]:
    """Build one ``SchemaDriftError`` per affected run, in a single query over the violations stored at ``location``."""
    group_cols = ["run_at", "issue"]
    examples_df = get_top_n_per_group(
        violations_df, group_cols, ["place", "field_name"], EXAMPLES_PER_ISSUE
    )
    examples_by_run = defaultdict(list)
    for row in examples_df.join(
        violations_df.groupBy(*group_cols).count(), group_cols
    ).collect():
        examples_by_run[row.run_at].append(row)
    return {
        run_at: SchemaDriftError(
            _StoredViolations(filter_by_run(violations_df, run_at)),
            counts={row.issue: row["count"] for row in rows},
            examples=sorted(
                (
                    SchemaViolation(*(row[name] for name in SchemaViolation._fields))
                    for row in rows
                ),
                key=str,
            ),
            location=location,
        )
        for run_at, rows in sorted(examples_by_run.items())
    }


@dataclass(frozen=True)
class _StoredViolations:
    rows: DataFrame

    def __iter__(self) -> Iterator[SchemaViolation]:
        return map(
            SchemaViolation._make,
            self.rows.select(*SchemaViolation._fields).toLocalIterator(),
        )
