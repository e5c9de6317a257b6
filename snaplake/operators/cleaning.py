"""Repair extra whitespace, null or duplicate keys, and out-of-order audit timestamps in a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from snaplake.functions.text import squeeze
from snaplake.functions.times import to_epoch_micros
from snaplake.operators.merge import is_live
from snaplake.operators.skew import lookup
from snaplake.operators.snapshots import has_non_null_key
from snaplake.schema import AUDIT_COLUMNS, RecordSchema
from snaplake.sources.scratch import materialize


def clean_whitespace(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Trim ``fields`` and collapse repeated spaces, adding the number of changed fields as ``cleaned_fields``."""
    changed_count = sum(
        (~squeeze(name).eqNullSafe(col(name))).cast("int") for name in fields
    )
    return df.withColumns(
        {
            **{name: squeeze(name) for name in fields},
            "cleaned_fields": lit(changed_count),
        }
    )


def count_integrity_violations(stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the total and live rows affected by each type of repairable violation (``fault``)."""
    created_at, updated_at, deleted_at = map(col, AUDIT_COLUMNS)
    timestamp_violations = {
        "missing_times": created_at.isNull() | updated_at.isNull(),
        "disordered_times": (updated_at < created_at)
        | (deleted_at < created_at)
        | (updated_at < deleted_at),
    }

    def count_matching(condition: Column) -> Column:
        return struct(
            count_if(condition).alias("row_count"),
            count_if(condition & is_live()).alias("live_rows"),
        )

    key_counts_df = stored_df.groupBy(*keys).agg(
        count_matching(lit(True)).alias("all_rows"),
        *(
            count_matching(condition).alias(name)
            for name, condition in timestamp_violations.items()
        ),
    )
    violation_counts = {
        "null_key": when(~has_non_null_key(keys), col("all_rows")),
        "repeated_key": when(
            has_non_null_key(keys) & (col("all_rows.row_count") > 1), col("all_rows")
        ),
        **{name: col(name) for name in timestamp_violations},
    }

    def sum_counts(violation: str) -> Column:
        sums = (
            zeroifnull(F.sum(violation_counts[violation][name])).alias(name)
            for name in ("row_count", "live_rows")
        )
        return struct(lit(violation).alias("fault"), *sums)

    return key_counts_df.agg(
        array(*map(sum_counts, violation_counts)).alias("totals")
    ).select(inline("totals"))


def select_survivors(stored_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Deduplicate by key, returning the row to keep (``survivor``), the audit timestamp range and ``source_rows``.

    The most recently updated row is kept. Ties prefer a live row, then the most recently deleted row, then the
    smallest payload (nulls last), which makes the result deterministic.
    """
    updated_at = col("updated_at")
    deleted_at = col("deleted_at")
    sort_keys = [
        updated_at.isNull(),
        -to_epoch_micros(updated_at),
        deleted_at.isNotNull(),
        -to_epoch_micros(deleted_at),
    ]
    for name in schema.payload:
        sort_keys += [col(name).isNull(), col(name)]
    return (
        stored_df.filter(has_non_null_key(schema.keys))
        .groupBy(*schema.keys)
        .agg(
            F.min(struct(*sort_keys, *AUDIT_COLUMNS)).alias("best"),
            F.min(least(*AUDIT_COLUMNS)).alias("earliest"),
            F.max(greatest(*AUDIT_COLUMNS)).alias("latest"),
            count("*").alias("source_rows"),
        )
        .withColumn(
            "survivor",
            struct(*(f"best.`{name}`" for name in (*schema.payload, *AUDIT_COLUMNS))),
        )
        .drop("best")
    )


def repaired_rows(survivors_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Flatten survivors into table rows, with ``created_at`` and ``updated_at`` spanning the key's timestamp range."""
    return (
        survivors_df.select("*", "survivor.*")
        .withColumns({"created_at": col("earliest"), "updated_at": col("latest")})
        .select(*schema.names, *AUDIT_COLUMNS, "source_rows")
    )


def find_discarded_rows(
    stored_df: DataFrame, survivors_df: DataFrame, schema: RecordSchema
) -> DataFrame:
    """Return the rows that a repair drops, each with a ``reason`` and the number of identical ``copies`` dropped."""
    duplicate_keys_df = materialize(
        survivors_df.filter(col("source_rows") > 1).select(*schema.keys, "survivor")
    )
    is_survivor = struct(*schema.payload, *AUDIT_COLUMNS).eqNullSafe(col("survivor"))
    return (
        lookup(stored_df, duplicate_keys_df, schema.keys)
        .filter(~has_non_null_key(schema.keys) | col("survivor").isNotNull())
        .groupBy(*stored_df.columns)
        .agg((count("*") - F.max(is_survivor.cast("int"))).alias("copies"))
        .filter(col("copies") > 0)
        .withColumn(
            "reason",
            when(has_non_null_key(schema.keys), "superseded").otherwise("null_id"),
        )
    )
