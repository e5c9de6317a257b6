"""Queries that handle operator requests and maintain the silver table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from snaplake.jobs import maintenance, silver
from snaplake.operators.cleaning import count_integrity_violations
from snaplake.operators.keyed import (
    update_where,
    filter_by_keys,
    filter_by_request_kind,
    build_prefix_update,
    collect_request_kinds,
    build_soft_delete_update,
)
from snaplake.operators.merge import match
from snaplake.operators.ordering import get_ordered_slice
from snaplake.operators.skew import lookup
from snaplake.plans.inputs import (
    load_first_snapshot,
    create_lake_with_partitioned_table,
    create_lake_with_table,
    load_table,
)
from snaplake.schema import BREWERIES

# Per-column prefixes applied by a "prefix" request, so that the next merge detects an update.
EDIT_PREFIXES = {"name": "TEST_UPDATED_", "state": "TEST_STATE_"}
EDIT_TIME = datetime(2024, 3, 15)

TOMBSTONE_CUTOFF = datetime(2023, 9, 1)


def lookup_by_key_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows, including tombstones, for all ids with a ``lookup`` request."""
    lookup_requests = filter_by_request_kind(
        load_table(spark, data_dir, "key_requests"), "lookup"
    )
    return filter_by_keys(
        load_table(spark, data_dir, "silver_breweries"), lookup_requests, BREWERIES.keys
    )


def purge_by_key_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete all ids with a ``purge`` request and return the silver table.

    No tombstone remains, so the next merge reinserts any id that is still in the source as a new row.
    """
    lake = create_lake_with_table(spark, data_dir)
    maintenance.purge(
        lake,
        filter_by_request_kind(load_table(spark, data_dir, "key_requests"), "purge"),
    )
    return silver.read_current_rows(lake)


def update_by_key_set(
    spark: SparkSession, data_dir: str, as_of: datetime = EDIT_TIME
) -> DataFrame:
    """Apply the ``prefix`` and ``retire`` requests and return the silver table. Prefixed rows change partition."""
    lake = create_lake_with_partitioned_table(spark, data_dir)
    edits = {
        "prefix": build_prefix_update(EDIT_PREFIXES),
        "retire": build_soft_delete_update(as_of),
    }
    maintenance.apply_edit_requests(
        lake, load_table(spark, data_dir, "key_requests"), edits
    )
    return silver.read_current_rows(lake)


def ordered_key_slice(
    spark: SparkSession, data_dir: str, offset: int = 12, limit: int = 3
) -> DataFrame:
    """Return a deterministic slice of the distinct silver ids in ascending order."""
    ids = (
        load_table(spark, data_dir, "silver_breweries").select("id").dropna().distinct()
    )
    return get_ordered_slice(ids, ["id"], offset, limit, "id_position").select(
        "id_position", "id"
    )


def key_edits_then_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each id's highest-priority request and diff against the next snapshot to show which edits it would revert.

    The priority order is purge, retire, prefix. Rows are counted by ``edit_kind`` and ``change_type``; for example, a
    purged id reported as ``new`` would be reinserted from the source. Nothing is written.
    """
    request_kinds = collect_request_kinds(
        load_table(spark, data_dir, "key_requests"),
        ["id"],
        ["purge", "retire", "prefix"],
    )
    top_priority_edits = request_kinds.select("id", col("kinds")[0].alias("edit_kind"))
    edit_kind = coalesce("edit_kind", lit("none"))

    edited = lookup(
        load_table(spark, data_dir, "silver_breweries"), top_priority_edits, ["id"]
    ).filter(edit_kind != "purge")
    edited = update_where(
        edited, edit_kind == "retire", build_soft_delete_update(EDIT_TIME)
    )
    edited = update_where(
        edited, edit_kind == "prefix", build_prefix_update(EDIT_PREFIXES)
    )

    snapshot, _ = load_first_snapshot(spark, data_dir)
    changes = match(snapshot, edited.drop("edit_kind"), BREWERIES).select(
        "id", "change_type"
    )
    grouped_changes = lookup(changes, top_priority_edits, ["id"]).groupBy(
        edit_kind.alias("edit_kind"), "change_type"
    )
    return grouped_changes.agg(count("*").alias("row_count"))


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every text field in the silver table and collapse double spaces.

    Padded values split partitions and gold groups. Audit timestamps are preserved because the source did not change.
    """
    return maintenance.clean_text(create_lake_with_table(spark, data_dir))


def silver_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with invalid ids or audit timestamps, to decide whether a repair justifies a rewrite."""
    return count_integrity_violations(
        load_table(spark, data_dir, "silver_breweries"), BREWERIES.keys
    )


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair null ids, duplicate ids and missing or out-of-order audit timestamps in the silver table.

    Each id is deduplicated to its most recently updated row, with audit timestamps that span all its ``source_rows``.
    Dropped rows are quarantined.
    """
    return maintenance.repair(create_lake_with_table(spark, data_dir))


def tombstone_expiry(
    spark: SparkSession, data_dir: str, cutoff: datetime = TOMBSTONE_CUTOFF
) -> DataFrame:
    """Archive old tombstones, which slow down every merge, and report what was retained and archived per state."""
    return maintenance.expire_tombstones(
        create_lake_with_table(spark, data_dir), cutoff
    )
